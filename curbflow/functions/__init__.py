"""Column expressions that run entirely in the JVM. String arguments are column names or SQL expressions."""

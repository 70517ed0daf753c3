"""End-to-end plans over a data directory.

Each public function takes a SparkSession and the directory containing the stored tables, and returns a DataFrame.
A streaming plan replays its table through a streaming job and returns the resulting sink contents.
Plans that write data take an `output` directory, which defaults to a new one under `spark.checkpoint.dir`.

Each module has a `*_sql` counterpart with equivalent DuckDB queries, and the tests compare their results.
"""

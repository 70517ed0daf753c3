"""Test helpers for generating synthetic text and reading the corpus tables."""

import random

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"


def prose(seed, words=120):
    """Generate sentences of synthetic words. Texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha or in el vo qua ny".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def index_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_by_id(query, data_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return {
            row["doc_id"]: row
            for row in connection.sql(query).to_arrow_table().to_pylist()
        }


def with_extra_columns(df, *column_names):
    """Add placeholder columns to test for name collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

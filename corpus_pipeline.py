"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one and is materialized as Parquet before the next starts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbflow.llm import (
    decontamination,
    mixing,
    near_duplicates,
    plans,
    quality,
    sharding,
)
from curbflow.session import build_session
from curbflow.storage import new_scratch_path, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return quality.drop_low_quality(
        docs, plans.read_table(spark, sf_dir, "labels"), plans.SITE_LEVELS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including duplicate rows, keeping the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated_documents(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, including each document zero to three times.

    Documents with null text or no words do not count towards any source and are dropped.
    """
    doc_sizes = plans.get_document_sizes(docs)
    mixture = mixing.build_mixture(
        doc_sizes, plans.compute_source_targets(mixing.get_source_sizes(doc_sizes))
    )
    return mixing.sample_documents(docs.filter(col("text").rlike(r"\S")), mixture)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a `curve_index`, a `shard` and its own `slot`."""
    return sharding.hilbert_shards(docs, plans.SHARD_DIMENSIONS, plans.SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each stage's output is retained in the shared folder.

    Extra columns pass through every stage, and empty input produces empty output.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder holding documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(run(build_session(), arguments.data), arguments.output)


if __name__ == "__main__":
    main()

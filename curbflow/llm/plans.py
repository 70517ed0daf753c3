"""Reports that run each corpus operator on a directory of Parquet tables, using production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    transform,
)

from curbflow.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scans,
    sharding,
    style_trees,
    web_archives,
)
from curbflow.llm.sequences import with_row_index
from curbflow.llm.words import word_count
from curbflow.storage import new_scratch_path, stored

SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Documents have no URL, so source is a proxy for the host and language for the site section.
SITE_LEVELS = ("source", "lang")
# Weights are assigned round-robin to the sources, sorted by code point with nulls last.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
NEIGHBOURS = 20
QUERY_STRIDE = 20
# Notices of the most common licenses, for which the license report also gives counts and positions.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` in words."""
    return stored(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )


def compute_source_targets(
    source_sizes: Mapping[mixing.Source, int],
) -> dict[mixing.Source, float]:
    """Compute each source's target word count for a mixture the same size as the corpus."""
    return mixing.compute_mixture_targets(
        source_sizes,
        dict(zip(source_sizes, cycle(SOURCE_WEIGHTS))),
        sum(source_sizes.values()),
        MAX_EPOCHS,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, clustered by language, source and length.

    Whole documents are sharded, so `size` and `text_crc32` describe the text as stored in the shards.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return sharding.hilbert_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings, k=NEIGHBOURS), queries, k=NEIGHBOURS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_overlap(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, the positions of common notices, and its permissiveness score."""
    detected = licenses.with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    return detected.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_report(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Report credential locations per document. Given an earlier run's `ledger_path`, only new texts are scanned."""
    generic_kinds = [rule.kind for rule in secret_scans.GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return secret_scans.scan_secrets(
        read_table(spark, data_dir, "documents"), ledger_path or new_scratch_path(spark)
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("findings")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights cycling through 5, 2 and 1.

    Rows are keyed by their index in the sorted table, so those with duplicate or null ids are sampled separately.
    """
    doc_sizes = get_document_sizes(read_table(spark, data_dir, "documents"))
    doc_sizes = with_row_index(doc_sizes, doc_sizes.columns, "place")
    source_sizes = mixing.get_source_sizes(doc_sizes)
    targets = compute_source_targets(source_sizes)
    source_stats = [
        (source, size, targets[source]) for source, size in source_sizes.items()
    ]
    source_stats = spark.createDataFrame(
        source_stats, "name string, source_size long, target double"
    )
    sampled_counts = mixing.count_sampled_tokens(
        mixing.build_mixture(doc_sizes.withColumn("doc_id", col("place")), targets)
    )
    return (
        doc_sizes.join(broadcast(source_stats), col("source").eqNullSafe(col("name")))
        .join(sampled_counts.withColumnRenamed("doc_id", "place"), "place", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages under `output_dir` with deduplicated payloads, then read back and return the record metadata."""
    archives = web_archives.write_archives(
        read_table(spark, data_dir, "pages"), output_dir or new_scratch_path(spark)
    )
    records = web_archives.read_records(
        web_archives.read_index(archives), payloads=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and its source's prior, and flag whether to keep it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.rate_quality(docs, labels, SITE_LEVELS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = style_trees.extract_main_text(pages, style_trees.learn_style_trees(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))

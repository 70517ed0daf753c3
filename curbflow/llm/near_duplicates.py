"""Group near-duplicate documents using a Hamming join on b-bit MinHash signatures (Li and König, 2010).

Documents with identical shingle sets are first deduplicated into one node. The multi-index then assigns nodes to
buckets so that every pair within the signature distance shares one. Buckets are resolved without listing all pairs:

1. Each node is compared with the most central node of each of its buckets. This merges a group of near-duplicates
   of any size with at most two text comparisons per member.
2. If a bucket still spans several groups, nodes outside its largest group are compared with the other groups' nodes.
   Only pairs within the signature distance are emitted.
3. A shared passage, or many copies just below the threshold, can make such a bucket oversized. It is first split by
   prefix filtering on the rarest shingles, which never separates a pair that could match (Xiao et al., 2008).

Every pair within the distance is thus verified on its full shingle sets, already in one group, or provably no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from curbflow.llm.components import EDGES_PER_TASK, connected_components, followed
from curbflow.llm.hamming import SignatureLayout, find_shared_keys
from curbflow.llm.words import NON_BLANK, TokenizedTexts, mix64, map_texts
from curbflow.llm.workspace import Store, workspace
from curbflow.storage import stored

_SKETCH = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("signature", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    A document is represented as a set of shingles of `shingle_words` words, split on whitespace with A-Z lowercased;
    a shorter document is a single shingle. Two documents match if their Jaccard similarity is at least `threshold`.
    The default layout finds all signatures that differ in at most 49 of 125 symbols. A pair exceeds that distance
    with probability 1.4e-4 at a similarity of exactly 0.75, and 2e-7 at 0.8. A lower threshold requires shorter
    chunks or more errors per chunk.

    Buckets with more than `crowded_bucket` nodes are split before pairwise comparison, without losing any matches.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    layout: SignatureLayout = SignatureLayout()
    crowded_bucket: int = 16
    links_per_task: int = EDGES_PER_TASK

    def reached(self, overlap: Column | int, union_size: Column | int) -> Column | bool:
        """Check whether `overlap / union_size` meets the threshold, using integer arithmetic."""
        threshold = Fraction(str(self.threshold))
        return overlap * threshold.denominator >= union_size * threshold.numerator


def find_near_duplicate_groups(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `doc_id` and `text` to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the document's connected component) and `kept`
    (whether the document has that id).

    Text that is null or has no words has no shingles and forms its own group. Texts are compared in full, regardless
    of length. Duplicate rows each produce an output row, null ids sort last, empty input gives empty output, and
    extra columns are ignored.
    """
    return _assign_duplicate_groups(docs_df, similarity).select(
        "row.doc_id",
        "n_shingles",
        col("first_row.doc_id").alias("component_id"),
        col("row.doc_id").eqNullSafe(col("first_row.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of `find_near_duplicate_groups`, even if rows repeat."""
    canonical_df = (
        _assign_duplicate_groups(docs_df, similarity)
        .filter(col("row") == col("first_row"))
        .select("row")
    )
    keyed_df = docs_df.select(_row_key().alias("row"), struct("*").alias("columns"))
    return _select_one_per_key(canonical_df.distinct(), keyed_df).select("columns.*")


def _assign_duplicate_groups(
    docs_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's `row` key and `n_shingles`, with the smallest key in its group as `first_row`."""
    docs_df = docs_df.select(_row_key().alias("row"), "text")
    with workspace(docs_df.sparkSession) as store:
        sketch = map_texts(
            col("text"), lambda texts: _compute_sketches(texts, similarity), _SKETCH
        )
        sketches_df = store(
            docs_df.select("row", sketch.alias("sketch")).select("row", "sketch.*")
        )
        nodes_df = store(
            sketches_df.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("row").alias("row"),
                first("signature").alias("signature"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        keys_df = (
            find_shared_keys(nodes_df, similarity.layout)
            .groupBy("node")
            .agg(collect_list("key").alias("keys"))
        )
        candidates_df = store(nodes_df.join(keys_df, "node"))
        texts = store(
            _select_one_per_key(candidates_df.select("row", "node"), docs_df).drop(
                "row"
            )
        )

        def verify_and_cluster(pairs: DataFrame) -> DataFrame:
            return connected_components(
                store(_confirmed(pairs, texts, similarity)),
                store,
                similarity.links_per_task,
            )

        components_df = verify_and_cluster(
            _find_candidate_centres(candidates_df, similarity, store)
        )
        candidates_df = store(
            followed(candidates_df.withColumn("root", col("node")), components_df)
        )
        entries_df = candidates_df.selectExpr(
            "node", "root", "explode(keys) AS key", "n_shingles AS most_common"
        )
        entries_df = _split_oversized_buckets(
            _filter_unresolved_buckets(entries_df, store), texts, similarity, store
        )
        members = store(
            entries_df.join(
                candidates_df.select("node", "n_shingles", "signature"), "node"
            )
        )
        candidates_df = followed(
            candidates_df,
            verify_and_cluster(_find_cross_group_pairs(members, similarity)),
        )

        canonical_df = store(
            candidates_df.groupBy("root").agg(F.min("row").alias("first_row"))
        )
        groups_df = store(
            nodes_df.join(
                candidates_df.join(canonical_df, "root").select("node", "first_row"),
                "node",
                "left",
            )
            .filter("copies > 1 OR first_row != row")
            .select("digest", coalesce("first_row", "row").alias("first_row"))
        )
        assigned_df = sketches_df.join(groups_df, "digest", "left")
        return stored(
            assigned_df.select(
                "row", "n_shingles", coalesce("first_row", "row").alias("first_row")
            )
        )


def _row_key() -> Column:
    """Build a null-safe join key from the id and a text hash. It sorts null ids last and distinguishes reused ids."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _select_one_per_key(keys_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Return one document per `row` key in `keys_df`.

    Keeping the materialized key on the left lets the join and the deduplication share one shuffle.
    """
    return keys_df.join(docs_df, "row").dropDuplicates(["row"])


def _member_struct() -> Column:
    return struct("node", "n_shingles", "signature")


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Check whether the member columns `one` and `other` pass the size and signature distance filters."""
    size_cols = ("one.n_shingles", "other.n_shingles")
    layout = similarity.layout
    within_distance = (
        layout.distance("one.signature", "other.signature") <= layout.max_distance
    )
    return similarity.reached(least(*size_cols), greatest(*size_cols)) & within_distance


def _find_candidate_centres(
    candidates_df: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Pair each node with the nearest and the most central of its buckets' centres.

    A bucket's centre is the member with the most shared keys, such as the original of many edited copies.
    """
    rank_key = struct(size("keys").alias("centrality"), "node").alias("standing")
    entries_df = candidates_df.select("node", rank_key, explode("keys").alias("key"))
    centres_df = store(entries_df.groupBy("key").agg(F.max("standing").alias("centre")))
    pairs = (
        entries_df.join(centres_df, "key")
        .filter("node != centre.node")
        .select("node", "centre")
        .distinct()
    )
    distance = similarity.layout.distance("one.signature", "other.signature")
    return (
        pairs.join(
            candidates_df.select(_member_struct().alias("other")),
            expr("centre.node = other.node"),
        )
        .join(candidates_df.select("node", _member_struct().alias("one")), "node")
        .filter(_is_candidate_pair(similarity))
        .groupBy("node")
        .agg(
            array(
                F.min(struct(distance, "centre")).centre.node, F.max("centre").node
            ).alias("centres")
        )
        .selectExpr("node AS one", "explode(array_distinct(centres)) AS other")
        .selectExpr("*", "one AS source", "other AS target")
    )


def _filter_unresolved_buckets(entries_df: DataFrame, store: Store) -> DataFrame:
    """Keep entries whose `key` spans multiple groups, adding `bucket_size` and the root of the `largest` group."""
    buckets_df = (
        entries_df.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS groups",
                    "sum(count) AS bucket_size",
                    "max_by(root, count) AS largest",
                ),
            )
        )
    )
    return store(
        entries_df.join(store(buckets_df.filter("groups > 1").drop("groups")), "key")
    )


def _split_oversized_buckets(
    entries_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Re-key the nodes in oversized buckets by their rarest shingles.

    Shingle counts are pre-aggregated per partition (`lot`), so even a shingle present in every node produces only
    one row per partition.
    """
    is_oversized = col("bucket_size") > similarity.crowded_bucket
    width = similarity.shingle_words
    if entries_df.filter(is_oversized).isEmpty():
        return entries_df
    oversized_df = (
        entries_df.filter(is_oversized)
        .groupBy("node")
        .agg(first("root").alias("root"))
        .join(texts, "node")
    )
    shingles = map_texts(
        col("text"), lambda batch: _hash_shingles(batch, width), pa.list_(pa.int64())
    )
    shingle_sets_df = store(
        oversized_df.select(
            "node",
            "root",
            shingles.alias("shingles"),
            spark_partition_id().alias("lot"),
        )
    )
    shared_counts_df = (
        shingle_sets_df.select("lot", explode("shingles").alias("shingle"))
        .groupBy("lot", "shingle")
        .count()
        .withColumn("count", F.sum("count").over(Window.partitionBy("shingle")))
        .filter("count > 1")
    )
    cogrouped = shingle_sets_df.groupBy("lot").cogroup(
        shared_counts_df.selectExpr("lot AS lot", "shingle", "count").groupBy("lot")
    )
    schema = "node long, root long, key long, most_common long"
    prefixes_df = cogrouped.applyInArrow(
        lambda sets, counts: _select_prefix_shingles(sets, counts, similarity), schema
    )
    return entries_df.filter(~is_oversized).unionByName(
        _filter_unresolved_buckets(store(prefixes_df), store)
    )


def _select_prefix_shingles(
    shingle_sets: pa.Table, shared_shingles: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return each node's prefix: every shingle that could be the rarest one it shares with a matching node.

    `most_common` is the upper bound on their overlap in that case: the shingle plus the node's more frequent ones.
    """
    shared_shingles = shared_shingles.sort_by(
        [("count", "descending"), ("shingle", "ascending")]
    )["shingle"].combine_chunks()
    shingles = shingle_sets["shingles"].combine_chunks()
    ranked = pa.table(
        {
            "owner": pc.list_parent_indices(shingles),
            "rank": pc.index_in(shingles.flatten(), shared_shingles),
        }
    )
    row_indices, ranks = map(
        np.asarray,
        ranked.drop_null()
        .sort_by([("owner", "ascending"), ("rank", "ascending")])
        .columns,
    )
    max_overlap = (
        np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) + 1
    )
    entries = (
        shingle_sets.select(["node", "root"])
        .take(row_indices)
        .append_column("key", shared_shingles.take(ranks))
    )
    in_prefix = similarity.reached(
        max_overlap, np.asarray(shingles.value_lengths(), np.int64)[row_indices]
    )
    return entries.append_column("most_common", pa.array(max_overlap)).filter(in_prefix)


def _find_cross_group_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    member = _member_struct().withField("most_common", col("most_common"))
    smaller_groups_df = members.filter("root != largest").select(
        "key", col("root").alias("source"), member.alias("one")
    )
    all_groups_df = members.select(
        "key", "largest", col("root").alias("target"), member.alias("other")
    )
    max_overlap = least("one.most_common", "other.most_common")
    pairs = smaller_groups_df.join(all_groups_df, "key").filter(
        expr("target = largest OR source < target")
        & similarity.reached(
            max_overlap, expr("one.n_shingles + other.n_shingles") - max_overlap
        )
        & _is_candidate_pair(similarity)
    )
    return pairs.selectExpr(
        "one.node AS one", "other.node AS other", "source", "target"
    ).distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify node pairs (`one`, `other`) on their full texts and return each match's `source` and `target` groups."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = [
                _are_similar(left_text.as_py(), right_text.as_py(), similarity)
                for left_text, right_text in zip(batch["one_text"], batch["other_text"])
            ]
            yield batch.select(["source", "target"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    for side in ("other", "one"):
        pairs = pairs.join(
            texts.selectExpr(f"node AS {side}", f"CAST(text AS binary) AS {side}_text"),
            side,
        )
    return pairs.mapInArrow(verify_batches, "source long, target long")


def _are_similar(
    left_text: bytes, right_text: bytes, similarity: SimilarityConfig
) -> bool:
    """Check the exact Jaccard similarity against the threshold, using the words rather than their hashes."""
    left_shingles, right_shingles = (
        set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                )
            )
        )
        for words in (left_text.lower().split(), right_text.lower().split())
    )
    overlap = len(left_shingles & right_shingles)
    return similarity.reached(
        overlap, len(left_shingles) + len(right_shingles) - overlap
    )


def _hash_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts, NON_BLANK)
    starts, hashes = words.shingles(width)
    hashes, boundaries = mix64(hashes).view(np.int64), np.searchsorted(
        starts, words.first
    )
    for start, end in pairwise(boundaries.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[boundaries] = True
    return [
        hashes[start:end][is_first[start:end]]
        for start, end in pairwise(boundaries.tolist())
    ]


def _compute_sketches(
    texts: list[bytes], similarity: SimilarityConfig
) -> list[tuple[int, bytes, np.ndarray]]:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    shingle_sets = _hash_shingles(texts, similarity.shingle_words)
    layout = similarity.layout
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    hashes = np.concatenate([np.empty(0, np.int64), *shingle_sets]).astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit integers.
    factors = (
        mix64(np.arange(1, layout.symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.zeros((len(texts), layout.symbols), np.uint32)
    permuted = np.empty_like(hashes)
    for symbol, factor in enumerate(factors):
        min_hashes[non_empty, symbol] = np.minimum.reduceat(
            np.multiply(hashes, factor, out=permuted), starts
        )
    return list(
        zip(
            sizes.tolist(),
            map(xxhash.xxh3_128_digest, shingle_sets),
            layout.packed(min_hashes),
        )
    )

"""Interleave sources so that every contiguous range of the mixture closely matches the target weights.

Each source is reshuffled every epoch and split into fixed-size token blocks. The mixture is a sequence of slots.
Slot i is assigned to the source whose share of the unit interval contains the i-th van der Corput point, and a
source's k-th slot holds its k-th block. Over the first n slots, a source deviates from its target share by O(log n)
blocks, compared with O(sqrt n) for random sampling.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import ceil, fsum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    reverse,
    sequence,
    struct,
    xxhash64,
)

from curbflow.llm.sequences import (
    search_sorted,
    long_array,
    with_row_index,
    with_prefix_sum,
)
from curbflow.llm.workspace import Store, workspace
from curbflow.storage import stored

# The per-source mixture config is held in memory and broadcast, so the number of sources is limited.
MAX_SOURCES = 1_000_000

Source = str | None


def get_source_sizes(doc_sizes_df: DataFrame) -> dict[Source, int]:
    """Return the total `size` per `source`, with sources sorted by code point and null last.

    Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    totals = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum(_non_negative_size()))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mixture takes at most {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source or "")))


def compute_mixture_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float = 3,
) -> dict[Source, float]:
    """Allocate `budget` tokens by weight, capping each source at `max_epochs` times its size.

    Tokens above a source's cap are redistributed to the others by weight. Sources without a weight get no tokens.
    """
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = sorted(
        (source for source in sizes if weights.get(source, 0) > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = fsum(weights[source] for source in active_sources)
    for source in active_sources:
        share = budget * weights[source] / remaining_weight
        cap = float(max_epochs * sizes[source])
        targets[source] = min(share, cap)
        if cap < share:
            budget = budget - cap
            remaining_weight = remaining_weight - weights[source]
    return targets


def build_mixture(
    doc_sizes_df: DataFrame,
    targets: Mapping[Source, float],
    *,
    block_tokens: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture layout from rows of `doc_id`, `source` and `size` in tokens.

    Returns one row per document segment: tokens `first_token` to `first_token + n_tokens` of `doc_id` in the given
    `epoch` are placed at `slot_offset` in block `slot` of the mixture. Slots are numbered consecutively from 0. Each
    source contributes its target, rounded to a whole token, so only its last block can be partial. The result is
    deterministic for the given rows and seed.

    A null source is treated like any other source. Documents with a null or zero size, sources without a target or
    without tokens, and empty input produce no segments. Duplicate rows and null ids are handled like other rows.
    Extra columns are ignored.
    """
    spark = doc_sizes_df.sparkSession
    sizes = {
        source: size
        for source, size in get_source_sizes(doc_sizes_df).items()
        if size and round(targets.get(source, 0)) > 0
    }
    quotas = [round(targets[source]) for source in sizes]
    epochs = [ceil(quota / size) for quota, size in zip(quotas, sizes.values())]
    token_offsets = accumulate(
        (n * size for n, size in zip(epochs, sizes.values())), initial=0
    )
    block_offsets = list(
        accumulate((-(-quota // block_tokens) for quota in quotas), initial=0)
    )
    source_config_df = spark.createDataFrame(
        list(zip(sizes, quotas, epochs, token_offsets, block_offsets)),
        "name string, quota long, epochs int, source_token long, source_block long",
    )

    doc_epochs_df = (
        doc_sizes_df.select("doc_id", "source", _non_negative_size().alias("size"))
        .filter(col("size") > 0)
        .join(broadcast(source_config_df), col("source").eqNullSafe(col("name")))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("reading", _epoch_shuffle_key(seed))
        .drop("name", "epochs")
    )
    with workspace(spark) as store:
        sort_cols = ["source_block", "reading", "size"]
        segments_df = _pieces(
            with_prefix_sum(doc_epochs_df, sort_cols, "size", "before", store),
            block_tokens,
        )
        return stored(
            _build_block_schedule(spark, block_offsets, store)
            .join(segments_df, "block")
            .drop("block")
        )


def count_sampled_tokens(segments_df: DataFrame) -> DataFrame:
    """Return the number of tokens sampled per `doc_id` as `taken`, including repeats."""
    return segments_df.groupBy("doc_id").agg(F.sum("n_tokens").alias("taken"))


def sample_documents(
    docs_df: DataFrame, segments_df: DataFrame, *, seed: int = 0
) -> DataFrame:
    """Return each whole document once per epoch in which the mixture samples at least half of its tokens.

    `docs_df` must contain only documents that have tokens, and `seed` must match the mixture's seed. Each source is
    read in shuffle-key order, so its last sampled key serves as a cutoff and no document needs to be shuffled. Only
    a source's last document can be partially sampled. Within a source, rows with the same id (including null) are
    sampled in the same epochs.
    """
    cutoffs_df = (
        segments_df.groupBy("source", "epoch", "doc_id")
        .agg((2 * F.sum("n_tokens") >= F.max("size")).alias("taken"))
        .filter("taken")
        .groupBy(col("source").alias("name"))
        .agg(F.max(_epoch_shuffle_key(seed)).alias("last"))
    )
    return (
        docs_df.select("doc_id", "source", struct("*").alias("columns"))
        .join(broadcast(cutoffs_df), col("source").eqNullSafe(col("name")))
        .withColumn("epoch", explode(sequence(lit(0), "last.epoch")))
        .filter(_epoch_shuffle_key(seed) <= col("last"))
        .select("columns.*")
    )


def _epoch_shuffle_key(seed: int) -> Column:
    """Return a sort key that orders a source's documents by epoch, with a new random order in each epoch."""
    return struct(
        "epoch", xxhash64(lit(seed), "epoch", "doc_id").alias("draw"), "doc_id"
    )


def _non_negative_size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _pieces(doc_epochs_df: DataFrame, block_tokens: int) -> DataFrame:
    """Split each source's token stream into blocks, up to its quota. Block ids are global across sources."""
    spans_df = (
        doc_epochs_df.withColumn("start", col("before") - col("source_token"))
        .withColumn("stop", least(col("start") + col("size"), "quota"))
        .filter(col("start") < col("stop"))
        .withColumn(
            "rank",
            explode(
                expr(
                    f"sequence(start div {block_tokens}, (stop - 1) div {block_tokens})"
                )
            ),
        )
    )
    block_start = col("rank") * block_tokens
    start = greatest("start", block_start)
    stop = least("stop", block_start + block_tokens)
    return spans_df.select(
        (col("source_block") + col("rank")).alias("block"),
        (start - block_start).alias("slot_offset"),
        "source",
        "doc_id",
        "size",
        "epoch",
        (start - col("start")).alias("first_token"),
        (stop - start).alias("n_tokens"),
    )


def _build_block_schedule(
    spark: SparkSession, block_offsets: list[int], store: Store
) -> DataFrame:
    """Assign a `block` to each `slot`. `block_offsets` holds the sources' cumulative block counts."""
    n_slots = block_offsets[-1]
    bits = max(n_slots.bit_length(), 1)
    point = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    # Snap each boundary to a point, a shift of O(log n / n), so each source gets exactly as many slots as blocks.
    boundaries = [
        _kth_smallest_point(rank, n_slots, bits) for rank in block_offsets[:-1]
    ]
    source_index = search_sorted(col("point"), long_array(boundaries), len(boundaries))
    assignments_df = (
        spark.range(n_slots)
        .withColumn("point", point)
        .select(col("id").alias("slot"), source_index.alias("drawn"))
    )
    return with_row_index(assignments_df, ["drawn", "slot"], "block", store).drop(
        "drawn"
    )


def _kth_smallest_point(rank: int, n_points: int, bits: int) -> int:
    """Return the `rank`-th smallest of the first `n_points` van der Corput points, scaled by 2 ** bits."""
    point = 0
    for _ in range(bits):
        n_lower = (n_points + 1) // 2
        in_upper_half = rank >= n_lower
        point = 2 * point + in_upper_half
        rank, n_points = (
            (rank - n_lower, n_points - n_lower) if in_upper_half else (rank, n_lower)
        )
    return point

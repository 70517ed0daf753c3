"""Exact medians that, unlike Spark's `median`, never load an entire group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

BUCKET_BITS = 20


def compute_median_bounds(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Compute each key's lower and upper median (`lower_middle`, `upper_middle`), which are equal for an odd count.

    `counts_df` has one row per key and integer `value_col`, with its `count`. A histogram with buckets of width
    2**bucket_bits locates the one or two buckets that contain the median, and only those are sorted.
    """
    bucketed_df = counts_df.select(
        *keys, value_col, "count", shiftright(value_col, bucket_bits).alias("band")
    )
    key_window = Window.partitionBy(*keys)
    median_buckets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(key_window),
                "below": F.sum("size").over(key_window.orderBy("band")) - col("size"),
            }
        )
        .filter("2 * below <= total AND total <= 2 * (below + size)")
    )
    rank = col("below") + F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        bucketed_df.join(median_buckets_df, [*keys, "band"])
        .withColumn("rank", rank)
        .groupBy(*keys)
        .agg(
            expr(f"min({value_col}) FILTER (WHERE 2 * rank >= total) AS lower_middle"),
            expr(f"min({value_col}) FILTER (WHERE 2 * rank > total) AS upper_middle"),
        )
    )

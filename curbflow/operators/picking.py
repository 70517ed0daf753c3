"""Select the first, last or top N rows per key. Map-side reduction before the shuffle makes these skew-tolerant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return _select_row_per_key("min_by", df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`."""
    return _select_row_per_key("max_by", df, keys, order_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in the `place` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {n}")


def _select_row_per_key(
    agg_name: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(f"`{column}`" for column in df.columns if column not in keys)
    selected_row = expr(
        f"{agg_name}(struct({value_cols}), struct({', '.join(order_by)})) AS picked"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "picked.*")

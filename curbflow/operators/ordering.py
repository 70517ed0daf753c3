"""Skew-tolerant window functions.

A plain window sends all rows of a key to one task, and unconfigured meters share one ride id.
`PartitionedOrdering` splits such a skewed key into consecutive range buckets, numbered by the `stretch`
column. The window runs within each bucket, and one summary row per bucket supplies the context needed
across boundaries. Results are identical to those of the plain window for any choice of boundaries.

Rows of skewed keys are selected by a filter pushed down to the scan, and checkpointed once. All other rows
have a null bucket, and the optimiser reduces their plan to one scan, one plain window and no join.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from curbflow.operators.picking import keep_first
from curbflow.session import get_shuffle_partitions
from curbflow.storage import cached, checkpointed

# Keys with more rows than this session setting are treated as skewed and split into buckets.
MAX_KEY_ROWS_SETTING = "spark.curbflow.maxRowsPerKey"
MAX_KEY_ROWS = 100_000

# Expected sample size of a key at the row limit, and the minimum number of sampled rows per bucket.
_HITS_PER_KEY = 50
_HITS_PER_STRETCH = 10

# Buckets are hash-partitioned, so each task needs several for the load to even out.
_STRETCHES_PER_TASK = 8

_CUT = "stretch IS NOT NULL"
_WHOLE = "stretch IS NULL"


@dataclass(frozen=True)
class PartitionedOrdering:
    """A window ordering partitioned by `keys` and sorted by `order`. These columns must not contain nulls.

    `stretch` is a row's bucket number, non-decreasing in sort order, or None if no key is split.
    `is_cut` selects the rows of split keys. `crowded` indicates that more of those rows share a single
    sort position than one bucket should hold.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Column | None = None
    is_cut: Column | None = None
    crowded: bool = False

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> PartitionedOrdering:
        """Detect skewed keys by sampling and split only those, at quantiles of their rows.

        The sort columns must be integers or timestamps. Other keys cost no more than in a plain window.
        """
        spark = df.sparkSession
        max_rows = int(spark.conf.get(MAX_KEY_ROWS_SETTING, str(MAX_KEY_ROWS)))
        max_buckets = _STRETCHES_PER_TASK * get_shuffle_partitions(spark)
        fraction = min(1.0, _HITS_PER_KEY / max_rows)
        ts_cols = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, TimestampType)
        }
        position = array(
            *(
                unix_micros(name) if name in ts_cols else col(name).cast("bigint")
                for name in order_by
            )
        )
        sample = df.sample(fraction, seed=1).select(*keys, position.alias("position"))
        with cached(sample):
            skewed_counts = _find_skewed_keys(
                sample, keys, max_rows * fraction, max_buckets
            )
            if not skewed_counts:
                return cls(keys, order_by)
            is_skewed = reduce(
                operator.and_,
                (
                    col(key).isin(*values)
                    for key, values in zip(keys, zip(*skewed_counts))
                ),
            )
            boundaries = _compute_range_boundaries(
                sample.filter(is_skewed), sum(skewed_counts.values()), max_buckets
            )
        has_duplicate_boundaries = any(
            lower == upper for lower, upper in pairwise(boundaries)
        )
        return cls(
            keys,
            order_by,
            _bisect_right(boundaries, position),
            is_skewed,
            has_duplicate_boundaries,
        )

    @classmethod
    def by_stretch(
        cls, keys: Sequence[str], order_by: str, bucket: Column
    ) -> PartitionedOrdering:
        """Split every key by an explicit bucket column, such as the hour for data with one row per second."""
        return cls(keys, [order_by], bucket, lit(True))

    @property
    def group(self) -> list[str]:
        """The window's partition columns."""
        return [*self.keys] if self.stretch is None else [*self.keys, "stretch"]

    def window(self) -> WindowSpec:
        """Return the ordered window over a single bucket."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def without_ties(self, df: DataFrame, tiebreak: str) -> DataFrame:
        """Deduplicate on the key and sort columns, keeping the row with the smallest `tiebreak`."""
        df = self._with_stretch(df)
        if self.crowded:
            # Range boundaries cannot separate tied rows, so deduplicate skewed keys before the shuffle.
            deduplicated = keep_first(
                df.filter(_CUT), [*self.group, *self.order], [tiebreak]
            )
            df = df.filter(_WHOLE).unionByName(deduplicated)
        sort_key = struct(*self.order)
        is_duplicate = (
            lag(sort_key)
            .over(Window.partitionBy(*self.group).orderBy(*self.order, tiebreak))
            .eqNullSafe(sort_key)
        )
        return df.withColumn("tied", is_duplicate).filter("NOT tied").drop("tied")

    def with_neighbours(
        self, df: DataFrame, value: str, tiebreak: str | None = None
    ) -> DataFrame:
        """Add `previous` and `next`, the lag and lead of the non-null column `value` within each key.

        If an integer `tiebreak` column is given, rows are first deduplicated with `without_ties`.
        """
        df = self._with_stretch(df)
        deduplicated = self.without_ties(df, tiebreak) if tiebreak else df
        window = self.window()
        summary_window = self._across_stretches()
        windowed = deduplicated.withColumns(
            {"previous": lag(value).over(window), "next": lead(value).over(window)}
        )
        if self.stretch is None:
            return windowed
        # Aggregate each bucket's first and last values from the input rows to avoid shuffling them twice.
        tiebreak_col = col(tiebreak) if tiebreak else lit(0)
        bucket_endpoints = self._per_stretch(
            df,
            min_by(value, struct(*self.order, tiebreak_col)).alias("head"),
            max_by(value, struct(*self.order, bitwise_not(tiebreak_col))).alias("tail"),
        )
        adjacent_values = bucket_endpoints.select(
            *self.group,
            lag("tail").over(summary_window).alias("before"),
            lead("head").over(summary_window).alias("after"),
        )
        return windowed.filter(_WHOLE).unionByName(
            windowed.filter(_CUT)
            .join(adjacent_values, self.group)
            .withColumns(
                {
                    "previous": coalesce("previous", "before"),
                    "next": coalesce("next", "after"),
                }
            )
            .drop("before", "after")
        )

    def with_max_before(self, df: DataFrame, value: str, name: str) -> DataFrame:
        """Add the maximum `value` over the key's preceding rows, or null if there is none."""
        return self._accumulated(df, value, name, F.max, greatest, last_row=-1)

    def with_running_sum(self, df: DataFrame, value: str, name: str) -> DataFrame:
        """Add the per-key running sum of the non-null column `value`, including the current row."""
        return self._accumulated(
            df,
            value,
            name,
            F.sum,
            lambda local, prefix: local + zeroifnull(prefix),
            last_row=0,
        )

    def _accumulated(
        self,
        df: DataFrame,
        value: str,
        name: str,
        aggregate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        last_row: int,
    ) -> DataFrame:
        df = self._with_stretch(df)
        running_window = self.window().rowsBetween(Window.unboundedPreceding, last_row)
        windowed = df.withColumn(name, aggregate(value).over(running_window))
        if self.stretch is None:
            return windowed
        prefix_window = self._across_stretches().rowsBetween(
            Window.unboundedPreceding, -1
        )
        bucket_totals = self._per_stretch(df, aggregate(value).alias("total"))
        prefixes = bucket_totals.select(
            *self.group, aggregate("total").over(prefix_window).alias("carried")
        )
        joined = (
            windowed.filter(_CUT)
            .join(prefixes, self.group)
            .withColumn(name, combine(col(name), col("carried")))
        )
        return windowed.filter(_WHOLE).unionByName(joined.drop("carried"))

    def _with_stretch(self, df: DataFrame) -> DataFrame:
        if self.stretch is None or "stretch" in df.columns:
            return df
        # A non-nullable bucket lets the optimiser prune one side of the union when filtering on it.
        bucket = coalesce(self.stretch.cast("long"), lit(0))
        bucketed = checkpointed(df.filter(self.is_cut).withColumn("stretch", bucket))
        return df.filter(~self.is_cut).unionByName(bucketed, allowMissingColumns=True)

    def _per_stretch(self, df: DataFrame, *aggregations: Column) -> DataFrame:
        return df.filter(_CUT).groupBy(*self.group).agg(*aggregations)

    def _across_stretches(self) -> WindowSpec:
        """Return the window over bucket summaries. With one row per bucket, it is small even without keys."""
        return Window.partitionBy(*self.keys).orderBy("stretch")


def _find_skewed_keys(
    sample: DataFrame, keys: Sequence[str], threshold: float, max_keys: int
) -> dict[tuple, int]:
    """Return the sample row count of each key that exceeds `threshold`.

    Only the `max_keys` largest are returned. Any other key holds less than 1 / `max_keys` of the rows,
    a fraction of one task's share, and goes through the window without being split.
    """
    skewed_keys = (
        sample.groupBy(struct(*keys).alias("key"))
        .count()
        .filter(col("count") > threshold)
    )
    return dict(skewed_keys.orderBy(desc("count"), "key").limit(max_keys).collect())


def _compute_range_boundaries(
    sample: DataFrame, sample_size: int, max_buckets: int
) -> list[list[int]]:
    """Return boundaries that split the sample into at most about `max_buckets` equal-sized buckets.

    The sample is first reduced to a few rows per bucket, so the collected data does not grow with the table.
    """
    subsample = sample.sample(
        min(1.0, max_buckets * _HITS_PER_STRETCH / sample_size), seed=2
    ).select("position")
    return sorted(row.position for row in subsample.collect())[
        _HITS_PER_STRETCH::_HITS_PER_STRETCH
    ]


def _bisect_right(boundaries: list[list[int]], position: Column) -> Column:
    """Count the sorted `boundaries` at or before `position` using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(rank: Column, step: Column) -> Column:
        return when(
            try_element_at(boundary_array, rank + step) <= position, rank + step
        ).otherwise(rank)

    return F.aggregate(steps, lit(0), advance)

"""Global row indexes and prefix sums over a sort order, without moving all rows into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from curbflow.llm.workspace import Store
from curbflow.storage import stored

# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
_ROW_BITS = 33


def long_array(values: Sequence[int]) -> Column:
    """Build an `array<long>` literal, sent to the JVM as a single value rather than element by element."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def search_sorted(value: Column, boundaries: Column, max_size: int) -> Column:
    """Count the `boundaries` less than or equal to `value` using binary search. Return 0 for null.

    `boundaries` must be sorted in ascending order and have at most `max_size` elements.
    """
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length())))
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundaries, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str, store: Store = stored
) -> DataFrame:
    """Add a zero-based row index in `order_by` order. Tied rows get consecutive indexes."""
    partitioned_df = _range_partition(df, order_by, output_col, store)
    local_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return partitioned_df.withColumn(
        output_col,
        _compute_partition_offsets(partitioned_df, output_col, lit(1)) + local_index,
    )


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    weight_col: str,
    output_col: str,
    store: Store = stored,
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column `weight_col` in `order_by` order."""
    partitioned_df = _range_partition(df, order_by, output_col, store)
    window = (
        Window.partitionBy(shiftright(output_col, _ROW_BITS))
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum(weight_col).over(window) - col(weight_col)
    return partitioned_df.withColumn(
        output_col,
        _compute_partition_offsets(partitioned_df, output_col, col(weight_col))
        + local_sum,
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str], id_col: str, store: Store
) -> DataFrame:
    """Range-partition and sort the rows, encoding the partition ID and row number in `id_col`.

    The result is materialised so that the partition boundaries cannot change on recomputation.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return store(partitioned_df.withColumn(id_col, monotonically_increasing_id()))


def _compute_partition_offsets(
    partitioned_df: DataFrame, id_col: str, weight: Column
) -> Column:
    """Return the total weight of all preceding partitions. Collects only one value per shuffle partition."""
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    totals = dict(partitioned_df.groupBy(partition_id).agg(F.sum(weight)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return get(long_array(list(accumulate(ordered_totals, initial=0))), partition_id)

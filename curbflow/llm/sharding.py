"""Sharding along a Hilbert curve, so that a filter on any of several columns can skip most shards.

Each column is quantised into cells that hold equally many rows. The curve visits the cells of that grid by single
steps, so a run of it covers a compact block, with a narrow range in every column. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    get,
    getbit,
    greatest,
    grouping_id,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from curbflow.llm.sequences import (
    search_sorted,
    long_array,
    with_row_index,
    with_prefix_sum,
)
from curbflow.llm.workspace import Store, workspace

# The table of the curve's turns has dimensions * 4 ** dimensions entries.
MAX_DIMENSIONS = 6


def hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`: the rows sorted by curve index and `key`, cut into `shards` runs.

    The runs' row counts are at most one apart. With `weight`, a column of sizes, their total sizes are as near
    equal as whole rows allow instead. `slot` counts from 0 within a shard. Dimensions may be of any ordered type
    and are quantised to `bits` bits by their exact quantiles. A crowded cell is spread over tasks and shards by `key`.

    Every row is returned once. Nulls sort first in a dimension or key, and weigh nothing. Repeated rows take
    neighbouring places. With fewer rows than shards, some shards stay empty, and an empty table gives no rows.
    Columns that have one of the three new names are replaced; all others are kept.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    if {"curve_index", "shard", "slot"} & {*dimensions, key, weight}:
        raise ValueError("a column that sharding replaces cannot also steer it")
    with workspace(rows.sparkSession) as store:
        total = rows.count()
        index = hilbert_index(
            _quantile_cells(rows, dimensions, total, bits, store), bits
        )
        placed = with_row_index(
            rows.withColumn("curve_index", index), ["curve_index", key], "slot"
        )
        starts = weight and _compute_weighted_shard_starts(
            placed, weight, shards, store
        )
    starts = long_array(
        starts or [-(-shard * total // shards) for shard in range(shards)]
    )
    placed = placed.withColumn("shard", search_sorted(col("slot"), starts, shards) - 1)
    return placed.withColumn("slot", col("slot") - get(starts, col("shard")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table with a folder per shard. Each file holds its rows in curve order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per shard, its number of rows and a struct of `min` and `max` for each dimension, to choose shards by."""
    bounds = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a grid point, given as one integer of `bits` bits per dimension."""
    dimensions = len(cells)
    if not (1 <= dimensions <= MAX_DIMENSIONS and 1 <= dimensions * bits <= 63):
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions, and 63 bits in all"
        )
    digits, successors = (
        long_array(table) for table in _build_hilbert_tables(dimensions)
    )

    def descend(walk: Column, level: Column) -> Column:
        corner = sum(
            getbit(walk.point[axis], level) * (1 << axis) for axis in range(dimensions)
        )
        turn = (shiftleft(walk.frame, dimensions) + corner).cast("int")
        return _hilbert_state(
            walk.point,
            get(successors, turn),
            shiftleft(walk.place, dimensions) + get(digits, turn),
        )

    origin = lit(0).cast("long")
    levels = sequence(lit(bits - 1), lit(0))
    return aggregate(
        levels,
        _hilbert_state(array(*cells), origin, origin),
        descend,
        lambda walk: walk.place,
    )


def _hilbert_state(point: Column, frame: Column, place: Column) -> Column:
    return struct(point.alias("point"), frame.alias("frame"), place.alias("place"))


def _build_hilbert_tables(dimensions: int) -> tuple[list[int], list[int]]:
    """For each frame and corner of a cube: when the curve visits that corner, and in which frame.

    A frame is the corner at which the curve enters the cube and the axis along which it leaves. Within it the
    corners are visited in Gray-code order (Hamilton and Rau-Chaplin, "Compact Hilbert indices", 2008).
    """
    corners = 1 << dimensions

    def rotated_gray(number: int, by: int) -> int:
        code = (number ^ number >> 1) << by % dimensions
        return (code | code >> dimensions) % corners

    digits = [0] * (dimensions * corners**2)
    successors = [0] * (dimensions * corners**2)
    for frame in range(dimensions * corners):
        axis, entry = divmod(frame, corners)
        for digit in range(corners):
            turn = frame * corners + (rotated_gray(digit, axis + 1) ^ entry)
            even = (digit + 1) // 2 * 2
            inner_axis = (even & -even).bit_length() - 1 if digit else 0
            inner_entry = rotated_gray(max(even - 2, 0), axis + 1)
            digits[turn] = digit
            successors[turn] = (axis + inner_axis + 1) % dimensions * corners + (
                entry ^ inner_entry
            )
    return digits, successors


def _quantile_cells(
    rows: DataFrame, dimensions: Sequence[str], total: int, bits: int, store: Store
) -> list[Column]:
    """Per dimension, the cell of a row's value. At most 2 ** bits border values per dimension are collected."""
    names = [f"value_{axis}" for axis in range(len(dimensions))]
    counts = (
        rows.select(*dimensions)
        .toDF(*names)
        .groupingSets([[name] for name in names], *names)
        .agg(grouping_id().alias("grouping"), count("*").alias("n"))
    )
    # Sorted by grouping id, the dimensions follow one another, each with `total` rows.
    counts = with_prefix_sum(counts, ["grouping", *names], "n", "before", store)
    low, high = (
        expr(f"({end}) * {1 << bits} div {max(total, 1)}")
        for end in ("before", "before + n")
    )
    middle = shiftright(low + high, 1).alias("middle")
    borders = sorted(
        counts.filter(low < high).select(middle, *names).collect(),
        key=lambda row: row.middle,
    )

    cells = []
    for axis, (dimension, name) in enumerate(zip(dimensions, names)):
        own = [row for row in borders if row[name] is not None]
        values = array(
            *(lit(row[name]).cast(rows.schema[dimension].dataType) for row in own)
        )
        numbers = long_array([0, *(row.middle - (axis << bits) for row in own)])
        cells.append(get(numbers, search_sorted(col(dimension), values, len(own))))
    return cells


def _compute_weighted_shard_starts(
    placed: DataFrame, weight: str, shards: int, store: Store
) -> list[int] | None:
    """The first position of each shard if a row goes where its middle falls; None if nothing has any weight."""
    sizes = placed.select(
        "slot", greatest(col(weight).cast("long"), lit(0)).alias("size")
    )
    total, end = sizes.agg(F.sum("size"), count("*")).first()
    if not total:
        return None
    shard = expr(
        f"least(cast(2 * before + size as decimal(25)) * {shards} div {2 * total}, {shards - 1})"
    )
    firsts = dict(
        with_prefix_sum(sizes, ["slot"], "size", "before", store)
        .groupBy(shard)
        .min("slot")
        .collect()
    )
    starts = [end]
    for number in reversed(range(shards)):
        starts.append(firsts.get(number, starts[-1]))
    return starts[:0:-1]

"""Tests that skewed keys are split, and that split windows and bucketed medians match their standard equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead

from curbflow.operators.medians import compute_median_bounds
from curbflow.operators.ordering import MAX_KEY_ROWS_SETTING, PartitionedOrdering
from curbflow.session import session_settings
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: one key has a third of the rows, and half of those share a sort value."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id",
        "if(id % 3 = 0, 'shared', string(id % 700)) AS key",
        "if(id % 6 = 0, 77, pmod(hash(id), 3000)) AS place",
        "pmod(hash(id, 1), 100) - 50 AS value",
    )


def balanced(spark, df, order_cols):
    with session_settings(spark, {MAX_KEY_ROWS_SETTING: 1_000}):
        return PartitionedOrdering.balanced(df, ["key"], order_cols)


def test_keys_below_row_limit_are_not_split(rows):
    assert PartitionedOrdering.balanced(rows, ["key"], ["place", "id"]).group == ["key"]


def test_skewed_key_is_split_even_within_ties(spark, rows):
    ordering = balanced(spark, rows, ["place", "id"])
    partition_sizes = (
        ordering.with_neighbours(rows, "value").groupBy(ordering.group).count()
    )
    assert partition_sizes.select(F.max("count")).first()[0] <= 1_000


def test_split_windows_match_standard_windows(spark, rows):
    ordering = balanced(spark, rows, ["place", "id"])
    actual = ordering.with_running_sum(
        ordering.with_neighbours(rows, "value"), "value", "sum"
    )
    window = Window.partitionBy("key").orderBy("place", "id")
    expected = rows.select(
        "id",
        lag("value").over(window),
        lead("value").over(window),
        F.sum("value").over(window),
        F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    actual = ordering.with_max_before(actual, "id", "max")
    assert collect_tuples(
        actual, "id", "previous", "next", "sum", "max"
    ) == collect_tuples(expected)


def test_deduplication_keeps_first_tied_row(spark, rows):
    deduplicated = balanced(spark, rows, ["place"]).without_ties(rows, "id")
    assert collect_tuples(deduplicated, "id") == collect_tuples(
        rows.groupBy("key", "place").agg(F.min("id").alias("id")), "id"
    )


@pytest.mark.parametrize("crowded", [True, False])
def test_neighbours_skip_tied_rows_across_partition_boundaries(spark, rows, crowded):
    rows = rows if crowded else rows.filter("place != 77")
    ordering = balanced(spark, rows, ["place"])
    assert ordering.group == ["key", "stretch"] and ordering.crowded == crowded
    window = Window.partitionBy("key").orderBy("place")
    deduplicated = rows.groupBy("key", "place").agg(F.min("id").alias("id"))
    expected = deduplicated.select(
        "id", lag("id").over(window), lead("id").over(window)
    )
    actual = ordering.with_neighbours(rows, "id", tiebreak="id")
    assert collect_tuples(actual, "id", "previous", "next") == collect_tuples(expected)


@pytest.mark.parametrize("band_bits", [0, 3, 20])
def test_bucketed_medians_are_exact(spark, band_bits):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(-40, 40) for _ in range(size)]
        for size in [*range(1, 30), 500, 501]
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value long"
    )
    assert collect_tuples(
        compute_median_bounds(
            df.groupBy("key", "value").count(), ["key"], "value", band_bits
        )
    ) == [
        (key, statistics.median_low(group), statistics.median_high(group))
        for key, group in groups.items()
    ]

"""Tests for Hilbert curve sharding."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, concat_ws, expr, lit

from curbflow.llm import plans
from curbflow.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.support import (
    index_by_id,
    get_physical_plan,
    read_table_rows,
    with_extra_columns,
)


def get_shard_sizes(rows):
    """Return row counts per shard, asserting that slots have no gaps and shards cover consecutive curve ranges."""
    slots_by_shard = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    for row in sorted_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(
        prev["curve_index"] <= curr["curve_index"]
        for prev, curr in pairwise(sorted_rows)
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    coords = [
        expr(f"(id >> {axis * bits}) % {1 << bits}") for axis in range(dimensions)
    ]
    curve = sorted(
        spark.range(1 << dimensions * bits)
        .select(hilbert_index(coords, bits), array(*coords))
        .collect()
    )
    assert [index for index, _ in curve] == list(range(1 << dimensions * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1], curr[1])) == 1
        for prev, curr in pairwise(curve)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(4_096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id div 64) AS y"
    )
    write_shards(hilbert_shards(df, ["x", "y"], 16), f"{tmp_path}/shards")
    bounds = compute_shard_bounds(
        spark.read.parquet(f"{tmp_path}/shards"), ["x", "y"]
    ).collect()
    assert [row.n_rows for row in bounds] == [256] * 16
    assert sum(row.x.min <= 40 <= row.x.max for row in bounds) == 4
    assert sum(row.y.min <= 100 <= row.y.max for row in bounds) == 4


def test_handles_nulls_duplicates_skew_and_column_collisions(spark):
    rows = (
        [(doc_id, "hot", 1.0) for doc_id in range(50)]
        + [(7, "b", float("nan"))] * 5
        + [(None, None, None)] * 3
    )
    df = spark.createDataFrame(rows, "doc_id long, source string, n double")
    extra_columns = "shard", "slot", "curve_index", "before", "value_0"
    actual = hilbert_shards(
        with_extra_columns(df, *extra_columns), ["source", "n"], 7
    ).collect()
    assert sorted(get_shard_sizes(actual).values()) == [8] * 5 + [9] * 2
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert {(row.before, row.value_0) for row in actual} == {("extra", "extra")}
    assert {row.shard for row in actual if row.source is None} == {0}


def test_weighted_sharding_balances_size_instead_of_row_count(spark):
    df = spark.range(600).selectExpr(
        "id AS doc_id", "if(id % 50 = 0, NULL, id) AS size"
    )
    actual = hilbert_shards(df, ["size"], 5, weight="size").collect()
    totals = [
        sum(row.size or 0 for row in actual if row.shard == shard)
        for shard in get_shard_sizes(actual)
    ]
    assert len(totals) == 5
    assert all(abs(total - sum(totals) / 5) < 600 for total in totals)


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_rows_than_shards(spark, count):
    df = spark.range(count).selectExpr(
        "id AS doc_id", "string(NULL) AS source", "0 AS size"
    )
    assert (
        list(
            get_shard_sizes(
                hilbert_shards(df, ["source"], 5, weight="size").collect()
            ).values()
        )
        == [1] * count
    )


def test_documents_split_into_forty_equal_shards_without_python_udfs(spark, medium_dir):
    result_df = plans.document_shards(spark, medium_dir)
    actual = index_by_id(result_df)
    assert get_shard_sizes(actual.values()) == dict.fromkeys(
        range(40), len(actual) // 40
    )
    for doc in read_table_rows(medium_dir, "documents"):
        text_bytes = (doc["text"] or "").encode()
        row = actual[doc["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
    assert "Python" not in get_physical_plan(result_df)


def test_sizes_and_checksums_are_computed_after_sharding(spark, small_dir, monkeypatch):
    def shard_and_corrupt_text(df, *args):
        return hilbert_shards(df, *args).withColumn(
            "text", concat_ws("", "text", lit("é"))
        )

    # Simulate text corruption during sharding.
    monkeypatch.setattr(plans.sharding, "hilbert_shards", shard_and_corrupt_text)
    actual = index_by_id(plans.document_shards(spark, small_dir))
    for doc in read_table_rows(small_dir, "documents"):
        text_bytes = ((doc["text"] or "") + "é").encode()
        row = actual[doc["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )

"""Tests for approximate nearest-neighbour search with random-projection forests, checked against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from curbflow.llm import neighbours, plans
from curbflow.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    get_probed_regions,
)
from tests.llm.support import read_table_rows, with_extra_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def ranked(result_df):
    matches_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        matches_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(matches_by_query[row.query_id])
    return matches_by_query


def compute_recall(matches_by_query, vectors, k):
    """Return recall@k, asserting that each query has k distinct matches with exact scores in descending order."""
    hits = 0
    for query_id, matches in matches_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        ids = [vec_id for vec_id, _ in matches]
        assert len(set(ids)) == k
        assert [score for _, score in matches] == pytest.approx(
            sorted(scores[ids], reverse=True), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(matches_by_query))


def make_clustered_vectors(count):
    """Generate vectors with widely varying norms, clustered around 40 centroids."""
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(40, 24))[rng.integers(0, 40, count)] + rng.normal(
        0, 0.25, (count, 24)
    )
    return directions * rng.uniform(0.5, 2, (count, 1))


def test_embedding_neighbours_meet_recall_target(spark, large_dir):
    rows = sorted(
        read_table_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = ranked(plans.embedding_neighbours(spark, large_dir))
    assert sorted(actual) == list(range(0, len(rows), 20))
    assert (
        compute_recall(actual, np.array([row["embedding"] for row in rows]), 20) >= 0.9
    )


def test_inner_product_search_meets_recall_target_across_segments_and_blocks(spark):
    vectors = make_clustered_vectors(3_000)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, k=10, leaf_size=16, segment_values=24_000)
    actual = ranked(
        find_nearest_neighbours(
            index_df, vectors_df.filter("vec_id % 20 = 0"), k=10, block_queries=50
        )
    )
    assert (index_df.count(), len(actual)) == (3, 150)
    assert compute_recall(actual, vectors, 10) >= 0.9


def test_queries_on_clustered_vectors_prune_most_regions(spark):
    vectors = make_clustered_vectors(12_000)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index_df = build_index(
        vectors_df,
        k=10,
        trees=4,
        leaf_size=16,
        segment_values=2_160,
        sample_values=96_000,
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    segments = index_df.filter("segment IS NOT NULL").collect()
    indexed_ids = np.concatenate(
        [neighbours._SegmentIndex.from_bytes(row.trees).ids for row in segments]
    )
    assert (len({row.region for row in segments}), sorted(indexed_ids)) == (
        64,
        list(range(12_000)),
    )
    assert get_probed_regions(index_df, queries_df).count() <= 600 * 64 / 3
    assert (
        compute_recall(
            ranked(find_nearest_neighbours(index_df, queries_df, k=10)), vectors, 10
        )
        >= 0.9
    )


def test_unclustered_vectors_with_duplicates_meet_recall_target_in_balanced_segments(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(6_000, 24))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        [*enumerate(vectors.tolist()), (6_001, [1.0])], VECTOR_SCHEMA
    )
    index_df = build_index(vectors_df, k=10, leaf_size=16, segment_values=7_200)
    sizes = [
        len(neighbours._SegmentIndex.from_bytes(row.trees).ids)
        for row in index_df.filter("segment >= 0").collect()
    ]
    assert sum(sizes) == 6_001 and max(sizes) < 1.25 * 300
    assert (
        compute_recall(
            ranked(
                find_nearest_neighbours(
                    index_df, vectors_df.filter("vec_id % 20 = 0"), k=10
                )
            ),
            vectors,
            10,
        )
        >= 0.9
    )


def test_ranking_resolves_score_differences_below_float32_precision(spark):
    vectors_df = spark.createDataFrame(
        [(n, [1.0 + n * 1e-13, 0.5]) for n in range(40)], VECTOR_SCHEMA
    )
    actual = ranked(
        find_nearest_neighbours(
            build_index(vectors_df, k=3), vectors_df.filter("vec_id = 0"), k=3
        )
    )
    assert [vec_id for vec_id, _ in actual[0]] == [39, 38, 37]


def test_tuned_leaf_budget_is_small_for_clustered_vectors():
    rng = np.random.default_rng(0)
    forest = neighbours._SegmentIndex.grown(
        np.arange(8_192), make_clustered_vectors(8_192), 8, 32, rng
    ).tuned(10, 0.97, rng)
    assert all(sorted(tree) == list(range(8_192)) for tree in forest.members.tolist())
    assert forest.budget * 32 < 8_192 / 4


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [(n, [1.0, 0.1]) for n in range(300)] + [
        (0, [1.0, 0.1]),
        (300, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (401, None),
        (402, []),
        (403, [0.0, -0.0]),
        (404, [9.0, None]),
        (405, [nan, 9.0]),
        (406, [infinity, 1.0]),
    ]
    rows += [
        (407, [1.0, -infinity]),
        (500, [1.0, 2.0, 3.0]),
        (501, [1.0, 1.0, -2.0]),
        (502, [5.0]),
    ]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        "dimensions",
        "segment",
        "count",
        "score",
    )
    actual = ranked(
        find_nearest_neighbours(
            build_index(vectors_df, k=3, segment_values=200), vectors_df, k=3
        )
    )
    assert set(actual) == {*range(301), 500, 501}
    assert actual[1] == [(0, 1.01), (2, 1.01), (3, 1.01)]
    assert actual[300] == [(0, -1.0), (1, -1.0), (2, -1.0)]
    assert actual[500] == [(501, -3.0)]


def test_empty_inputs_return_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), single_row_df).count() == 0
    assert find_nearest_neighbours(build_index(single_row_df), empty_df).count() == 0

"""Tests for source mixing with a low-discrepancy schedule."""

from collections import Counter, defaultdict

import pytest

from curbflow.llm import plans
from curbflow.llm.mixing import (
    build_mixture,
    sample_documents,
    compute_mixture_targets,
    get_source_sizes,
)
from tests.llm.support import index_by_id, read_table_rows, with_extra_columns

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"
TARGETS = {"a": 5_000, "b": 2_000, None: 1_003}


@pytest.fixture(scope="module")
def sized(spark):
    return spark.createDataFrame(
        [(n, ["a", "b", "b", None][n % 4], 5 + n % 37) for n in range(400)],
        SIZED_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def pieces(sized):
    return sorted(
        build_mixture(sized, TARGETS, block_tokens=10).collect(),
        key=lambda row: (row.slot, row.slot_offset),
    )


def test_excess_from_capped_sources_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 50}
    weights = {"a": 5, "b": 2, "c": 1, "d": 1}
    assert compute_mixture_targets(sizes, weights, 1_000) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }
    assert compute_mixture_targets({"a": 10, None: 10}, {"a": 3, None: 1}, 20) == {
        "a": 15,
        None: 5,
    }
    assert compute_mixture_targets({"a": 10}, {"a": 1}, 100) == {"a": 30}


def test_blocks_are_fully_packed_and_sources_meet_targets(pieces):
    tokens_by_slot = Counter()
    tokens_by_source = Counter()
    for piece in pieces:
        assert piece.slot_offset == tokens_by_slot[piece.slot]
        tokens_by_slot[piece.slot] += piece.n_tokens
        tokens_by_source[piece.source] += piece.n_tokens
    assert tokens_by_source == TARGETS
    assert list(tokens_by_slot) == list(range(801))
    assert Counter(tokens_by_slot.values()) == {10: 800, 3: 1}


def test_every_mixture_prefix_approximates_target_proportions(pieces):
    block_counts = Counter()
    for slot, source in {piece.slot: piece.source for piece in pieces}.items():
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - (slot + 1) * target / 8_003) < 3
            for name, target in TARGETS.items()
        )


def test_epoch_reads_each_token_once_before_next_epoch(pieces):
    tokens_by_epoch = defaultdict(list)
    for piece in pieces:
        tokens_by_epoch[piece.source, piece.epoch] += [
            (piece.doc_id, piece.first_token + n) for n in range(piece.n_tokens)
        ]
    source_tokens = {
        (n, token) for n in range(0, 400, 4) for token in range(5 + n % 37)
    }
    assert all(len(tokens) == len(set(tokens)) for tokens in tokens_by_epoch.values())
    assert (
        set(tokens_by_epoch["a", 0])
        == set(tokens_by_epoch["a", 1])
        == source_tokens
        > set(tokens_by_epoch["a", 2])
    )
    assert tokens_by_epoch["a", 0] != tokens_by_epoch["a", 1]


def test_mixture_depends_on_seed_but_not_partitioning(sized, pieces):
    assert set(
        build_mixture(sized.repartition(7), TARGETS, block_tokens=10).collect()
    ) == set(pieces)
    assert set(build_mixture(sized, TARGETS, block_tokens=10, seed=1).collect()) != set(
        pieces
    )


def test_handles_nulls_duplicates_large_document_and_column_collisions(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", 2),
        (2, "a", None),
        (3, "b", 0),
        (4, "c", 10**6),
        (5, "d", 9),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA),
        "epoch",
        "name",
        "copies",
        "row",
        "before",
    )
    sampled_df = sample_documents(
        docs_df.filter("size > 0"),
        build_mixture(docs_df, {"a": 20, "b": 5, "c": 1_400_000, "unknown": 5}),
    )
    assert sampled_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == {1: 4, None: 2, 4: 1}


def test_empty_input_returns_empty_mixture(spark):
    empty_df = spark.createDataFrame([], SIZED_DOCUMENT_SCHEMA)
    assert get_source_sizes(empty_df) == {}
    assert build_mixture(empty_df, TARGETS).count() == 0


def test_reports_sampled_tokens_per_row_for_duplicate_or_null_ids(spark, tmp_path):
    rows = [(1, "one two", "a")] * 3 + [
        (1, "word " * 12, "b"),
        (None, "word " * 30, "b"),
        (None, None, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = plans.source_mixture(spark, str(tmp_path)).collect()
    tokens_by_source = Counter()
    for row in actual:
        assert row.taken <= 3 * row.size
        tokens_by_source[row.source] += row.taken
    assert (len(actual), tokens_by_source) == (len(rows), {"a": 18, "b": 30, None: 0})


def test_source_mixture_meets_targets(spark, medium_dir):
    actual = index_by_id(plans.source_mixture(spark, medium_dir))
    docs = read_table_rows(medium_dir, "documents")
    sizes, tokens_by_source = Counter(), Counter()
    for doc in docs:
        row = actual[doc["doc_id"]]
        assert (
            0
            <= row["taken"]
            <= 3 * row["size"]
            == 3 * len(doc["text"].encode().split())
        )
        sizes[doc["source"]] += row["size"]
        tokens_by_source[doc["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in actual.values()}
    tokens_per_weight = [
        targets[name] / (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))
    ]
    uncapped = [
        ratio
        for ratio, name in zip(tokens_per_weight, sorted(sizes))
        if targets[name] < 3 * sizes[name]
    ]
    assert {row["source"]: row["source_size"] for row in actual.values()} == sizes
    assert uncapped == pytest.approx([max(tokens_per_weight)] * len(uncapped))
    assert sum(targets.values()) == pytest.approx(sizes.total())
    assert tokens_by_source == pytest.approx(targets, abs=0.5)

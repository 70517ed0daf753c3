"""Tests for the Hamming distance join and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest

from curbflow.llm import near_duplicates, plans, plans_sql
from curbflow.llm.hamming import SignatureLayout, find_shared_keys
from curbflow.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    drop_near_duplicates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    index_by_id,
    documents,
    replace_words,
    prose,
    run_sql_by_id,
    with_extra_columns,
)


def brute_force_groups(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return {
        n: (len(shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    }


def groups(spark, texts, **options):
    rows_by_id = index_by_id(
        find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(**options))
    )
    return {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in rows_by_id.items()
    }


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared in each verification step."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    return pair_counts


@pytest.mark.parametrize(
    "layout",
    [SignatureLayout(), SignatureLayout(4, 6, 2, 8), SignatureLayout(8, 16, 0, 1)],
)
def test_signatures_within_max_distance_share_key_for_any_mismatch_positions(layout):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1 << layout.bits, (300, layout.symbols))
    # The first row is the worst case: its mismatches are spread as evenly as possible across chunks.
    spread_positions = np.argsort(
        np.arange(layout.symbols) % layout.chunk_symbols, kind="stable"
    )
    positions = np.array(
        [spread_positions, *(rng.permutation(layout.symbols) for _ in range(299))]
    )

    def shares_key(n_mismatches):
        mutated = values.copy()
        mutated[np.arange(300)[:, None], positions[:, :n_mismatches]] ^= 1
        return (
            layout.keys(layout.packed(values)) == layout.keys(layout.packed(mutated))
        ).any(axis=1)

    assert shares_key(layout.max_distance).all()
    assert not shares_key(layout.max_distance + 1)[0]


def test_hamming_join_finds_all_pairs_within_max_distance(spark):
    layout = SignatureLayout(3, 4, 1, 2)
    values = np.random.default_rng(1).integers(0, 4, (150, layout.symbols))
    signatures_df = spark.createDataFrame(
        list(enumerate(layout.packed(values).tolist())),
        "node long, signature array<long>",
    )
    keys_df = find_shared_keys(signatures_df, layout).join(signatures_df, "node")
    pairs_df = (
        keys_df.toDF("a", "key", "one")
        .join(keys_df.toDF("b", "key", "other"), "key")
        .filter("a < b")
    )
    pairs_df = pairs_df.select("a", "b", layout.distance("one", "other"))
    all_pairs = {
        (a, b, int((values[a] != values[b]).sum()))
        for a, b in combinations(range(150), 2)
    }
    close_pairs = {pair for pair in all_pairs if pair[2] <= layout.max_distance}
    assert (
        close_pairs and close_pairs <= set(map(tuple, pairs_df.collect())) <= all_pairs
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"crowded_bucket": 1, "links_per_task": 40}],
    ids=["usual", "crowded"],
)
def test_near_threshold_pairs_and_transitive_chains_match_brute_force(spark, options):
    rng, texts = random.Random(5), []
    for seed in range(12):
        original = prose(seed, 80)
        texts += [
            replace_words(original, *rng.sample(range(80), rng.randint(1, 3)))
            for _ in range(12)
        ]
    chain_words = prose(99, 400).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    assert groups(spark, texts, **options) == brute_force_groups(texts)


def test_handles_short_empty_and_very_long_texts(spark):
    long_text = prose(1, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        "a " * 9,
        "a " * 30,
    ]
    texts += [
        long_text,
        replace_words(long_text, 59_999),
        f"{long_text} {prose(2, 30_000)}",
    ]
    assert groups(spark, texts) == brute_force_groups(texts)


def test_large_duplicate_groups_and_boilerplate_need_few_comparisons(spark, compared):
    original = prose(0, 200)
    boilerplate = prose(1, 60)
    rng = random.Random(2)
    texts = [
        replace_words(original, *rng.sample(range(200), 3)) for _ in range(300)
    ] + [original] * 300
    texts += [f"{boilerplate} {prose(seed, 40)}" for seed in range(2, 302)]
    actual = groups(spark, texts, crowded_bucket=10)
    assert [actual[n][1] for n in range(900)] == [0] * 600 + list(range(600, 900))
    assert sum(compared) < 600


def test_keeps_one_row_per_group_with_duplicates_nulls_and_column_collisions(spark):
    rows = [
        (None, prose(1)),
        (5, replace_words(prose(1), 3)),
        (2, prose(2)),
        (2, prose(2)),
        (2, prose(3)),
        (None, None),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "row", "node", "columns", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [*rows[1:3], *rows[4:]], key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert groups(spark, []) == {}


def test_duplicate_groups_match_reference_sql(spark, medium_dir):
    assert index_by_id(plans.duplicate_groups(spark, medium_dir)) == run_sql_by_id(
        plans_sql.DUPLICATE_GROUPS, medium_dir
    )

"""Tests for detecting and removing benchmark contamination."""

import random
from dataclasses import replace

import pytest

from curbflow.llm import decontamination, plans, plans_sql
from curbflow.llm.decontamination import (
    with_overlap,
    drop_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    index_by_id,
    documents,
    get_physical_plan,
    prose,
    run_sql_by_id,
    with_extra_columns,
)

BENCHMARK_TEXT = "one two three four five six seven eight nine ten élan twelve"


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def overlaps(docs_df, benchmark_df, **options):
    return {
        doc_id: row["overlap"]
        for doc_id, row in index_by_id(
            with_overlap(docs_df, benchmark_df, **options)
        ).items()
    }


def test_matches_ignore_case_and_punctuation_and_never_span_documents(spark):
    words = BENCHMARK_TEXT.split()
    texts = [
        "Ünder: " + ", ".join(words[:10]).upper() + "!",
        " ".join(words[:9]),
        " ".join(words[9:]),
        " ".join(words[1:]).replace("é", "É"),
        f"{prose(1, 100_000)} {BENCHMARK_TEXT} a short item",
        None,
        "",
    ]
    benchmark_df = benchmark(
        spark,
        (9, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (10, "Short item."),
        (11, None),
        (12, "..."),
        (None, "a"),
    )
    actual = overlaps(documents(spark, texts).coalesce(1), benchmark_df)
    assert [
        (actual[n]["n_words"], actual[n]["n_hit"], actual[n]["item_ids"])
        for n in range(len(texts))
    ] == [
        (11, 10, ["9"]),
        (9, 0, []),
        (3, 0, []),
        (11, 0, []),
        (100_015, 15, ["10", "9"]),
        (0, 0, []),
        (0, 0, []),
    ]


@pytest.mark.parametrize("broadcast_text_bytes", [1 << 20, 200])
def test_overlap_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_text_bytes
):
    rng = random.Random(3)
    texts = [rng.choices("abcd", k=rng.randint(2, 40)) for _ in range(60)]
    items = [rng.choices("abcd", k=rng.randint(2, 8)) for _ in range(12)]
    benchmark_df = benchmark(
        spark, *((n, " ".join(item)) for n, item in enumerate(items))
    )
    docs_df = documents(spark, map(" ".join, texts))
    actual = overlaps(
        docs_df, benchmark_df, window_words=4, broadcast_text_bytes=broadcast_text_bytes
    )
    for doc_id, text in enumerate(texts):
        matches = [
            (str(n), position)
            for n, item in enumerate(items)
            for ngram in (item[i : i + 4] for i in range(max(len(item) - 3, 1)))
            for i in range(len(text))
            if text[i : i + len(ngram)] == ngram
            for position in range(i, i + len(ngram))
        ]
        covered = [
            position
            for span in actual[doc_id]["spans"]
            for position in range(span["first_word"], span["end_word"])
        ]
        assert covered == sorted({position for _, position in matches})
        assert actual[doc_id]["item_ids"] == sorted({item for item, _ in matches})


def test_hash_collision_is_not_a_match():
    index = decontamination._NgramIndex.of([("1", b"same hash")], 10)
    assert index.overlaps([b"same hash"])[0][2] == ["1"]
    assert replace(index, data=b" else word ").overlaps([b"same hash"]) == [(2, [], [])]


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    rows = [
        (1, f"Ça va? {BENCHMARK_TEXT}. Très bien, {BENCHMARK_TEXT}"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "overlap", "row"
    )
    benchmark_df = benchmark(spark, (1, BENCHMARK_TEXT))
    redacted_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated_documents(docs_df, benchmark_df)
    assert redacted_df.columns == filtered_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        "Ça va? . Très bien, ",
        "clean",
        "clean",
        None,
    ]
    assert filtered_df.collect() == docs_df.collect()[1:]


def test_handles_empty_inputs(spark):
    assert overlaps(documents(spark, []), benchmark(spark, (1, BENCHMARK_TEXT))) == {}
    assert (
        overlaps(documents(spark, [BENCHMARK_TEXT]), benchmark(spark))[0]["n_hit"] == 0
    )


def test_benchmark_overlap_matches_reference_sql_without_shuffle(spark, medium_dir):
    result_df = plans.benchmark_overlap(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert index_by_id(result_df) == run_sql_by_id(
        plans_sql.BENCHMARK_OVERLAP, medium_dir
    )

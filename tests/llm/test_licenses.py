"""Tests for licence notice detection and SPDX expression parsing."""

import re

import pytest

from curbflow.llm import plans
from curbflow.llm.licenses import (
    UNKNOWN_PERMISSIVENESS,
    evaluate,
    to_postfix,
    with_licenses,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    index_by_id,
    documents,
    prose,
    read_table_rows,
    with_extra_columns,
)


@pytest.mark.parametrize(
    "expression, postfix, freedom",
    [
        ("MIT", "MIT", 0.9),
        ("MIT OR GPL-2.0+ AND CC-BY-NC-4.0", "MIT GPL-2.0+ CC-BY-NC-4.0 AND OR", 0.9),
        (
            "( MIT or GPL-3.0-only ) and CC-BY-NC-4.0",
            "MIT GPL-3.0-only OR CC-BY-NC-4.0 AND",
            0.1,
        ),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception-2.0",
            "MIT GPL-2.0 Classpath-exception-2.0 WITH AND",
            0.625,
        ),
        ("( ( CC0-1.0 ) ) * / OR MIT", "CC0-1.0", 1.0),
        ("LicenseRef-own AND MIT", "LicenseRef-own MIT AND", UNKNOWN_PERMISSIVENESS),
    ],
)
def test_expressions_follow_operator_precedence(expression, postfix, freedom):
    assert to_postfix(expression.split())[1] == postfix.split()
    assert evaluate(postfix.split())[0] == freedom


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "MIT OR",
        "AND MIT",
        "( MIT",
        "( )",
        "( MIT ) WITH x",
        "MIT WITH ( x )",
        "MIT WITH x WITH y",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression.split())


def test_detects_notices_and_spdx_tags_anywhere_in_text(spark):
    texts = [
        "Ünder the MIT\n  License, or CC-BY-NC.",
        "submit licenses; émit license; cc",
        "é /* SPDX-License-Identifier: (MIT OR CC-BY-NC-4.0) */",
        "<!-- spdx-license-identifier:Apache-2.0--> All rights reserved",
        "SPDX-License-Identifier: MIT AND\nGPL-3.0",
        f"{prose(1, 100_000)} apache license apache license",
        "SPDX-License-Identifier: " + "(" * 5_000 + "MIT" + ")" * 5_000,
    ]
    actual = [
        row["licenses"]
        for _, row in sorted(
            index_by_id(with_licenses(documents(spark, texts))).items()
        )
    ]
    assert [(licenses["labels"], licenses["score"]) for licenses in actual] == [
        (["cc-by", "cc-by-nc", "mit"], 0.1),
        ([], UNKNOWN_PERMISSIVENESS),
        (["cc-by", "cc-by-nc", "mit"], 0.9),
        (["apache", "reserved"], 0.0),
        (["unknown"], UNKNOWN_PERMISSIVENESS),
        (["apache"], 0.9),
        (["mit"], 0.9),
    ]
    assert [
        notice["word"] for notice in actual[0]["notices"] + actual[5]["notices"]
    ] == [2, 5, 5, 100_000, 100_002]
    assert actual[2]["expressions"] == ["(MIT OR CC-BY-NC-4.0)"]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, None), (1, ""), (2, "cc by"), (2, "cc by")]
    actual = with_licenses(
        with_extra_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "licenses", "score"
        )
    ).collect()
    assert [(row.doc_id, row.licenses.n_words, row.score) for row in actual] == [
        (doc_id, n_words, "extra")
        for doc_id, n_words in ((None, 0), (1, 0), (2, 2), (2, 2))
    ]
    assert with_licenses(documents(spark, [])).collect() == []


def test_license_report_matches_brute_force(spark, medium_dir):
    actual = index_by_id(plans.license_report(spark, medium_dir))
    labels = ("gpl", "apache", "cc-by", "mit")
    for doc in read_table_rows(medium_dir, "documents"):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower()
        )
        matches = [
            (i, label)
            for phrase, label in zip(
                (phrase.encode().split() for phrase in plans.BASE_NOTICES), labels
            )
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        row, starts = actual[doc["doc_id"]], [i for i, _ in matches]
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row["base_labels"] == ",".join(sorted({label for _, label in matches}))
        assert {label for _, label in matches} <= set(row["labels"].split(","))
    assert any(row["n_base"] for row in actual.values())

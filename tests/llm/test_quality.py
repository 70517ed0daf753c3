"""Tests for the quality classifier and its site priors. The junk texts are synthetic."""

import pytest
from pyspark.sql.functions import col

from curbflow.llm import plans
from curbflow.llm.quality import rate_quality, url_levels, drop_low_quality
from tests.llm.support import index_by_id, prose, read_table_rows, with_extra_columns

PAGE_SCHEMA = "doc_id long, text string, url string"
LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed):
    return " ".join(f"{word.upper()}$$$" for word in prose(seed, 10).split() * 12)


def test_predicts_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        plans.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    actual = index_by_id(
        rate_quality(
            docs_df,
            labels_df.filter("doc_id % 3 > 0"),
            plans.SITE_LEVELS,
            max_training_rows=2_000,
        )
    )
    held_out = [
        label
        for label in read_table_rows(large_dir, "labels")
        if label["doc_id"] % 3 == 0
    ]
    for quality in (0, 1):
        is_correct = [
            actual[label["doc_id"]]["keep"] == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert sum(is_correct) / len(is_correct) >= 0.97


def test_site_priors_adjust_scores_according_to_sample_size(spark):
    # (high-quality, low-quality) document counts per site. Each site also gets one identical control document.
    sites = {
        "good/a": (60, 2),
        "fair/a": (40, 20),
        "fair/b": (20, 40),
        "spam/a": (2, 60),
        "spam/new": (0, 0),
    }
    sites |= {"tiny/a": (0, 1), "lone/a": (0, 0)}
    site_labels = [
        (site, quality)
        for site, counts in sites.items()
        for quality in [1] * counts[0] + [0] * counts[1]
    ]
    rows = [
        (n, (prose if quality else junk)(n), f"https://{site}/{n}")
        for n, (site, quality) in enumerate(site_labels)
    ]
    rows += [(-n, prose(-1), f"https://{site}/same") for n, site in enumerate(sites, 1)]
    labels_df = spark.createDataFrame(
        [(n, quality) for n, (_, quality) in enumerate(site_labels)][::2], LABEL_SCHEMA
    )
    actual = index_by_id(
        rate_quality(spark.createDataFrame(rows, PAGE_SCHEMA), labels_df, url_levels())
    )
    control_rows = {site: actual[-n] for n, site in enumerate(sites, 1)}
    priors = {site: row["prior"] for site, row in control_rows.items()}

    assert len({row["evidence"] for row in control_rows.values()}) == 1
    assert priors["lone/a"] == pytest.approx((122 + len(sites)) / len(rows), abs=0.01)
    assert priors["spam/a"] < priors["tiny/a"] < priors["lone/a"] < priors["good/a"]
    assert priors["spam/new"] < 0.1
    assert 1 / 3 < priors["fair/b"] < 0.45 and 0.55 < priors["fair/a"] < 2 / 3
    assert sorted(sites, key=priors.get) == sorted(
        sites, key=lambda site: control_rows[site]["score"]
    )


def test_handles_nulls_duplicates_long_text_and_column_collisions(spark):
    rows = [(n, (prose if n % 2 else junk)(n), None) for n in range(40)]
    clean_rows = [row for row in rows if row[0] % 2] + [
        (None, prose(50), "x"),
        (1, prose(1), None),
    ]
    rows += [
        *clean_rows[-2:],
        (60, None, "x"),
        (61, " ", None),
        (62, prose(62) + junk(62) * 500, "x"),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "row", "site", "score", "columns"
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(40)] + [(1, 1), (None, 0), (3, None), (60, 1)],
        LABEL_SCHEMA,
    )
    filtered_df = drop_low_quality(
        docs_df, with_extra_columns(labels_df, "good", "features"), [col("url")]
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted((row[:3] for row in filtered_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.8)])
def test_keeps_all_documents_when_no_labels_are_negative(spark, labels, score):
    docs_df = spark.createDataFrame(
        [(1, prose(1), "a"), (2, prose(2), "b")], PAGE_SCHEMA
    )
    actual = rate_quality(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), ["url"]
    ).collect()
    assert [(row.score, row.keep) for row in actual] == [
        (pytest.approx(score, abs=0.1), True)
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        rate_quality(
            spark.createDataFrame([], PAGE_SCHEMA),
            spark.createDataFrame([(1, 1)], LABEL_SCHEMA),
            ["url"],
        ).count()
        == 0
    )

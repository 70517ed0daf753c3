"""Tests for tokenization, prefix sums, connected components, URL parsing and intermediate tables."""

import random
import re
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from curbflow.llm.components import connected_components
from curbflow.llm.sequences import with_row_index, with_prefix_sum
from curbflow.llm.urls import extract_host, extract_section
from curbflow.llm.words import ALPHANUMERIC, NON_BLANK, TokenizedTexts, word_count
from curbflow.llm.workspace import workspace
from tests.llm.support import documents

TEXTS = st.lists(st.text("abAB1 \n\t\x00.É ", max_size=60).map(str.encode), max_size=6)


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (NON_BLANK, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non-blank", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS, width=st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(alphabet, pattern, texts, width):
    tokenized = TokenizedTexts(texts, alphabet)
    expected = [re.findall(pattern, text.lower()) for text in texts]
    shingles = [
        tuple(words[i : i + width])
        for words in expected
        if words
        for i in range(max(len(words) - width + 1, 1))
    ]
    hashes = tokenized.shingles(width)[1].tolist()
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    word = b"x" * 100
    variants = [
        word,
        word + b"\x00",
        *(word[:i] + b"y" + word[i + 1 :] for i in range(100)),
    ]
    assert len(set(TokenizedTexts(variants, NON_BLANK).hashes().tolist())) == len(
        variants
    )


def test_counts_words_across_text_batches(spark):
    texts = [None, "", " \n", "a b", "word " * 300_000, "a b"]
    counts_df = documents(spark, texts).coalesce(1).select(word_count(col("text")))
    assert [row[0] for row in counts_df.collect()] == [0, 0, 0, 2, 300_000, 1]


def test_row_index_and_prefix_sum_follow_sort_order_across_partitions(spark):
    df = (
        spark.range(500)
        .selectExpr("id % 3 = 0 AS hot", "-id AS key", "id % 7 AS weight")
        .repartition(5)
    )
    order_by = ["hot", "key"]
    actual = sorted(
        with_row_index(
            with_prefix_sum(df, order_by, "weight", "before"), order_by, "place"
        ).collect()
    )
    assert [row.place for row in actual] == list(range(500))
    assert [row.before for row in actual] == list(
        accumulate((row.weight for row in actual), initial=0)
    )[:-1]


def test_connected_components_resolves_chain_and_star_split_across_tasks(spark):
    chain = random.Random(1).sample(range(1_000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 5_000) for leaf in range(2_000, 2_300)),
        (-1, -2),
    ]
    with workspace(spark) as materialize:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "source long, target long"),
                materialize,
                70,
            ).collect()
        )
    components = {
        root: {node for node in roots if roots[node] == root} for root in roots.values()
    }
    assert sorted(components.values(), key=len) == [
        {-1, -2},
        set(chain),
        {*range(2_000, 2_300), 5_000},
    ]


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark) as materialize:
        file_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file_path.exists()
    assert not file_path.parent.parent.exists()


def test_extracts_host_and_section_from_edge_case_urls(spark):
    cases = {
        "https://user@WWW.Example.org:8080/news/a.html?x=/y/": (
            "www.example.org",
            "news",
        ),
        "example.org/page": ("example.org", ""),
        "http://[::1]/a b/%zz": ("[::1]", "a b"),
        "/only/path": (None, "only"),
        None: (None, None),
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    actual = urls_df.select(
        "url", extract_host(col("url")), extract_section(col("url"))
    ).collect()
    assert {url: (host, section) for url, host, section in actual} == cases

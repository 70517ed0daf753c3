"""Detect benchmark contamination in training documents and remove the matching spans or documents.

The benchmark's word n-gram hashes are broadcast, and every document n-gram is looked up in them.
Documents are never shuffled. Matches are verified against the benchmark's words to rule out hash collisions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    lit,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    zip_with,
)

from curbflow.llm.sequences import with_prefix_sum
from curbflow.llm.words import ALPHANUMERIC, TokenizedTexts, map_texts
from curbflow.storage import checkpointed

WINDOW_WORDS = 10
# This much benchmark text produces a broadcast of about 100 MB.
BROADCAST_TEXT_BYTES = 16 << 20

_SPAN_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("first_word", "end_word", "first_byte", "end_byte")
    ]
)
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add an `overlap` struct describing the n-gram overlap of each `text` with the benchmark (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each item is split into
    n-grams of `window_words` words; a shorter item is a single n-gram. The struct contains the document's word count
    (`n_words`), the number of words covered by matches (`n_hit`), the merged matches as half-open word and UTF-8 byte
    ranges (`spans`), and the matching `item_ids` as sorted strings.

    A benchmark with more than `broadcast_text_bytes` of text is split into chunks of that size, plus at most one item,
    and the documents are scanned once per chunk.

    Documents with null text or no words have zero counts, and such items have no n-grams. Items with a null id can
    match but are not listed; duplicate ids are listed once. Every row, including duplicates, is scanned in full and returned.
    Either table may be empty. An existing `overlap` column is replaced, and all other columns are preserved.
    """
    for chunk_idx, items in enumerate(
        _split_benchmark(benchmark, broadcast_text_bytes)
    ):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            vars(_NgramIndex.of(items, window_words))
        )
        overlap = _find_overlaps(broadcast_index)
        if chunk_idx:
            # Checkpoint the previous scan so a task needs only one broadcast chunk at a time.
            docs = checkpointed(docs).withColumn("overlap", array("overlap", overlap))
            overlap = _merged(col("overlap")[0], col("overlap")[1])
        docs = docs.withColumn("overlap", overlap)
    n_hit = aggregate(
        "overlap.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return docs.withColumn("overlap", col("overlap").withField("n_hit", n_hit))


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows in which `with_overlap` finds no match, with all columns unchanged."""
    overlap_df = with_overlap(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return overlap_df.filter(col("overlap.n_hit") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans found by `with_overlap` from `text`, keeping all rows. Null text stays null."""
    overlap_df = with_overlap(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    text_bytes = col("text").cast("binary")
    starts = array_prepend(col("overlap.spans.end_byte").cast("array<int>"), 0)
    ends = array_append(
        col("overlap.spans.first_byte").cast("array<int>"), F.length(text_bytes)
    )
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    clean_text = when(text_bytes.isNotNull(), array_join(clean_segments, ""))
    return overlap_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _split_benchmark(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the benchmark's (id, text) pairs in chunks of bounded size. There is always at least one chunk."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    items = benchmark.select(
        col("item_id").cast("string"),
        text.alias("text"),
        (F.length(text) + 32).alias("size"),
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= chunk_bytes:
        chunks = [items]
    else:
        items = with_prefix_sum(items, ["item_id", "text"], "size", "before")
        chunks = [
            items.filter(f"before div {chunk_bytes} = {chunk_idx}")
            for chunk_idx in range(-(-total_bytes // chunk_bytes))
        ]
    for chunk in chunks:
        yield [(row.item_id, bytes(row.text)) for row in chunk.collect()]


def _find_overlaps(broadcast_index: Broadcast) -> Column:
    return map_texts(
        col("text"),
        lambda texts: _NgramIndex(**broadcast_index.value).overlaps(texts),
        _OVERLAP_TYPE,
    )


def _merged(left: Column, right: Column) -> Column:
    """Merge a document's overlap structs from two benchmark chunks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField("end_word", span.end_word).withField(
            "end_byte", span.end_byte
        )
        return (
            when(span.end_word <= last_span.end_word, acc)
            .when(
                span.first_word <= last_span.end_word,
                array_append(F.slice(acc, 1, size(acc) - 1), extended_span),
            )
            .otherwise(array_append(acc, span))
        )

    spans = sort_array(concat(left.spans, right.spans))
    item_ids = sort_array(array_union(left.item_ids, right.item_ids))
    return left.withField(
        "spans", aggregate(spans, F.slice(spans, 1, 0), merge_span)
    ).withField("item_ids", item_ids)


@dataclass(frozen=True)
class _NgramIndex:
    """An index of benchmark n-grams, sorted by hash. N-gram i is `data[starts[i]:ends[i]]`, from item `items[i]`.

    `present` is a prefilter on the top bits of the hashes, which rejects nearly all non-matching n-grams in one lookup.
    """

    hashes: np.ndarray
    present: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]
    data: bytes
    lengths: set[int]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], ngram_size: int) -> _NgramIndex:
        words = TokenizedTexts([text for _, text in items], ALPHANUMERIC)
        start_words, hashes = words.shingles(ngram_size)
        order = np.argsort(hashes)
        start_words, item_indices = start_words[order], words.owner[start_words[order]]
        lengths = np.minimum(words.counts, ngram_size)[item_indices]
        index = cls(
            hashes=hashes[order],
            present=np.zeros(1 << min(len(hashes).bit_length() + 7, 25), bool),
            starts=words.starts[start_words].astype(np.uint32),
            ends=words.ends[start_words + lengths - 1].astype(np.uint32),
            items=item_indices,
            item_ids=[item_id for item_id, _ in items],
            data=words.data,
            lengths=set(np.unique(lengths).tolist()),
        )
        index.present[index._top_bits(hashes)] = True
        return index

    def _top_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 65 - len(self.present).bit_length()).view(np.int64)

    def overlaps(self, texts: list[bytes]) -> list[tuple]:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        matches_by_doc = defaultdict(list)
        item_ids_by_doc = defaultdict(set)
        for start, end, item_ids in self._occurrences(words):
            matches_by_doc[words.owner[start]].append((start, end))
            item_ids_by_doc[words.owner[start]] |= item_ids
        results = [(count, [], []) for count in words.counts.tolist()]
        for doc_idx, matches in matches_by_doc.items():
            word_offset, byte_offset = words.first[doc_idx], words.offsets[doc_idx]
            spans = [
                (
                    start - word_offset,
                    end - word_offset,
                    words.starts[start] - byte_offset,
                    words.ends[end - 1] - byte_offset,
                )
                for start, end in _merge_ranges(matches)
            ]
            results[doc_idx] = (
                words.counts[doc_idx],
                spans,
                sorted(item_ids_by_doc[doc_idx] - {None}),
            )
        return results

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield (start word, exclusive end word, item ids) for each matching n-gram that lies within a single text."""
        item_ids_by_ngram: dict[bytes, set[str | None]] = {}
        for length, hashes in words.windows(max(self.lengths, default=1)):
            if length not in self.lengths:
                continue
            candidates = np.flatnonzero(self.present.take(self._top_bits(hashes)))
            candidates = candidates[
                words.owner[candidates] == words.owner[candidates + length - 1]
            ]
            lows, highs = (
                np.searchsorted(self.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            for start, low, high in np.column_stack([candidates, lows, highs])[
                lows < highs
            ].tolist():
                ngram = words.data[words.starts[start] : words.ends[start + length - 1]]
                if ngram not in item_ids_by_ngram:
                    item_ids_by_ngram[ngram] = self._holders(
                        ngram.split(), range(low, high)
                    )
                if item_ids_by_ngram[ngram]:
                    yield start, start + length, item_ids_by_ngram[ngram]

    def _holders(self, ngram_words: list[bytes], entries: range) -> set[str | None]:
        matches = (
            entry
            for entry in entries
            if self.data[self.starts[entry] : self.ends[entry]].split() == ngram_words
        )
        return {self.item_ids[self.items[entry]] for entry in matches}


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged

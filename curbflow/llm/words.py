"""Vectorised tokenisation of text batches and hashing of words and n-grams, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Texts are processed in batches of about this many bytes, to bound a task's arrays and keep them in the CPU cache.
BATCH_BYTES = 1 << 19

_SPACE = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(is_delimiter: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps every delimiter byte to a space."""
    return bytes(
        _SPACE if is_delimiter(bytes([code])) else code for code in range(256)
    ).lower()


# Words are delimited by ASCII whitespace.
NON_BLANK = _build_translation_table(bytes.isspace)
# Words are sequences of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, which are indexed consecutively across the batch.

    Word `w` is `data[starts[w]:ends[w]]` and belongs to text `owner[w]`. Text `t` begins at byte `offsets[t]`
    of `data` and contains `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes):
        # Trailing padding keeps an eight-byte read from any word in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._piece_hashes(self.starts, lengths, 0)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        group_starts = np.cumsum(extra_chunk_counts) - extra_chunk_counts
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * (
            np.arange(len(word_indices))
            - np.repeat(group_starts, extra_chunk_counts)
            + 1
        )
        extra_hashes = self._piece_hashes(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
            chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(extra_hashes, group_starts)
        return hashes

    def _piece_hashes(
        self, starts: np.ndarray, lengths: np.ndarray, chunk_offsets: np.ndarray | int
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        chunk_ends = (chunk_offsets + np.minimum(lengths, 8)).astype(np.uint64)
        return mix64((uint64_view[starts] << excess_bits) + chunk_ends * _GOLDEN_GAMMA)

    def windows(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length up to `max_length` with the n-gram hash starting at each word. N-grams may span texts."""
        word_hashes = window_hashes = self.hashes()
        yield 1, window_hashes
        for length in range(2, max_length + 1):
            window_hashes = (
                window_hashes[:-1] * _GOLDEN_GAMMA + word_hashes[length - 1 :]
            )
            yield length, window_hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every `width`-word shingle within each text.

        A non-empty text with fewer than `width` words produces a single shingle of all its words.
        """
        hashes = np.zeros(len(self.starts), np.uint64)
        is_start = np.zeros(len(self.starts), bool)
        for length, window_hashes in self.windows(width):
            if length < width:
                start_indices = self.first[:-1][self.counts == length]
            else:
                start_indices = np.flatnonzero(
                    self.owner[: len(window_hashes)] == self.owner[width - 1 :]
                )
            hashes[start_indices], is_start[start_indices] = (
                window_hashes[start_indices],
                True,
            )
        return np.flatnonzero(is_start), hashes[is_start]


def map_texts(
    text: Column, kernel: Callable[[list[bytes]], Iterable], return_type: pa.DataType
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF.

    `kernel` takes a list of UTF-8 texts and returns one `return_type` value per text. Nulls are passed as empty texts.
    """

    def apply_kernel(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"")
        batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
        )
        boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [
                pa.array(kernel(texts[start:end].to_pylist()), return_type)
                for start, end in pairwise(boundaries)
            ]
        )

    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    return arrow_udf(apply_kernel, from_arrow_type(return_type)).asNondeterministic()(
        text.cast("binary")
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return map_texts(
        text, lambda texts: TokenizedTexts(texts, NON_BLANK).counts, pa.int64()
    )

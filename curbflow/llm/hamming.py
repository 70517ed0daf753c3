"""Multi-index search in Hamming space (Norouzi, Punjani and Fleet, 2012), over signatures of b-bit symbols.

A signature is split into chunks. If two signatures differ in fewer than chunks * (errors + 1) symbols, then by the
pigeonhole principle some chunk differs in at most `errors`. Each chunk is therefore indexed under every combination
of that many masked symbols, which guarantees that all such pairs share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, bit_count, lit, zip_with

from curbflow.llm.words import mix64

# Approximate maximum number of entries per slice (a hash partition of the key space) when matching keys.
_ENTRIES_PER_SLICE = 1_000_000
_MIN_SLICES = 512


@dataclass(frozen=True)
class SignatureLayout:
    """A signature is an array of `chunks` integers, each packing `chunk_symbols` symbols of `bits` bits."""

    chunks: int = 25
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 12

    def __post_init__(self) -> None:
        if self.chunk_symbols * self.bits > 62:
            raise ValueError("a chunk holds at most 62 bits")
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "a chunk must keep a symbol after its errors are blanked out"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance, in symbols, at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def packed(self, values: np.ndarray) -> np.ndarray:
        """Pack each row of `symbols` values into a signature, keeping the low bits of each value."""
        symbols = (values.astype(np.int64) & (1 << self.bits) - 1).reshape(
            -1, self.chunks, self.chunk_symbols
        )
        return (symbols << self.bits * np.arange(self.chunk_symbols)).sum(axis=2)

    def blankings(self) -> np.ndarray:
        """Return every bit mask that clears `chunk_errors` symbols of a chunk."""
        fields = [
            (1 << self.bits) - 1 << self.bits * position
            for position in range(self.chunk_symbols)
        ]
        return np.array(
            [
                sum(subset)
                for subset in combinations(fields, len(fields) - self.chunk_errors)
            ],
            np.uint64,
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature."""
        masks = self.blankings()
        masked = (signatures.astype(np.uint64)[:, :, None] & masks).reshape(
            -1, self.chunks * len(masks)
        )
        return (masked ^ mix64(np.arange(masked.shape[1], dtype=np.uint64))).view(
            np.int64
        )

    def distance(self, left_col: str, right_col: str) -> Column:
        """Return the Hamming distance, in symbols, between two signature columns."""
        high_mask = sum(
            1 << self.bits * (position + 1) - 1
            for position in range(self.chunk_symbols)
        )
        low_mask = (1 << self.bits * self.chunk_symbols) - 1 - high_mask

        def add_mismatches(acc: Column, diff: Column) -> Column:
            # Adding `low_mask` carries into a symbol's high bit if and only if any of its lower bits is set.
            return acc + bit_count(
                (diff.bitwiseAND(low_mask) + low_mask)
                .bitwiseOR(diff)
                .bitwiseAND(high_mask)
            )

        return aggregate(
            zip_with(left_col, right_col, lambda a, b: a.bitwiseXOR(b)),
            lit(0),
            add_mismatches,
        )


def find_shared_keys(signatures_df: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return the (`key`, `node`) pairs whose key is shared with another node.

    The input must have one row per `node`, with its `signature`.

    Most keys occur once, so they are shuffled as arrays, one per batch and slice. When a key repeats within a batch,
    only one entry goes to the key's slice. The rest are already known to be shared and are salted to avoid skew.
    """
    slices = max(
        _MIN_SLICES,
        signatures_df.count()
        * layout.chunks
        * len(layout.blankings())
        // _ENTRIES_PER_SLICE,
    )
    partition_fn = partial(_partition_keys, layout=layout, slices=slices)
    partitioned_df = signatures_df.select("node", "signature").mapInArrow(
        partition_fn,
        "slice long, keys array<long>, nodes array<long>, shared array<boolean>",
    )
    return partitioned_df.groupBy("slice").applyInArrow(
        _filter_shared_entries, "key long, node long"
    )


def _partition_keys(
    batches: Iterator[pa.RecordBatch], layout: SignatureLayout, slices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = layout.keys(
            batch["signature"].flatten().to_numpy().reshape(-1, layout.chunks)
        )
        nodes, keys = np.repeat(batch["node"].to_numpy(), keys.shape[1]), keys.ravel()
        is_shared, is_extra = _get_duplicate_masks(keys)
        salted_keys = keys.view(np.uint64) ^ np.where(
            is_extra, mix64(nodes.view(np.uint64)), np.uint64(0)
        )
        target_slices = (mix64(salted_keys) % np.uint64(slices)).astype(
            np.min_scalar_type(slices)
        )
        order = np.argsort(target_slices, kind="stable")
        slice_ids, offsets = np.unique(target_slices[order], return_index=True)
        lists = (
            pa.ListArray.from_arrays([*offsets, len(keys)], values[order])
            for values in (keys, nodes, is_shared)
        )
        yield pa.record_batch(
            [slice_ids.astype(np.int64), *lists], ["slice", "keys", "nodes", "shared"]
        )


def _filter_shared_entries(entries: pa.Table) -> pa.Table:
    keys, nodes, is_shared = (
        np.asarray(entries[name].combine_chunks().flatten())
        for name in ("keys", "nodes", "shared")
    )
    return pa.table({"key": keys, "node": nodes}).filter(
        is_shared | _get_duplicate_masks(keys)[0]
    )


def _get_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    repeat_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_extra = np.zeros(len(values), bool)
    is_extra[order[repeat_indices + 1]] = True
    is_duplicate = is_extra.copy()
    is_duplicate[order[repeat_indices]] = True
    return is_duplicate, is_extra

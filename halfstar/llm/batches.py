"""Helpers for running NumPy and Arrow code on bounded-size blocks inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.frames import utf8

BLOCK_BYTES = 2**20

_Batch = TypeVar("_Batch")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices by total size. A slice may exceed ``limit``, by less than its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*boundaries, len(sizes)]))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def release_memory_per_batch(batches: Iterable[_Batch]) -> Iterator[_Batch]:
    """Release unused Arrow memory to the OS after each batch. Workers are reused across tasks and would retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts (as non-null bytes) and any extra columns, producing one value per row."""

    @F.arrow_udf(return_type)
    def map_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in release_memory_per_batch(batches):
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_text_blocks(columns[0], block_bytes):
                yield func(*(column[block] for column in columns))

    return map_blocks(utf8(text_col), *extra_cols)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine small batches into larger ones to reduce Spark's per-batch overhead."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, n_rows = [], 0
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def iter_group_aligned_blocks(
    batches: Iterable[pa.RecordBatch], key_col: str, block_rows: int
) -> Iterator[pa.Table]:
    """Yield blocks of about ``block_rows`` from rows sorted by a numeric key, without splitting any group."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, release_memory_per_batch(batches)):
        table = pa.Table.from_batches([*pending, batch])
        starts = group_starts(table[key_col].to_numpy())
        for group_slice in slice_by_size(np.diff(starts), block_rows):
            yield table[starts[group_slice.start] : starts[group_slice.stop]]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. ``keys`` must not be empty."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def step_function(
    column: Column | str, lower_bounds: Sequence[int], values: Sequence[int]
) -> Column:
    """Map each integer to the value for its interval. ``lower_bounds`` are inclusive and must be ascending."""
    lower_bounds, values = np.asarray(lower_bounds, np.int64), np.asarray(
        values, np.int32
    )

    @F.arrow_udf("int")
    def lookup_values(numbers: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(lower_bounds, numbers.to_numpy(), "right") - 1]
        )

    return lookup_values(column)

"""Arrow batches in bounded pieces, for functions that run inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def give_back() -> None:
    """Return freed memory to the system; a worker would otherwise keep it until the job ends."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slice batches so that `column` holds at most max_bytes per slice, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
        give_back()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def lists_of(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose rows take the next lengths[i] of the values."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def runs_of(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[dict]]]:
    """Consecutive rows with one value of `key`, as dicts, one batch in memory at a time.

    The rows must arrive sorted by the key, as after
    repartition(key).sortWithinPartitions(key).
    """
    from itertools import groupby

    def rows() -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                yield from batch.slice(start, 64).to_pylist()
            del batch
            give_back()

    return groupby(rows(), key=lambda row: row[key])


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with the same `key`; for groups of bounded size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and stop > start and held[0].column(key)[0].as_py() != values[start]:
                yield pa.concat_batches(held)
                held = []
            if stop > start:
                held.append(batch.slice(start, stop - start))
    if held:
        yield pa.concat_batches(held)

"""Helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# glibc's call to return free memory; other C libraries have none.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def slices_by_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(start, stop)`` of ``texts`` holding about ``limit`` bytes each.

    Bounds the temporary arrays of vectorised code whatever the batch size; a text
    longer than the limit gets a range of its own.  After the last one, free memory goes
    back to the system: Python workers serve many tasks, and would keep what the largest took.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i]+lengths[i]-1`` of all ranges, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """List offsets (one more than there are lists) for the given list lengths."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)

"""NumPy and Arrow helpers for ragged arrays stored as flat values with segment offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(seeds: np.ndarray, counters: np.ndarray | int = 0) -> np.ndarray:
    """Return the SplitMix64 output at index ``counters`` for each unsigned 64-bit seed."""
    values = seeds + (np.atleast_1d(counters).astype(np.uint64) + 1) * _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment ID and its index within the segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return list(zip(starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment as one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_blobs` back into values and offsets."""
    flat = pa.concat_arrays(blobs.cast(pa.large_binary()).chunks)
    _, byte_offsets, data = flat.buffers()
    offsets = (
        np.frombuffer(byte_offsets, np.int64, len(flat) + 1) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data, dtype, offsets[-1]), offsets

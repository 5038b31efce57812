"""Vectorised NumPy and Arrow helpers that run on executors over batches of concatenated texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance. Return each element's code and each code's first index."""
    codes = pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
    return codes, find_run_offsets(np.maximum.accumulate(codes))[:-1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a boolean mask of length `size` that is true inside the given sorted, disjoint spans."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values: a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash modulo 2^64 for each sliding window of `width` symbols, by recursive doubling."""
    if width == 1:
        return symbols.astype(np.uint64) * _BASE
    half_width = width // 2
    half_hashes = rolling_hashes(symbols, half_width)
    hashes = half_hashes[:-half_width] * pow(_BASE, half_width, 2**64)
    hashes += half_hashes[half_width:]
    return (hashes[:-1] + symbols[width - 1 :]) * _BASE if width % 2 else hashes


def flatten_bytes(
    values: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a null-free array into a byte buffer and offsets, appending `terminator` to each value."""
    values = values.cast(pa.large_binary())
    if terminator:
        values = pc.binary_join_element_wise(
            values, pa.scalar(b"", values.type), pa.scalar(terminator, values.type)
        )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets without copying the bytes. Inverse of `flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    values = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    values.validate(full=True)
    return values


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy byte spans into a binary array. Spans may overlap."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return unflatten_bytes(
        views.flatten().to_numpy(), lengths_to_offsets(ends - starts)
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(column)), np.asarray(pc.list_value_length(column))


def iter_text_slices(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a null-free batch into slices of whole texts that start within `chunk_bytes` bytes of each other."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = find_run_offsets(starts // chunk_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])

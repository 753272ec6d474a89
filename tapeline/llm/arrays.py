"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus row offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Number of bits available in a non-negative int64.
KEY_BITS = 63


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each (hash, integer) pair into an order-sensitive hash."""
    return mix64(first * GOLDEN + np.asarray(second).astype(np.uint64, copy=False))


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, span: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` elements by repeated doubling, allowing subwindows to overlap.

    Each input value already represents a window of ``span`` elements.
    """
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_new_key = changes(sorted_keys)
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    return sorted_keys[is_new_key], codes


def sort_with_indices(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys`` and reorder ``indices`` to match.

    Both must be non-negative: when they fit, each pair is packed into a single int64, which sorts much faster.
    """
    index_bits = int(indices.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > KEY_BITS:
        order = np.argsort(keys)
        return keys[order], indices[order]
    packed = keys.astype(np.int64, copy=False) << index_bits | indices
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the frequency of each element of ``keys``, in input order."""
    codes = factorize_keys(keys)[1]
    return np.bincount(codes)[codes]


def row_slices(
    offsets: np.ndarray, max_values: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) row slices within both limits. A row that exceeds ``max_values`` gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = max(start + 1, min(max_stop, start + max_rows))
        yield start, stop
        start = stop


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a single binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def binary_values(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row offsets. Nulls are treated as empty rows."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)

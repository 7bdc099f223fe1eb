"""NumPy helpers for ragged arrays of many short sequences, where sequence i is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_CHUNK_ELEMENTS = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_sequence(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that marks the elements covered by any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. Each totals at most ``max_size`` or contains a single item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the ranges into (range indices, values) arrays, yielded in chunks to bound memory usage."""
    non_empty = np.flatnonzero(ends > starts)
    sizes = (ends - starts)[non_empty]
    for chunk in slice_by_size(sizes, _MAX_CHUNK_ELEMENTS):
        offsets = sizes_to_offsets(sizes[chunk])
        parent_indices = owners(offsets)
        range_indices = non_empty[chunk][parent_indices]
        yield range_indices, starts[range_indices] + np.arange(offsets[-1]) - offsets[
            parent_indices
        ]


def factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Apply ``factorize`` to the rows formed by several 32-bit integer columns."""
    rows = np.stack(columns, axis=1, dtype=np.int32, casting="same_kind")
    return factorize(
        pa.Array.from_buffers(
            pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
        )
    )


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Mark the codes that duplicate an earlier one. Codes must be numbered in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    values, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group the values into ``num_lists`` Arrow lists. They must already be sorted by ``parent_indices``."""
    return make_list_array(
        values, np.searchsorted(parent_indices, np.arange(num_lists + 1))
    )

"""NumPy helpers for ragged arrays (sequences concatenated into one flat array) and for sorting integer tuples."""

from collections.abc import Iterator, Sequence

import numpy as np

_KEY_RANGE = 2**63


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sequence_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def iter_lockstep(starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over all sequences in lockstep, yielding the indices of their first elements, then second, and so on.

    Sequences are sorted by descending length, so those active at each step are a prefix of those at the previous step.
    """
    order = np.argsort(-lengths, kind="stable")
    sorted_starts = starts[order]
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield sorted_starts[:num_active] + step


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's zero-based dense rank and the index of one representative key per rank."""
    index_bits = len(keys).bit_length()
    if keys.min(initial=0) >= 0 and int(keys.max(initial=0)) << index_bits < _KEY_RANGE:
        # Packing the index into the low bits and sorting the values is several times faster than argsort.
        packed = (keys.astype(np.int64, copy=False) << index_bits) | np.arange(
            len(keys)
        )
        packed.sort()
        order = packed & (2**index_bits - 1)
        is_run_start = run_start_mask(packed >> index_bits)
    else:
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return ranks, order.compress(is_run_start)


def composite_sort_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row's integer tuple as a single integer that preserves equality and lexicographic order."""
    key = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    if not len(key):
        return key
    for column in columns:
        min_value = int(column.min())
        value_range = int(column.max()) - min_value + 1
        if key_range * value_range >= _KEY_RANGE and key_range > len(key):
            key, unique_indices = dense_ranks(key)
            key_range = len(unique_indices)
        if key_range * value_range >= _KEY_RANGE:
            column, unique_indices = dense_ranks(column)
            min_value, value_range = 0, len(unique_indices)
        key *= value_range
        key += column
        key -= min_value
        key_range *= value_range
    return key


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a non-negative 63-bit hash of each row's integer tuple."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return ((hashes ^ (hashes >> np.uint64(32))) >> np.uint64(1)).view(np.int64)

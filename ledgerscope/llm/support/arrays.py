"""NumPy helpers for ragged and grouped data."""

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_ids(is_start: np.ndarray) -> np.ndarray:
    """Return each row's run index in the smallest dtype for the row count; see `is_run_start`."""
    ids = is_start.astype(np.min_scalar_type(len(is_start)))
    ids[:1] = 0
    return ids.cumsum(dtype=ids.dtype, out=ids)


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort int64 values and return them with their original indices.

    If each value and its index fit in one int64, sorting packed keys is much faster than `argsort`.
    """
    index_bits = len(values).bit_length()
    if values.view(np.uint64).max(initial=0) >> (63 - index_bits):
        order = np.argsort(values, kind="stable")
        return values[order], order
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative int64 values lexicographically.

    Uses an LSD radix sort on each row's concatenated significant bits. A digit takes all the bits
    not needed for the row index, so a few packed sorts are enough for any values.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    order = indices
    offsets = segment_offsets(
        [int(column.max(initial=0)).bit_length() for column in columns[::-1]]
    )
    for shift in range(0, offsets[-1], 64 - index_bits):
        digits = np.zeros_like(indices)
        for column, start, end in zip(
            columns[::-1], offsets - shift, offsets[1:] - shift, strict=False
        ):
            if max(start, 0) < min(end, 64 - index_bits):
                digits |= column << start if start > 0 else column >> -start
        if shift:
            digits = digits.take(order)
        digits <<= index_bits
        digits |= indices
        digits.view(np.uint64).sort()
        digits &= (1 << index_bits) - 1
        order = order.take(digits) if shift else digits
    return order


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the zero-based dense rank of each input value."""
    sorted_values, order = stable_sort(values)
    is_start = is_run_start(sorted_values)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_start) - 1
    return sorted_values.compress(is_start), ranks


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` as float64. Empty segments sum to 0."""
    return np.bincount(segment_ids(lengths), values, len(lengths))

"""Range, run and hash utilities for NumPy arrays. Hash arithmetic wraps around at 64 bits."""

import numpy as np

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort over 64-bit integer columns, with the first as the primary sort key.

    Sorting values is three times as fast as sorting indexes, so this uses a radix sort: the
    columns' significant bits are split into digits, and each pass sorts one digit with the row
    index packed into its low bits.
    """
    order = np.arange(len(columns[0]))
    index_bits = len(order).bit_length()
    digits = []
    used_bits = 64
    for column in reversed(columns) if len(order) else ():
        values = (column - column.min()).view(np.uint64)
        width = int(values.max()).bit_length()
        while width:
            if used_bits == 64:
                digits = [*digits, np.zeros_like(values)]
                used_bits = index_bits
            digits[-1] |= values << used_bits
            packed_bits = min(width, 64 - used_bits)
            values = values >> packed_bits
            width = width - packed_bits
            used_bits = used_bits + packed_bits
    indexes = order.view(np.uint64)
    for pass_idx, digit in enumerate(digits):
        permutation = (
            np.sort((digit[order] if pass_idx else digit) | indexes)
            & (1 << index_bits) - 1
        )
        order = (
            order[permutation.view(np.int64)]
            if pass_idx
            else permutation.view(np.int64)
        )
    return order


def merge_consecutive_positions(
    group_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each group's consecutive positions into ranges; return group IDs, starts and ends."""
    order = np.lexsort((positions, group_ids))
    group_ids = group_ids[order]
    positions = positions[order].astype(np.int64)
    bounds = run_bounds(group_ids, positions - np.arange(len(positions)))
    return group_ids[bounds[:-1]], positions[bounds[:-1]], positions[bounds[1:] - 1] + 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of adjacent ``bounds``, which must span the whole array."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` covering all ranges ``[start, end)``, which may overlap."""
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.r_[0, ends][:-1])
    edges = np.r_[0, np.column_stack([starts, ends]).ravel(), size]
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def find_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated keys and a mask selecting one occurrence of every key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    keep_mask = np.empty(len(keys), bool)
    is_duplicate[order], keep_mask[order] = (
        ~(is_run_start & np.roll(is_run_start, -1)),
        is_run_start,
    )
    return is_duplicate, keep_mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a view of the 8-byte integer at every byte offset except the last seven."""
    return np.ndarray(max(data.nbytes - 7, 0), dtype, data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each range ``[start, end)`` of ``data``."""
    view = sliding_uint64_view(np.pad(data, (0, 8)))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = np.repeat(starts[long_spans], tail_counts) + 8 * expand_ranges(
        1, tail_counts
    )
    tail_hashes = hash_chunks(
        tail_offsets, np.repeat(ends[long_spans], tail_counts) - tail_offsets
    )
    hashes[long_spans] += segment_sums(tail_hashes, lengths_to_offsets(tail_counts))
    return hashes


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``width`` values, in about log2(width) passes."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    hashes = values = values.astype(np.uint64, copy=False)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(GOLDEN_RATIO_64, current_width, 1 << 64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + values[current_width:]
            current_width += 1
    return mix64(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

"""N-gram tries with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Both classes are views over the arrays returned by their ``encode`` method, so they work directly
on a memory-mapped file. All operations are vectorized over arrays of queries.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np

from casework.llm.kernels.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    run_start_mask,
)

MISSING = -1

# Select lookup table: row b starts with the positions of the set bits in byte b.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = (
    np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


class EliasFano:
    """A non-decreasing sequence of ``n`` integers up to ``u``, in about 4 + log2(u / n) bits each.

    The low bits of the values are bit-packed. The high bits are unary-coded: value ``i`` sets the
    bit at ``i`` plus its high part. Two rank directories store the number of ones and zeros that
    precede each 64-bit word of that bit vector.
    """

    def __init__(self, parts: Iterator[np.ndarray]) -> None:
        header, lows, self._highs, self._ones, self._zeros = islice(parts, 5)
        self._width, self._last = header.tolist()
        self._lows = sliding_uint64_view(lows, "<i8")

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode a non-empty sequence of non-negative 64-bit integers into its backing arrays."""
        count, last = len(values), int(values[-1])
        width = max((last // count).bit_length() - 1, 0)
        offsets = np.arange(count) * width
        low = (values & (1 << width) - 1).view(np.uint64)
        shift = (offsets & 63).astype(np.uint8)
        lows = np.zeros(count * width // 64 + 2, np.uint64)
        np.add.at(lows, offsets >> 6, low << shift)
        np.add.at(lows[1:], offsets >> 6, low >> 1 >> 63 - shift)
        high_bits = np.zeros(((last >> width) + count) // 64 * 64 + 64, bool)
        high_bits[(values >> width) + np.arange(count)] = True
        highs = np.packbits(high_bits, bitorder="little").view(np.uint64)
        ones = lengths_to_offsets(np.bitwise_count(highs)).astype(np.int32)
        zeros = 64 * np.arange(len(ones), dtype=np.int32) - ones
        return [np.array([width, last]), lows, highs, ones, zeros]

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        return self._select(indexes, ones=True) - indexes << self._width | self._low(
            indexes
        )

    def find(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the first index of each target within ``[start, end)``, or ``MISSING``.

        The zeros in the unary bit vector delimit the bucket of values that share the target's high
        bits. A binary search over their low bits then finds the lower bound.
        """
        high = np.minimum(targets, self._last) >> self._width
        low = targets & (1 << self._width) - 1
        bucket_start = self._select(np.maximum(high - 1, 0), ones=False) - high + 1
        first = np.maximum(bucket_start * (high > 0), starts)
        stop = np.minimum(self._select(high, ones=False) - high, ends)
        last = stop - 1
        active = np.flatnonzero(first < last)
        while len(active):
            lower, upper = first[active], last[active]
            mid = lower + upper >> 1
            go_right = self._low(mid) < low[active]
            lower = np.where(go_right, mid + 1, lower)
            upper = np.where(go_right, upper, mid)
            first[active], last[active] = lower, upper
            active = active[lower < upper]
        is_match = (first < stop) & (targets <= self._last) & (self._low(first) == low)
        return np.where(is_match, first, MISSING)

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        offsets = indexes * self._width
        return self._lows[offsets >> 3] >> (offsets & 7) & (1 << self._width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one bit (or zero bit) with each zero-based rank."""
        directory = self._ones if ones else self._zeros
        ranks = ranks.astype(np.int32)
        word = np.searchsorted(directory, ranks, "right") - 1
        rank = (ranks - directory.take(word)).astype(np.uint8)
        bits = self._highs.take(word) if ones else ~self._highs.take(word)
        offset = np.zeros(len(ranks), np.uint8)
        for dtype in (np.uint32, np.uint16, np.uint8):
            popcount = np.bitwise_count(bits.astype(dtype))
            in_upper = rank >= popcount
            shift = in_upper * np.uint8(8 * dtype().itemsize)
            bits = (bits >> shift).astype(dtype)
            rank = rank - popcount * in_upper
            offset = offset + shift
        return (
            (word << 6)
            + offset
            + _SELECT_IN_BYTE.take(bits.astype(np.intp) << 3 | rank)
        )


class Trie:
    """A trie of equal-length word id paths. Each level's nodes are numbered in sorted order.

    Each level stores monotone *pointers*, which map a parent to its range of children, and
    *labels*: a node's word id plus the last label before that range, which keeps them monotone too.
    """

    def __init__(self, parts: Iterable[np.ndarray], depth: int) -> None:
        parts = iter(parts)
        self._levels = [(EliasFano(parts), EliasFano(parts)) for _ in range(depth)]

    @staticmethod
    def encode(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Encode sorted, distinct paths (one array per level) into the trie's backing arrays."""
        parts, is_new_parent = [], None
        for words in columns:
            is_new_node = run_start_mask(words)
            if is_new_parent is None:
                pointers = np.array([0, is_new_node.sum()])
            else:
                is_new_node |= is_new_parent
                pointers = np.append(
                    np.flatnonzero(is_new_parent[is_new_node]), is_new_node.sum()
                )
            # Label 0 is a sentinel before the first node, so node ``i`` has label ``i + 1``.
            labels = np.r_[0, words[is_new_node]]
            labels[1:] += np.repeat(
                lengths_to_offsets(labels[pointers[1:]])[:-1], np.diff(pointers)
            )
            parts += EliasFano.encode(pointers) + EliasFano.encode(labels)
            is_new_parent = is_new_node
        return parts

    def walk(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the node that each path reaches at each level, or ``MISSING``.

        Adjacent paths share the lookups for their common prefix, so sort the paths first.
        """
        nodes = np.zeros(len(columns[0]), np.int64)
        is_new_prefix = np.zeros(len(columns[0]), bool)
        nodes_by_level = []
        for (pointers, labels), words in zip(self._levels, columns, strict=True):
            is_new_prefix |= run_start_mask(words)
            parents = nodes[is_new_prefix]
            words = words[is_new_prefix]
            children = np.full(len(parents), MISSING)
            has_parent = parents != MISSING
            parents = parents[has_parent]
            words = words[has_parent]
            is_new_parent = run_start_mask(parents)
            group = np.cumsum(is_new_parent) - 1
            parents = parents[is_new_parent]
            starts = pointers.at(parents)
            ends = pointers.at(parents + 1)
            label_idx = labels.find(
                labels.at(starts)[group] + words, starts[group] + 1, ends[group] + 1
            )
            children[has_parent] = np.maximum(label_idx - 1, MISSING)
            nodes = children[np.cumsum(is_new_prefix) - 1]
            nodes_by_level.append(nodes)
        return nodes_by_level

"""Candidate pair generation for one tile of a MinHash bucket."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from casework.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    run_bounds,
    run_start_mask,
    expand_ranges,
)
from casework.llm.kernels.minhash import MinHasher

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_KEYS_PER_STEP = 1 << 14
_PAIRS_PER_BATCH = 1 << 16

# Below this many pairs per document, building wide-band keys costs more than it saves.
_MIN_PAIRS_FOR_BANDING = 64

# Bit width of the two low fields of a band key: the group index and the document index.
_BITS = 16


class Tile:
    """A comparison matrix of challenger documents (``in_row``) against candidates (``in_column``).

    ``columns`` also has each document's ``band``, ``group``, ``challenger``, ``n_shingles`` and
    ``signature``. Pairs are generated lazily in batches, so later batches skip pairs whose groups
    have already been merged.
    """

    def __init__(self, hasher: MinHasher, columns: Mapping[str, np.ndarray]) -> None:
        self._hasher, self._columns = hasher, columns
        self._groups = np.sort(columns["group"]).searchsorted(columns["group"])
        self._down = np.flatnonzero(columns["in_row"])
        self._across = np.flatnonzero(columns["in_column"])
        if len(self._groups) >> _BITS:
            raise ValueError(f"a tile must have fewer than {1 << _BITS} documents")

    def plausible_pairs(self) -> PairBatches:
        """Yield the cross-group pairs that pass the size filter and the sequential test."""
        hasher, columns = self._hasher, self._columns
        initial_groups = columns["group"]
        sizes = columns["n_shingles"]
        bands = self._bands()
        for row_idx, col_idx in (
            self._all_pairs() if bands is None else self._pairs_in(bands)
        ):
            left = self._down[row_idx]
            right = self._across[col_idx]
            # A pair of challengers appears in both orders, so compare only one of them.
            mask = ~columns["challenger"][right] | (
                initial_groups[left] < initial_groups[right]
            )
            mask &= self._groups[left] != self._groups[right]
            mask &= hasher.sizes_allow(sizes[left], sizes[right])
            yield hasher.plausible(
                columns["signature"], left[mask], right[mask], columns["band"][0]
            )

    def links(self, shingle_sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest over the groups from candidates with similar ``shingle_sets``."""
        hasher = self._hasher
        groups = self._groups
        sizes = self._columns["n_shingles"]
        parities = hasher.parities(shingle_sets)
        for left, right in self.plausible_pairs():
            mask = hasher.parities_allow(parities, sizes, left, right)
            for i, j in zip(left[mask].tolist(), right[mask].tolist(), strict=True):
                if groups[i] != groups[j] and hasher.similar(
                    shingle_sets[i], shingle_sets[j]
                ):
                    groups[groups == groups[j]] = groups[i]
                    yield i, j

    def _bands(self) -> np.ndarray | None:
        """Return wide bands, or None if a sample suggests that testing all pairs is cheaper."""
        n_docs = len(self._groups)
        signatures = self._columns["signature"]
        n_pairs = len(self._down) * len(self._across) // 2
        if n_pairs < _MIN_PAIRS_FOR_BANDING * n_docs:
            return None
        left = np.resize(self._down, 256)
        right = np.resize(self._across[::-1], 256)
        match_rates = (signatures[left] == signatures[right]).mean(axis=1)
        match_rates *= self._groups[left] != self._groups[right]
        return self._hasher.wide_bands(match_rates, n_pairs / n_docs)

    def _all_pairs(self) -> PairBatches:
        n_pairs = len(self._down) * len(self._across)
        for start in range(0, n_pairs, _PAIRS_PER_BATCH):
            yield np.divmod(
                np.arange(start, min(start + _PAIRS_PER_BATCH, n_pairs)),
                len(self._across),
            )

    def _pairs_in(self, bands: np.ndarray) -> PairBatches:
        """Yield the distinct cross-group pairs whose signatures match in at least one full band."""
        values = np.ascontiguousarray(self._columns["signature"].T)
        n_cols = len(self._across)
        multipliers = (
            mix64(np.arange(1, bands.size + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        multipliers = multipliers.reshape(*bands.shape, 1)
        seen = np.zeros(len(self._down) * n_cols, bool)
        step = _KEYS_PER_STEP // len(self._groups) + 1
        for start in range(0, len(bands), step):
            chunk = slice(start, start + step)
            hashes = (values[bands[chunk]] * multipliers[chunk]).sum(
                axis=1, dtype=np.uint32
            ) >> 2
            keys = (hashes.astype(np.int64) << _BITS | self._groups) << _BITS
            sides = (
                keys[:, side] | np.arange(len(side))
                for side in (self._down, self._across)
            )
            for row_idx, col_idx in _find_cross_group_pairs(
                *(np.sort(side, axis=None) for side in sides)
            ):
                pair_ids = row_idx * n_cols + col_idx
                pair_ids = np.sort(pair_ids[~seen[pair_ids]])
                seen[pair_ids] = True
                yield np.divmod(pair_ids[run_start_mask(pair_ids)], n_cols)


def _find_cross_group_pairs(
    left_keys: np.ndarray, right_keys: np.ndarray
) -> PairBatches:
    """Join two sorted key arrays on hash, yielding the document pairs whose groups differ."""
    (left_prefix, left), (right_prefix, right) = np.divmod(
        left_keys, 1 << _BITS
    ), np.divmod(right_keys, 1 << _BITS)
    min_prefix = left_prefix >> _BITS << _BITS
    starts = right_prefix.searchsorted(np.r_[min_prefix, left_prefix + 1])
    lengths = (
        right_prefix.searchsorted(np.r_[left_prefix, min_prefix + (1 << _BITS)])
        - starts
    )
    left = np.r_[left, left]
    for begin, end in pairwise(
        run_bounds(lengths_to_offsets(lengths)[:-1] // _PAIRS_PER_BATCH)
    ):
        batch = slice(begin, end)
        yield np.repeat(left[batch], lengths[batch]), right[
            expand_ranges(starts[batch], lengths[batch])
        ]

"""Weighted SimHash fingerprints (Charikar, 2002) and selection of candidate text windows."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casework.llm.kernels.arrays import (
    range_coverage_mask,
    mix64,
    run_bounds,
    run_start_mask,
    expand_ranges,
)

# Weights are summed as integer multiples of this unit, so equal windows get equal fingerprints.
_WEIGHT_UNIT = 2.0**-12

_FEATURES_PER_STEP = 1 << 12

# Tolerance for rounding error in the shares, so that no window at the threshold is skipped.
_MARGIN = 1e-5


def compute_fingerprints(
    features: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    count: int,
) -> np.ndarray:
    """Compute ``count`` fingerprints for each sorted ``[start, end)`` range of 64-bit features.

    Each fingerprint is the weighted bitwise majority vote over the range, using one of ``count``
    independent hashes of the features.
    """
    votes = np.ceil(weights.astype(np.float32) / _WEIGHT_UNIT).astype(np.int64)[:, None]
    fingerprints = np.empty((len(starts), count), np.int64)
    for first, last in pairwise(run_bounds(starts // _FEATURES_PER_STEP)):
        chunk = slice(starts[first], ends[last - 1])
        sums = np.zeros((chunk.stop - chunk.start + 1, 64), np.int64)
        for seed in range(count):
            bits = np.unpackbits(
                mix64(features[chunk].view(np.uint64) + seed).view(np.uint8)
            )
            np.cumsum(
                np.where(bits.reshape(-1, 64), votes[chunk], -votes[chunk]),
                0,
                out=sums[1:],
            )
            majority = (
                sums[ends[first:last] - chunk.start]
                > sums[starts[first:last] - chunk.start]
            )
            fingerprints[first:last, seed] = np.packbits(majority).view(np.int64)
    return fingerprints


class FingerprintedWindows(NamedTuple):
    """Windows of one ``size``, each with its first and last known shingle and its fingerprints."""

    size: int
    firsts: np.ndarray
    lasts: np.ndarray
    fingerprints: np.ndarray


class WindowFingerprinter:
    """Computes fingerprints of text windows from their weighted shingles.

    ``weights`` is sorted by ``shingle`` and by the ``size`` of the items that contain it. Each row
    has the shingle's ``weight`` and its maximum ``share`` of such an item's total weight. Unknown
    shingles have zero weight. A window whose shares sum to less than ``threshold`` cannot match any
    item and is skipped.
    """

    def __init__(self, weights: pa.Table, threshold: float, fingerprints: int) -> None:
        self._least = threshold - _MARGIN
        self._count = fingerprints
        shingles, self._sizes, self._weights, self._shares = (
            weights[name].to_numpy() for name in ("shingle", "size", "weight", "share")
        )
        self._bounds = run_bounds(shingles)
        self._shingles = shingles[self._bounds[:-1]]
        self._keys = (np.cumsum(run_start_mask(shingles)) - 1 << 32) + self._sizes
        self._greatest_shares = np.maximum.reduceat(self._shares, self._bounds[:-1])
        # This prefilter avoids the binary search for most of a text's shingles.
        self._occupied = np.zeros(8 << len(self._shingles).bit_length(), bool)
        self._occupied[self._shingles & len(self._occupied) - 1] = True

    def widths(self, shingle_words: int) -> list[int]:
        """Return the distinct shingle widths in words. A short item counts as a single shingle."""
        return np.unique(np.minimum(self._sizes, shingle_words)).tolist()

    def windows(
        self, shingles: np.ndarray, width: int, bounds: np.ndarray
    ) -> Iterator[FingerprintedWindows]:
        """Yield the candidate windows and their fingerprints, grouped by window size.

        ``shingles`` has one hash per word position, and ``bounds`` marks where each text starts. A
        window is omitted if its known shingles are contained in another window of the same size.
        """
        hits = np.flatnonzero(self._occupied[shingles & len(self._occupied) - 1])
        shingle_ids = self._shingles.searchsorted(shingles[hits], "right") - 1
        rows = bounds.searchsorted(hits, "right") - 1
        valid = (self._shingles[shingle_ids] == shingles[hits]) & (
            hits + width <= bounds[rows + 1]
        )
        # Insert large gaps between texts so that no window spans two of them.
        hits, shingle_ids, positions = (
            hits[valid],
            shingle_ids[valid],
            (hits + (rows << 32))[valid],
        )

        # Prune with one bound for all sizes first, so a prompt that many items share is not checked
        # once per size.
        max_sizes = self._sizes[self._bounds[shingle_ids + 1] - 1]
        candidate_ranges = self._heavy(
            positions, max_sizes - width, self._greatest_shares[shingle_ids]
        )
        in_range = range_coverage_mask(*candidate_ranges, len(positions))
        hits = hits[in_range]
        shingle_ids = shingle_ids[in_range]
        positions = positions[in_range]

        distinct_ids = np.unique(shingle_ids)
        entry_starts = self._bounds[distinct_ids]
        entries = expand_ranges(
            entry_starts, self._bounds[distinct_ids + 1] - entry_starts
        )
        for size in np.unique(self._sizes[entries]).tolist():
            keys = (shingle_ids << 32) + size
            entries = self._keys.searchsorted(keys, "right") - 1
            matched = self._keys[entries] == keys
            starts, ends = self._heavy(
                positions[matched], size - width, self._shares[entries[matched]]
            )
            if len(starts):
                indexes = hits[matched]
                weights = self._weights[entries[matched]]
                fingerprints = compute_fingerprints(
                    shingles[indexes], weights, starts, ends, self._count
                )
                yield FingerprintedWindows(
                    size, indexes[starts], indexes[ends - 1], fingerprints
                )

    def _heavy(
        self, positions: np.ndarray, max_span: np.ndarray | int, shares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find ranges of sorted ``positions`` within ``max_span`` that meet the share threshold."""
        ends = positions.searchsorted(positions + max_span, "right")
        sums = np.r_[0, np.cumsum(shares, dtype=np.float64)]
        starts = np.flatnonzero(
            (sums[ends] - sums[:-1] >= self._least) & run_start_mask(ends)
        )
        return starts, ends[starts]

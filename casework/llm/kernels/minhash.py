"""MinHash signatures, and the sequential Bayesian test of Satuluri and Parthasarathy (2012)."""

from bisect import bisect_left
from fractions import Fraction
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa

from casework.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    run_start_mask,
    rolling_hash,
)
from casework.llm.kernels.texts import LOWERCASE_TABLE, TextBuffer, WordIndex

SIGNATURE_DTYPE = np.dtype("<u2")
ROWS_PER_BAND = 5
_BATCH_VALUES = 8 * ROWS_PER_BAND

# Candidate band sizes for re-banding an oversized LSH bucket.
_WIDE_BAND_SIZES = range(8, 25)

# Cost of a pair colliding in a wide band and of testing a pair, relative to computing a band key.
_COLLISION_COST, _TEST_COST = 5, 7

_WORDS_PER_STEP = 1 << 20


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    """Return the probability of each number of successes from 0 to ``trials``."""
    k = np.arange(trials + 1)
    if probability == 1:
        return (k == trials).astype(float)
    log_factorials = np.r_[0, np.cumsum(np.log(k[1:]))]
    log_coefficients = log_factorials[-1] - log_factorials - log_factorials[::-1]
    return np.exp(
        log_coefficients + k * log(probability) + (trials - k) * log(1 - probability)
    )


def min_required_matches(
    num_compared: int, threshold: float, miss_probability: float
) -> int:
    """Return the minimum matches out of ``num_compared`` values for a pair to avoid pruning.

    With a uniform prior, the similarity after ``m`` matches in ``n`` values is distributed as
    Beta(m + 1, n - m + 1). Its mass above the threshold is the probability of at most ``m``
    successes in ``n + 1`` trials at that threshold.
    """
    cdf = np.cumsum(_binomial_pmf(num_compared + 1, threshold)[:num_compared])
    return int(np.count_nonzero(cdf < miss_probability))


class MinHasher:
    """Computes shingles and MinHash signatures, and compares them at a Jaccard ``threshold``.

    A pair exactly at the threshold can be missed in three ways, each allotted a third of
    ``miss_probability``: it shares no band, which determines the number of bands; it shares none
    of the ``wide_bands``; or a batch of the sequential test prunes it. A signature is as long as
    the bands require, or ``least_values`` if that is larger. Shorter signatures are prefixes of
    longer ones.
    """

    def __init__(
        self,
        shingle_words: int,
        threshold: float,
        miss_probability: float,
        least_values: int = 0,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "shingles need a word, and threshold and probability lie in (0, 1]"
            )
        self._shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        miss_budget = miss_probability / 3
        band_miss = max(1 - threshold**ROWS_PER_BAND, miss_probability)
        num_batches = ceil(log(miss_budget, band_miss) * ROWS_PER_BAND / _BATCH_VALUES)
        self.bands = num_batches * _BATCH_VALUES // ROWS_PER_BAND
        num_batches = max(num_batches, ceil(least_values / _BATCH_VALUES))
        self._least_matches = [
            min_required_matches(
                batch * _BATCH_VALUES, threshold, miss_budget / num_batches
            )
            for batch in range(1, num_batches + 1)
        ]
        seeds = np.arange(1, num_batches * _BATCH_VALUES + 1, dtype=np.uint64)
        self._multipliers = mix64(seeds).astype(np.uint32) | 1
        self._band_factors = mix64(seeds[:ROWS_PER_BAND])
        self._wide_counts = {
            size: self._bands_needed(size, miss_budget) for size in _WIDE_BAND_SIZES
        }

    def wide_bands(
        self, match_rates: np.ndarray, pairs_per_doc: float
    ) -> np.ndarray | None:
        """Return the cheapest bands for splitting a large bucket, as rows of signature positions.

        ``match_rates`` holds the fraction of equal signature values for a sample of the bucket's
        pairs. Returns None if it is cheaper to test every pair.
        """
        costs = {
            size: count
            * (1 + _COLLISION_COST * pairs_per_doc * np.mean(match_rates**size))
            for size, count in self._wide_counts.items()
        }
        size = min(costs, key=costs.get)
        if costs[size] > _TEST_COST * pairs_per_doc:
            return None
        hashes = mix64(
            np.arange(1, self._wide_counts[size] * size + 1, dtype=np.uint64)
        )
        return (hashes % len(self._multipliers)).astype(np.intp).reshape(-1, size)

    def _bands_needed(self, band_size: int, miss_budget: float) -> int:
        """Return the number of wide bands that keeps the miss probability below ``miss_budget``.

        The bands sample from one signature, so their misses depend on how many values match.
        """
        num_values = len(self._multipliers)
        match_pmf = _binomial_pmf(num_values, float(self.threshold))
        band_miss = 1 - (np.arange(num_values + 1) / num_values) ** band_size
        return bisect_left(
            range(1 << 30), True, key=lambda n: match_pmf @ band_miss**n < miss_budget
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = WordIndex(TextBuffer(texts, LOWERCASE_TABLE))
        width = self._shingle_words
        hashes = words.hashes()
        shingles = rolling_hash(hashes, width)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                sets.append(rolling_hash(hashes[start:end], max(end - start, 1)))
            else:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set, with 16 bits of its minimum under each permutation."""
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = [
            np.minimum.reduceat(hashes * factor, starts) for factor in self._multipliers
        ]
        signatures = np.zeros((len(sets), len(min_hashes)), SIGNATURE_DTYPE)
        signatures[sizes > 0] = np.transpose(min_hashes)
        return signatures

    def sizes_allow(self, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
        """Return whether sets of these sizes could reach the threshold (the length filter)."""
        return np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b) >= float(
            self.threshold
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row pairs that pass the sequential test, most similar first.

        Pairs that collide in a band before ``band`` are dropped untested, as that band covers them.
        """
        if band:
            prior_bands = signatures[:, : band * ROWS_PER_BAND].reshape(
                -1, band, ROWS_PER_BAND
            )
            prior_bands = prior_bands @ self._band_factors
            is_new_pair = (prior_bands[left] != prior_bands[right]).all(axis=1)
            left = left[is_new_pair]
            right = right[is_new_pair]
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self._least_matches):
            if not len(left):
                break
            values = signatures[:, batch * _BATCH_VALUES : (batch + 1) * _BATCH_VALUES]
            matches += np.count_nonzero(values[left] == values[right], axis=1)
            passed = matches >= min_matches
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
        order = np.argsort(-matches, kind="stable")
        return left[order], right[order]

    @staticmethod
    def parities(sets: list[np.ndarray]) -> np.ndarray:
        """Return one parity bitmap per set. A bit is 1 if an odd number of members hash to it."""
        num_bits = 128 << (sum(map(len, sets)) // len(sets) // 64).bit_length()
        histograms = (
            np.bincount((hashes % num_bits).view(np.int64), minlength=num_bits)
            for hashes in sets
        )
        return np.stack([np.packbits(counts & 1 == 1) for counts in histograms]).view(
            np.uint64
        )

    def parities_allow(
        self,
        parities: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair of sets could reach the threshold, given their parity bitmaps.

        The Hamming distance between bitmaps is a lower bound on the symmetric difference's size.
        """
        distances = np.zeros(len(left), np.int64)
        step = _WORDS_PER_STEP // parities.shape[1] + 1
        for chunk in (
            slice(start, start + step) for start in range(0, len(left), step)
        ):
            distances[chunk] = np.bitwise_count(
                parities[left[chunk]] ^ parities[right[chunk]]
            ).sum(1)
        total_sizes = sizes[left] + sizes[right]
        return (total_sizes - distances) / (total_sizes + distances) >= float(
            self.threshold
        )

    def similar(self, set_a: np.ndarray, set_b: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets reaches the threshold."""
        intersection = len(np.intersect1d(set_a, set_b, assume_unique=True))
        union = len(set_a) + len(set_b) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

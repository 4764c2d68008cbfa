"""Test the vectorised kernels against plain Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casework.llm.kernels.arrays import (
    range_coverage_mask,
    mix64,
    find_duplicates,
    argsort_rows,
    rolling_hash,
    rolling_min,
)
from casework.llm.kernels.elias_fano import MISSING, EliasFano, Trie
from casework.llm.kernels.isolation_forest import IsolationForest
from casework.llm.kernels.minhash import ROWS_PER_BAND, MinHasher, min_required_matches
from casework.llm.kernels.simhash import compute_fingerprints
from casework.llm.kernels.texts import TextBuffer, WordIndex
from casework.llm.kernels.weak_supervision import fit_label_model, fit_logistic
from casework.llm.shuffles import bundle_records, iter_buckets
from tests.llm.samples import words_of

small_numbers = st.lists(st.integers(0, 3), max_size=60)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.text("ab\x00é😀 \n\t\r\x1c", max_size=40), min_size=1, max_size=8))
def test_word_index_counts_and_hashes(texts):
    words = WordIndex(TextBuffer(pa.array(texts)))
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@no_deadline
@given(small_numbers, st.integers(1, 14))
def test_rolling_min_and_rolling_hash(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    array = np.array(values, np.uint64)
    assert rolling_min(array, width).tolist() == [min(window) for window in windows]
    hashes = rolling_hash(array, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10)), max_size=8))
def test_range_coverage_mask(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    expected = [
        any(0 <= i - start < length for start, length in ranges) for i in range(30)
    ]
    assert range_coverage_mask(starts, starts + lengths, 30).tolist() == expected


@no_deadline
@given(small_numbers)
def test_find_duplicates(keys):
    is_duplicate, representatives = find_duplicates(np.array(keys))
    assert is_duplicate.tolist() == [keys.count(key) > 1 for key in keys]
    assert sorted(np.array(keys)[representatives]) == sorted(set(keys))


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1)), max_size=40
    )
)
def test_bundle_round_trip_preserves_records_and_buckets(records):
    buckets, values = np.array(records, np.int64).reshape(-1, 2).T
    actual = [
        (bucket, *record)
        for bucket, chunks in iter_buckets(
            [bundle_records(buckets, value=values, odd=values % 2 == 1)]
        )
        for chunk in chunks
        for record in zip(chunk["value"].tolist(), chunk["odd"].tolist(), strict=True)
    ]
    assert Counter(actual) == Counter(
        (*record, record[1] % 2 == 1) for record in records
    )


@no_deadline
@given(
    st.lists(st.integers(0, 200) | st.integers(0, 2**40), min_size=1, max_size=300),
    st.data(),
)
def test_elias_fano_access_and_search(values, data):
    values.sort()
    encoded = EliasFano(iter(EliasFano.encode(np.array(values))))
    assert encoded.at(np.arange(len(values))).tolist() == values
    begin = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(begin, len(values)))
    targets = [*values, *(value + 1 for value in values), 0, 2**41]
    in_range = values[begin:end]
    expected = [
        begin + in_range.index(target) if target in in_range else MISSING
        for target in targets
    ]
    bounds = np.full(len(targets), begin), np.full(len(targets), end)
    assert encoded.find(np.array(targets), *bounds).tolist() == expected


paths = st.lists(st.tuples(*[st.integers(0, 4) | st.just(2**20)] * 3), max_size=60)


@no_deadline
@given(paths, paths)
def test_trie_assigns_node_ids_only_to_stored_prefixes(stored, queries):
    stored, queries = sorted(set(stored)), queries + stored
    trie = Trie(Trie.encode(np.array(stored, np.int64).reshape(-1, 3).T), 3)
    for depth, nodes in enumerate(
        trie.walk(np.array(queries, np.int64).reshape(-1, 3).T), 1
    ):
        prefixes = sorted({path[:depth] for path in stored})
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        assert nodes.tolist() == [
            node_ids.get(path[:depth], MISSING) for path in queries
        ]


@no_deadline
@given(
    st.lists(st.tuples(*[st.integers(-1, 2) | st.integers(-(2**63), 2**63 - 1)] * 3))
)
def test_argsort_rows_is_stable_for_any_bit_width(records):
    order = argsort_rows(*np.array(records, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(records)), key=records.__getitem__)


@pytest.mark.parametrize("width", [1, 7, 255, 301])
def test_fingerprints_are_weighted_bitwise_majorities(width):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**64, 9000, np.uint64)
    weights = rng.integers(1, 9, 9000) / 8
    starts = np.arange(9001 - width)
    actual = compute_fingerprints(features, weights, starts, starts + width, 2).view(
        np.uint64
    )
    for start, seed in ((0, 0), (4090, 1), (9000 - width, 1)):
        window = slice(start, start + width)
        hashes, window_weights = mix64(features[window] + seed), weights[window]
        majority_bits = [
            2 * window_weights[hashes >> bit & 1 == 1].sum() > window_weights.sum()
            for bit in range(64)
        ]
        assert actual[start, seed] == sum(
            1 << bit for bit in range(64) if majority_bits[bit]
        )


def test_pruning_bound_matches_posterior_tail():
    grid = np.linspace(0, 1, 400_001)

    def tail_probability(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (40 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(40, 0.8, 1e-4)
    assert tail_probability(min_matches - 1) < 1e-4 <= tail_probability(min_matches)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    hasher = MinHasher(5, 0.8, 1e-6)
    rng = np.random.default_rng(0)

    def count_candidates(n_unshared: int) -> tuple[int, int]:
        pools = rng.integers(0, 2**64, (2000, 100), np.uint64)
        signatures = hasher.signatures(
            [*pools[:, n_unshared:], *pools[:, :-n_unshared]]
        )
        matches = (signatures[:2000] == signatures[2000:]).reshape(
            2000, hasher.bands, ROWS_PER_BAND
        )
        left, _ = hasher.plausible(
            signatures, np.arange(2000), np.arange(2000, 4000), band=0
        )
        return matches.all(axis=2).any(axis=1).sum(), len(left)

    assert count_candidates(n_unshared=10) == (2000, 2000)
    assert count_candidates(n_unshared=30)[1] == 0


def test_pairs_at_threshold_pass_wide_bands_and_exact_filters():
    hasher = MinHasher(5, 0.8, 1e-6, least_values=1000)
    rng = np.random.default_rng(0)
    pools = rng.integers(0, 2**64, (1000, 100), np.uint64)
    shingle_sets = [*pools[:, 10:], *pools[:, :-10]]
    matches = hasher.signatures(shingle_sets[:1000]) == hasher.signatures(
        shingle_sets[1000:]
    )
    small_bands, large_bands = (
        hasher.wide_bands(np.array([0.6]), n_pairs) for n_pairs in (100, 5000)
    )
    assert small_bands.shape[1] < large_bands.shape[1]
    assert all(
        matches[:, bands].all(axis=2).any(axis=1).all()
        for bands in (small_bands, large_bands)
    )
    assert hasher.wide_bands(np.array([0.79]), 5000) is None

    parities = hasher.parities(shingle_sets)
    sizes = np.full(2000, 90)
    left = np.arange(1000)
    assert hasher.parities_allow(parities, sizes, left, left + 1000).all()
    assert not hasher.parities_allow(parities, sizes, left, left + 1).any()
    assert hasher.sizes_allow(np.array([80, 79]), np.array([100, 100])).tolist() == [
        True,
        False,
    ]


def test_isolation_forest_detects_outliers_even_in_constant_feature():
    inliers = np.column_stack(
        [np.random.default_rng(0).normal(0.3, 0.02, 1000), np.zeros(1000)]
    )
    forest = IsolationForest.fit(
        inliers, trees=100, tree_points=256, margin=0.1, seed=0
    )
    assert (
        forest.score(np.array([[0.9, 0.0], [0.3, 0.5]])).min()
        > forest.score(inliers).max()
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) >= 0.8] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, soft_labels = fit_label_model(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)
    weights = fit_logistic(patterns, soft_labels, counts)
    assert weights == pytest.approx(np.log(estimated / (1 - estimated)), abs=0.01)

import random
from itertools import combinations

from casework.llm import near_dedup
from casework.llm.kernels.minhash import MinHasher
from casework.llm.near_dedup import find_near_duplicate_groups
from tests.llm.samples import (
    collect_by_id,
    documents,
    replace_words,
    lower,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
    words_of,
)
from tests.support import LARGE_DATA_SETTINGS, settings

COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force_components(texts: dict, shingle_size: int) -> dict[int, tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = words_of(lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    labels = {doc_id: doc_id for doc_id in texts}
    shingle_ids = {
        shingle: i for i, shingle in enumerate(set().union(*shingle_sets.values()))
    }
    masks = {
        doc_id: sum(1 << shingle_ids[shingle] for shingle in shingles)
        for doc_id, shingles in shingle_sets.items()
    }
    for left, right in combinations(texts, 2):
        n_shared = (masks[left] & masks[right]).bit_count()
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    }


def test_groups_duplicates_transitive_matches_and_pairs_at_threshold(spark):
    words = random_text(1, 700).split()
    long_text = random_text(2, 60_000)
    texts = [" ".join(words[i : i + 103]) for i in range(0, 200, 10)]
    texts += [" ".join(words[400:493]), " ".join(words[410:503])]
    texts += [" ".join(words[550:642]), " ".join(words[560:652])]
    texts += [
        "Two Words",
        "two\nwords",
        "two words more",
        "Ünder",
        "ünder",
        long_text,
        replace_words(long_text, 9),
    ]
    texts = with_edge_case_texts(assign_doc_ids(texts + [random_text(3, 50)] * 30))
    actual = collect_by_id(
        find_near_duplicate_groups(make_dirty_documents(spark, texts), 4), *COLUMNS
    )
    assert actual == brute_force_components(texts, 4)
    assert [actual[doc_id][1] for doc_id in range(19, 29)] == [
        0,
        20,
        20,
        22,
        23,
        24,
        24,
        26,
        27,
        28,
    ]


def test_no_matches_are_missed_in_skewed_buckets(spark, monkeypatch):
    """Texts are mostly boilerplate, so similar pairs share a bucket whose pivot matches neither."""
    for config_name in ("_BUCKET_SIDE", "_CROWD_SIDE"):
        monkeypatch.setattr(
            near_dedup,
            config_name,
            getattr(near_dedup, config_name)._replace(documents=16),
        )
    rng = random.Random(0)
    boilerplate = random_text(0, 204)
    texts = [f"{boilerplate} {random_text(seed, 62)}" for seed in range(1, 40)]
    texts += [
        f"{boilerplate} {random_text(seed, rng.randint(22, 45))}"
        for seed in range(100, 140)
    ]
    texts = assign_doc_ids(
        texts
        + [replace_words(random_text(-1, 120), rng.randrange(120)) for _ in range(150)]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_by_id(
            find_near_duplicate_groups(documents(spark, texts)), *COLUMNS
        )
    assert actual == brute_force_components(texts, 5)
    assert 41 < sum(is_kept for *_, is_kept in actual.values()) < 79


def test_shared_boilerplate_alone_triggers_no_pairwise_comparisons(spark, monkeypatch):
    original_tiled = near_dedup._tiled
    tile_row_counts = []

    def spy_tiled(candidates, side):
        tile_row_counts.append(original_tiled(candidates, side).count())
        return original_tiled(candidates, side)

    monkeypatch.setattr(near_dedup, "_tiled", spy_tiled)
    texts = assign_doc_ids(
        f"{random_text(0, 204)} n{seed} {random_text(seed, 30 + seed % 40)}"
        for seed in range(1, 400)
    )
    assert find_near_duplicate_groups(documents(spark, texts)).filter(
        "kept"
    ).count() == len(texts)
    assert tile_row_counts[1:] == [0, 0]


def make_templated_texts(count: int) -> dict[int, str]:
    """Generate texts from 40 slots with two variants each, so no shingle is unique to a document."""
    slots = [
        [
            f"{random_text(3 * n + variant, 6)} {random_text(3 * n, 12)}"
            for variant in (1, 2)
        ]
        for n in range(40)
    ]
    rng = random.Random(0)
    return assign_doc_ids(" ".join(map(rng.choice, slots)) for _ in range(count))


def test_most_pairs_of_templated_texts_are_pruned(spark, monkeypatch):
    comparison_counts = spark.sparkContext.accumulator(
        0
    ), spark.sparkContext.accumulator(0)

    class CountingMinHasher(MinHasher):
        def plausible(self, signatures, left, right, band):
            comparison_counts[0].add(len(left))
            return super().plausible(signatures, left, right, band)

        def similar(self, left, right):
            comparison_counts[1].add(1)
            return super().similar(left, right)

    monkeypatch.setattr(near_dedup, "MinHasher", CountingMinHasher)
    texts = make_templated_texts(1500)
    actual = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts), 4), *COLUMNS
    )
    assert actual == brute_force_components(texts, 4)
    assert 50 < sum(not is_kept for *_, is_kept in actual.values()) < 500
    signature_fraction, exact_fraction = (
        count.value / (1500 * 1499 / 2) for count in comparison_counts
    )
    assert 0 < signature_fraction < 0.5 and 0 < exact_fraction < 0.001


def test_documents_match_on_current_or_earlier_text(spark):
    text_a, text_b, text_c = (random_text(seed, 200) for seed in range(3))
    texts = {
        1: text_a,
        2: "little is left",
        3: text_b,
        4: replace_words(text_b, 50),
        5: None,
        6: text_c,
    }
    earlier = {
        2: replace_words(text_a, 100),
        3: replace_words(text_a, 30),
        5: text_a,
        6: replace_words(text_c, 9),
        -7: text_c,
    }
    earlier = make_dirty_documents(spark, earlier)
    groups = find_near_duplicate_groups(documents(spark, texts), earlier=earlier)
    assert collect_by_id(groups, "n_shingles", "component_id") == {
        1: (196, 1),
        2: (1, 1),
        3: (196, 1),
        4: (196, 1),
        5: (0, 1),
        6: (196, 6),
    }

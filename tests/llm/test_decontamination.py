import random
from collections import Counter
from math import log2

import numpy as np
import pytest

from casework.llm import decontamination
from casework.llm.decontamination import (
    contamination_report,
    decontaminate,
    find_contamination,
)
from casework.llm.hamming import within_radius
from casework.llm.queries import benchmark_decontamination
from tests.llm.samples import (
    collect_by_id,
    documents,
    replace_words,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import make_df, rows

ITEMS_SCHEMA = "item_id long, text string"


def get_shingles(text: str) -> list[tuple]:
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_leaks(texts: dict, items: dict) -> dict[tuple, float]:
    """Compare each item with every window of every text, down-weighting shingles shared by items."""
    shingles_by_item = {item_id: get_shingles(item) for item_id, item in items.items()}
    item_counts = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )

    def total_weight(shingles: set) -> float:
        return sum(1 / log2(1 + item_counts[shingle]) for shingle in shingles)

    leaks = {}
    for doc_id, text in texts.items():
        doc_shingles = get_shingles(text)
        for item_id, item_shingles in shingles_by_item.items():
            item_set = set(item_shingles)
            overlaps = (
                item_set.intersection(doc_shingles[i : i + len(item_shingles)])
                for i in range(len(doc_shingles))
            )
            similarity = round(
                max(map(total_weight, overlaps), default=0) / total_weight(item_set), 9
            )
            if similarity >= 0.8:
                leaks[doc_id, item_id] = similarity
    return leaks


def test_finds_all_verbatim_quotes_with_byte_offsets(spark):
    sizes = [2, 4, 5, 7, 8, 13, 14, 21, 37, 59, 120, 400]
    items = assign_doc_ids(
        [
            "zzyzx",
            *(replace_words(random_text(size, size), 0, mark="item") for size in sizes),
        ]
    )
    texts = {
        doc_id: f"{random_text(-doc_id, 50 * doc_id)} {items[doc_id]}\n{random_text(99, doc_id)}"
        for doc_id in items
    }
    texts[50] = f"{random_text(50, 150_000)} {items[9]}"
    expected = []
    for doc_id, item_id in [*zip(items, items, strict=True), (50, 9)]:
        start = texts[doc_id].encode().index(items[item_id].encode())
        expected.append(
            (doc_id, item_id, start, start + len(items[item_id].encode()), 1.0)
        )
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [*items.items(), (9, items[9]), (70, None), (71, " ... ")]
    )
    docs = make_dirty_documents(spark, with_edge_case_texts(texts))
    assert rows(find_contamination(docs, benchmark, block_words=300)) == expected


def test_flags_edited_quotes_but_not_fragments(spark):
    items = assign_doc_ids(random_text(seed, 40 + seed % 20) for seed in range(200))
    texts = {
        item_id: replace_words(item, item_id % 40) for item_id, item in items.items()
    }
    texts |= {1000 + item_id: item[: len(item) // 2] for item_id, item in items.items()}
    texts[2000] = items[0].encode().upper().decode().replace(" ", ",\n")
    texts = {
        doc_id: f"{random_text(5000 + doc_id, 30)} {text} {random_text(9000, 9)}"
        for doc_id, text in texts.items()
    }
    texts[2001] = items[0].split(" ", 3)[3]
    report = contamination_report(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items.items())
    )
    actual = collect_by_id(report, "contaminated", "n_items", "best_item")
    assert sum(actual[item_id] == (True, 1, item_id) for item_id in items) >= 190
    assert {actual[1000 + item_id] for item_id in items} == {(False, 0, None)}
    assert actual[2000] == actual[2001] == (True, 1, 0)


def test_finds_all_quotes_at_or_above_threshold(spark):
    def get_shingle_set(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items, quotes = {size: random_text(size, size) for size in range(5, 130)}, []
    for size, item in items.items():
        words, max_trim = item.split(), (size - 4) // 5
        trimmed = (
            words[max_trim:],
            words[: size - max_trim],
            words[: size - max_trim - 1],
        )
        quotes += [
            (size, quote)
            for quote in (*map(" ".join, trimmed), replace_words(item, size // 2))
        ]
    texts = assign_doc_ids(
        f"{'before ' * 40}{quote}{' after' * 40}" for _, quote in quotes
    )
    expected = {}
    for doc_id, (size, quote) in enumerate(quotes):
        containment = len(get_shingle_set(quote) & get_shingle_set(items[size])) / len(
            get_shingle_set(items[size])
        )
        if containment >= 0.8:
            expected[doc_id] = size, pytest.approx(containment)
    leaks = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items.items())
    )
    actual = collect_by_id(leaks, "item_id", "similarity")
    assert len(actual) == len(expected)
    assert actual == expected


def test_prompt_shared_by_all_items_is_not_flagged(spark):
    prompt = random_text(0, 60)
    items = assign_doc_ids(f"{prompt} {random_text(seed, 8)}" for seed in range(1, 31))
    docs = documents(
        spark,
        {1: f"{prompt} {random_text(77, 20)}", 2: f"{items[4]} {random_text(78, 20)}"},
    )
    leaks = find_contamination(docs, make_df(spark, ITEMS_SCHEMA, items.items()))
    assert rows(leaks, "doc_id", "item_id") == [(2, 4)]


@pytest.mark.parametrize(
    ("items", "staying"), [([], [1, 2]), ([(None, random_text(1, 20))], [2])]
)
def test_decontaminate_preserves_clean_documents_and_columns(spark, items, staying):
    docs = make_dirty_documents(spark, {1: random_text(1, 30), 2: None})
    clean_docs = decontaminate(docs, make_df(spark, ITEMS_SCHEMA, items))
    assert clean_docs.columns == docs.columns
    assert sorted(collect_by_id(clean_docs)) == staying


def test_recall_against_weighted_brute_force(spark):
    rng = random.Random(0)
    prompts = ["", "", f"{random_text(-1, 12)} ", f"{random_text(-2, 30)} "]
    items = assign_doc_ids(
        rng.choice(prompts) + random_text(seed, rng.randint(12, 60))
        for seed in range(30)
    )

    def apply_random_edits(item: str) -> str:
        words = item.split()
        for _ in range(rng.randint(1, 2)):
            start = rng.choice([0, rng.randrange(len(words)), len(words) - 3])
            n_deleted = rng.randrange(4)
            words[start : start + n_deleted] = ["other"] * rng.randint(not n_deleted, 1)
        return " ".join(words)

    quotes = (
        " ".join(map(apply_random_edits, rng.sample(list(items.values()), 2)))
        for _ in range(300)
    )
    texts = assign_doc_ids(
        f"{random_text(100 + n, 5)} {quote} the end" for n, quote in enumerate(quotes)
    )
    expected = brute_force_leaks(texts, items)
    leaks = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items.items())
    ).collect()
    actual = {(leak.doc_id, leak.item_id): leak.similarity for leak in leaks}
    assert sum(similarity < 0.85 for similarity in expected.values()) > 50
    assert actual == {pair: pytest.approx(expected.get(pair)) for pair in actual}
    assert len(actual) >= 0.99 * len(expected)


def test_shared_prompt_does_not_inflate_candidate_pairs(spark, monkeypatch):
    original_candidates = decontamination._candidates
    row_counts = []

    def spy_candidates(passages, *args):
        pairs = original_candidates(passages, *args)
        row_counts.append((passages.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    prompt = random_text(0, 60)
    items = [
        (seed, f"{prompt} {random_text(seed, 8 + seed % 5)}") for seed in range(1, 1001)
    ]
    texts = assign_doc_ids(
        f"{prompt} {random_text(-seed, 20)}" for seed in range(2000, 2200)
    )
    docs = documents(spark, texts | {-1: items[6][1]})
    for subset in (items[:100], items):
        assert rows(
            find_contamination(docs, make_df(spark, ITEMS_SCHEMA, subset)),
            "doc_id",
            "item_id",
        ) == [(-1, 7)]
    assert row_counts == [(1, 1), (1, 1)]


def test_repeated_items_are_reported_once_at_first_occurrence(spark):
    items = assign_doc_ids(
        [*(random_text(seed, 20 + seed % 2) for seed in range(300)), "la " * 30]
    )
    texts = {1: "\n".join([*items.values()] * 2), 2: "la " * 20_000}
    leaks = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items.items())
    )
    starts = [
        (1, item_id, texts[1].encode().index(item.encode()))
        for item_id, item in items.items()
    ]
    assert rows(leaks, "doc_id", "item_id", "byte_start") == [*starts, (2, 300, 0)]


def test_report_candidates_come_only_from_hamming_join(spark, data_dir, monkeypatch):
    def empty_within_radius(*args, **kwargs):
        return within_radius(*args, **kwargs).limit(0)

    monkeypatch.setattr(decontamination, "within_radius", empty_within_radius)
    report = benchmark_decontamination(spark, str(data_dir / "sf0.001"))
    assert report.filter("contaminated").isEmpty()


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 12])
def test_hamming_join_finds_all_pairs_within_radius(spark, radius):
    rng = np.random.default_rng(radius)
    stored = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = np.packbits(rng.random((4000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    queries = rng.choice(stored, 4000) ^ bit_flips
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ stored) <= radius)
    assert 1000 < len(expected) < 3000
    queries_df, stored_df = (
        make_df(
            spark,
            f"{name} long, fingerprint long",
            enumerate(fingerprints.view(np.int64).tolist()),
        )
        for name, fingerprints in (("query", queries), ("stored", stored))
    )
    actual = within_radius(queries_df, stored_df, radius)
    assert rows(actual, "query", "stored") == list(map(tuple, expected.tolist()))

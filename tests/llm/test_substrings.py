import random

import pytest

from casework.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm.samples import (
    collect_by_id,
    documents,
    replace_words,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
    words_of,
)
from tests.support import LARGE_DATA_SETTINGS, rows, settings


def brute_force_kept_words(texts: dict, k: int) -> dict[int, list[str]]:
    """Return each document's words not covered by a k-gram that occurs in an earlier document."""
    first_doc_by_ngram, kept_words = {}, {}
    for doc_id in sorted(texts):
        words, removed_positions = words_of(texts[doc_id]), set()
        for i in range(len(words) - k + 1):
            if first_doc_by_ngram.setdefault(tuple(words[i : i + k]), doc_id) < doc_id:
                removed_positions.update(range(i, i + k))
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return kept_words


def assert_matches_brute_force(result_df, texts: dict, k: int) -> None:
    actual = collect_by_id(result_df, "text", "n_words", "n_removed")
    assert {
        doc_id: (words_of(text), *counts) for doc_id, (text, *counts) in actual.items()
    } == {
        doc_id: (
            kept_words,
            len(words_of(texts[doc_id])),
            len(words_of(texts[doc_id])) - len(kept_words),
        )
        for doc_id, kept_words in brute_force_kept_words(texts, k).items()
    }


@pytest.mark.parametrize("k", [2, 7])
def test_handles_graph_with_many_branches_and_cycles(spark, k):
    rng = random.Random(k)
    texts = assign_doc_ids(
        " ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)
    )
    texts = with_edge_case_texts(
        texts | assign_doc_ids(["a " * 50, "a b " * 30, "a " * 9], 100)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_brute_force(
            remove_repeated_spans(make_dirty_documents(spark, texts), k), texts, k
        )


def test_handles_duplicates_shared_passages_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr("casework.llm.substrings.BLOCK_BYTES", 50_000)
    base_text = random_text(1, 200)
    passage = random_text(2, 60)
    long_text = random_text(3, 100_000, line_words=20)
    texts = [
        f"{random_text(seed, 30)}\n{passage}\t{random_text(-seed, 5)}"
        for seed in range(10, 60)
    ]
    texts += [base_text] * 20 + [replace_words(base_text, 7 * i) for i in range(20)]
    texts = assign_doc_ids([*texts, long_text, long_text[5000:] + passage])
    assert_matches_brute_force(
        remove_repeated_spans(documents(spark, texts)), texts, 13
    )


def test_shuffles_edges_across_many_blocks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr("casework.llm.substrings.BLOCK_BYTES", 2_000)
    texts = assign_doc_ids(
        f"{random_text(seed, 40)} {random_text(100 + seed % 7, 10 + seed)}"
        for seed in range(60)
    )
    assert_matches_brute_force(
        remove_repeated_spans(make_dirty_documents(spark, texts)), texts, 13
    )


def test_spans_reference_source_and_removal_preserves_whitespace(spark):
    docs_df = documents(
        spark, {5: "x a b c d y a b c d", 9: " p\nq a  b\tc d r\n\ns", 7: "a b z"}
    )
    assert rows(find_repeated_spans(docs_df, k=3)) == [(9, 2, 6, 5, 1)]
    assert collect_by_id(remove_repeated_spans(docs_df, k=3), "text")[9] == (
        " p\nq r\n\ns",
    )

from collections import Counter
from operator import methodcaller

import pytest
from pyspark.sql import functions as F

from casework.llm.quality import evaluate_quality, compute_rule_statistics
from casework.llm.queries import read_table
from tests.llm.samples import (
    collect_by_id,
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
    words_of,
)
from tests.support import make_df

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABELS_SCHEMA = "doc_id long, quality int"


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_rule_statistics_match_reference_implementation(spark):
    long_text = random_text(1, 80_000, line_words=9)
    texts = [
        "a a a a a a",
        "a a a a a",
        "x\nx\n x\nx\r\n\n\nx",
        "<b>é€😀</b> #1 | 5% & $*",
    ]
    texts = with_edge_case_texts(assign_doc_ids([*texts, long_text * 2]))
    actual = collect_by_id(
        compute_rule_statistics(make_dirty_documents(spark, texts)), *BASE_STAT_COLUMNS
    )
    assert actual == {
        doc_id: compute_text_stats(text) for doc_id, text in texts.items()
    }
    assert [actual[doc_id][3:] for doc_id in range(3)] == [(0, 6), (0, 0), (2, 0)]


def test_drops_unlabelled_junk_and_keeps_prose(spark):
    # Junk documents are generated by deliberately corrupting prose.
    corruptions = (
        str.upper,
        *(methodcaller("replace", " ", separator) for separator in (" | ", "$$ ")),
    )
    clean_texts = assign_doc_ids(
        random_text(seed, 40 + seed, line_words=12) for seed in range(200)
    )
    junk_texts = assign_doc_ids(
        (corruptions[seed % 3](random_text(seed, 100)) for seed in range(30)), 1000
    )
    labels = [
        (doc_id, int(doc_id in clean_texts))
        for doc_id in clean_texts | junk_texts
        if doc_id % 2
    ]
    labels += [(1, 1), (3, None), (None, 0), (1001, 1), (5555, 0)]
    texts = with_edge_case_texts(clean_texts | junk_texts)
    result_df = evaluate_quality(
        make_dirty_documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert collect_by_id(result_df, "kept") == {
        doc_id: (doc_id in clean_texts,) for doc_id in texts
    }


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_falls_back_to_base_rules_when_a_label_class_is_missing(spark, labels):
    repeated_ngram = "a b c d e"
    texts = [random_text(1, 10), random_text(2, 50).upper(), random_text(3, 9)]
    texts += [
        f"{repeated_ngram} {random_text(4, size)} {repeated_ngram}" for size in (40, 39)
    ]
    result_df = evaluate_quality(
        documents(spark, assign_doc_ids(texts)), make_df(spark, LABELS_SCHEMA, labels)
    )
    expected_failed = [False, False, True, False, True]
    assert collect_by_id(result_df, "base_failed", "kept") == assign_doc_ids(
        (failed, not failed) for failed in expected_failed
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    evaluated = evaluate_quality(docs_df, labels_df.filter(~is_held_out)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    evaluated = evaluated.filter(~F.col("base_failed")).groupBy("quality")
    keep_rate_by_label = dict(evaluated.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rate_by_label[1] > 0.998
    assert keep_rate_by_label[0] < 0.03

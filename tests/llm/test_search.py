import random
import re
from collections import Counter
from math import floor, log

import pytest
from pyspark.sql import functions as F

from casework.llm.search import search
from tests.llm.samples import (
    documents,
    lower,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, rows, settings

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))


def brute_force_ranking(texts: dict, items: dict, top: int = 50) -> list[tuple]:
    term_freqs = {
        doc_id: terms for doc_id, text in texts.items() if (terms := count_terms(text))
    }
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    doc_lengths = {doc_id: counts.total() for doc_id, counts in term_freqs.items()}
    total_length = sum(doc_lengths.values())

    def score_term(term: str, doc_id: int) -> int:
        idf = floor(1000 * log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1)))
        tf = term_freqs[doc_id][term]
        length_norm = 50 + 50 * doc_lengths[doc_id] * len(term_freqs) // total_length
        return idf * (10**9 * tf // (1000 * tf + 20 * length_norm))

    ranking = []
    for item_id, text in sorted(items.items()):
        terms = count_terms(text)
        top_docs = sorted(
            (-sum(score_term(term, doc_id) for term in terms), doc_id)
            for doc_id in term_freqs
        )[:top]
        ranking += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_docs, 1)
            if score
        ]
    return ranking


def test_rankings_match_brute_force_with_dirty_rows_and_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("casework.llm.search._SCORES_PER_STEP", 100)
    rng = random.Random(0)
    fragments = ["ab", *"aAbÉé7😀\xa0  _.\n\x00\x7f"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts = with_edge_case_texts(
        assign_doc_ids([*texts, *[texts[0]] * 100, random_text(0, 200_000) + " ab"])
    )
    items = assign_doc_ids(
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(30)
    )
    items |= {
        50: None,
        51: "",
        52: "?!",
        53: "unheard",
        54: texts[0],
        55: random_text(1, 40),
    }
    items_df = make_df(
        spark, ITEMS_SCHEMA, [*items.items(), (54, items[54]), (55, ""), (None, "a b")]
    )
    items_df = items_df.withColumns(
        dict.fromkeys(["doc_id", "score", "rank"], F.lit("clash"))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = search(
            make_dirty_documents(spark, texts), items_df, top=7, block_bytes=500
        )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert rows(result_df) == brute_force_ranking(texts, items, top=7)


def test_matches_whole_terms_and_breaks_ties_by_lowest_doc_id(spark):
    texts = {
        9: "Cat, dog",
        4: "dog-CAT",
        1: "concatenate cats",
        2: "cat cat",
        3: "écat bobcat",
    }
    result_df = search(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, "cat CAT")])
    )
    assert rows(result_df, "rank", "doc_id", "score") == [
        (1, 2, 538 * 500_000),
        (2, 4, 538 * 333_333),
        (3, 9, 538 * 333_333),
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [({1: "a"}, []), ({1: "a"}, [(1, "...")]), ({1: "!"}, [(1, "a")])],
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(spark, texts, items):
    assert (
        search(documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items)).collect()
        == []
    )

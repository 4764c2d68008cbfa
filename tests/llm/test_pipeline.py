from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.samples import (
    collect_by_id,
    documents,
    replace_words,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.llm.test_packing import token_ids
from tests.support import make_df

FOOTER = "this footer stands at the bottom of a great many pages"
BENCHMARK_ITEM = random_text(900, 30)
QUESTION = random_text(901, 20)
ANSWER = random_text(902, 20)
MULTILINE_TEXT = random_text(206, 600, line_words=12)

CLEAN_TEXTS = assign_doc_ids(
    random_text(seed, 150, line_words=50) for seed in range(40)
)
JUNK_TEXTS = assign_doc_ids(
    (random_text(seed, 150).replace(" ", " | ") for seed in range(100, 110)), 100
)
PLANTED_TEXTS = {
    200: f"{random_text(200, 90)}\n{FOOTER}",
    201: f"{random_text(201, 90)}\n{FOOTER}",
    202: CLEAN_TEXTS[0],
    203: random_text(203, 200),
    204: replace_words(random_text(203, 200), 100),
    205: f"{random_text(205, 60)} {BENCHMARK_ITEM} {random_text(305, 60)}",
    # Line deduplication leaves only the three edited lines of the near-duplicate (207).
    206: MULTILINE_TEXT,
    207: replace_words(MULTILINE_TEXT, 50, 250, 450),
    # 209 and 210 contain the second benchmark item. After line deduplication, 209 retains
    # half of it and 210 none of it.
    208: f"{random_text(208, 130)}\n{QUESTION}",
    209: f"{random_text(209, 130)}\n{QUESTION}\n{ANSWER}",
    210: f"{random_text(210, 130)}\n{QUESTION}\n{ANSWER}",
    211: random_text(211, 200_000, line_words=50),
}
TRIMMED_TEXTS = {
    201: random_text(201, 90),
    209: f"{random_text(209, 130)}\n{ANSWER}",
    210: random_text(210, 130),
}
TRIMMED_TEXTS[207] = "\n".join(
    line for line in PLANTED_TEXTS[207].split("\n") if "edit" in line
)
TEXTS = with_edge_case_texts(CLEAN_TEXTS | JUNK_TEXTS | PLANTED_TEXTS)
EDGE_CASE_IDS = with_edge_case_texts({}).keys()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | JUNK_TEXTS
        if doc_id % 2
    ]
    benchmark_items = BENCHMARK_ITEM, f"{QUESTION} {ANSWER}"
    tables = {
        "documents": make_dirty_documents(spark, TEXTS).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def assert_packed(pieces_df: DataFrame, texts: dict) -> None:
    token_counts = Counter()
    for piece in pieces_df.collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(ids) for doc_id, ids in token_ids(texts).items()
    }


def test_pipeline_applies_all_stages(spark, corpus):
    retained_ids = [*CLEAN_TEXTS, 200, 201, 203, 206, 208, 210, 211]
    assert_packed(
        run(spark, corpus),
        {doc_id: (TEXTS | TRIMMED_TEXTS)[doc_id] for doc_id in retained_ids},
    )


@pytest.mark.parametrize(
    ("name", "dropped", "changed"),
    [
        ("quality_rules", JUNK_TEXTS.keys() | EDGE_CASE_IDS, {}),
        ("line_dedup", {202}, TRIMMED_TEXTS),
        ("near_dedup", {202, 204, 207, 2**62 + 4, 2**62 + 5}, {}),
        ("decontamination", {205, 209, 210}, {}),
    ],
)
def test_stage_handles_dirty_rows_and_preserves_schema(
    spark, corpus, name, dropped, changed
):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").select(
        F.lit(1).alias("a.b"), "*"
    )
    result_df = dict(STAGES)[name](spark, docs_df, corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_by_id(result_df, "text", "n_chars") == {
        doc_id: (text, None if text is None else len(text))
        for doc_id, text in (TEXTS | changed).items()
        if doc_id not in dropped
    }


def test_packing_handles_dirty_rows(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").select(
        F.lit(1).alias("a.b"), "*"
    )
    assert_packed(dict(STAGES)["packing"](spark, docs_df, corpus), TEXTS)


@pytest.mark.parametrize(
    ("name", "dropped"), [("near_dedup", 207), ("decontamination", 209)]
)
def test_original_text_is_used_only_for_documents_trimmed_from_it(
    spark, corpus, name, dropped
):
    unrelated_texts = {
        doc_id: random_text(1000 + doc_id, 20) for doc_id in (203, 204, 205)
    }
    texts = {206: MULTILINE_TEXT} | TRIMMED_TEXTS | unrelated_texts
    result_df = dict(STAGES)[name](spark, documents(spark, texts), corpus)
    assert collect_by_id(result_df, "text") == {
        doc_id: (texts[doc_id],) for doc_id in texts.keys() - {dropped}
    }


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert run(spark, empty_corpus).collect() == []

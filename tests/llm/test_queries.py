"""Test the corpus reports against brute-force references on sample tables, and on empty tables."""

import re
import subprocess
import sys
from hashlib import sha256
from html import unescape
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casework.llm import queries
from casework.llm.__main__ import main
from casework.llm.html_extraction import extract_main_text
from tests.llm.samples import collect_by_id, words_of
from tests.llm.test_language_model import UNIGRAM_COLUMNS, unigram_scores
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_near_dedup import brute_force_components
from tests.llm.test_packing import sequence_lengths, token_ids
from tests.llm.test_pii import BASELINE_RULES, find_baseline_spans
from tests.llm.test_quality import BASE_STAT_COLUMNS, compute_text_stats
from tests.llm.test_search import brute_force_ranking
from tests.llm.test_substrings import brute_force_kept_words
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup
from tests.llm.test_token_alignment import brute_force_alignment_stats
from tests.support import rows


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def hex_digest(data: bytes | str) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_benchmark_decontamination(spark, folder, texts):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(words_of(item)) for item in items]
    expected = {
        doc_id: any(item in " ".join(words_of(texts[doc_id])) for item in items)
        for doc_id in texts
    }
    assert any(expected.values())
    actual = collect_by_id(
        queries.benchmark_decontamination(spark, folder), "contaminated"
    )
    assert actual == {
        doc_id: (is_contaminated,) for doc_id, is_contaminated in expected.items()
    }


def test_quality_rules_via_cli(spark, folder, texts, store):
    main(["quality_rules", "--source", folder, "--output", store])
    actual = collect_by_id(spark.read.parquet(store), *BASE_STAT_COLUMNS)
    assert actual == {
        doc_id: compute_text_stats(text) for doc_id, text in texts.items()
    }


def test_substring_dedup(spark, folder, texts):
    assert collect_by_id(queries.substring_dedup(spark, folder), "kept_sha256") == {
        doc_id: (hex_digest(" ".join(kept_words)),)
        for doc_id, kept_words in brute_force_kept_words(texts, 13).items()
    }


def test_suffix_array_dedup(spark, folder, texts):
    result_df = queries.suffix_array_dedup(spark, folder)
    assert collect_by_id(
        result_df, "kept_sha256", "n_bytes", "n_removed", "n_spans"
    ) == {
        doc_id: (hex_digest(kept_bytes), *counts)
        for doc_id, (kept_bytes, *counts) in brute_force_suffix_dedup(
            texts, 200
        ).items()
    }


def test_line_dedup(spark, folder, texts):
    actual = collect_by_id(
        queries.line_dedup(spark, folder), "text", "n_removed", "n_runs"
    )
    assert actual == brute_force_line_dedup(texts, min_lines=3, long_line=40)


def test_minhash_dedup(spark, folder, texts):
    actual = collect_by_id(
        queries.minhash_dedup(spark, folder), "n_shingles", "component_id", "kept"
    )
    assert actual == brute_force_components(texts, 4)


def test_personal_data(spark, folder, texts):
    report_df = queries.personal_data(spark, folder)
    actual = collect_by_id(
        report_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, spans) in actual.items():
        baseline_spans = [
            ":".join(map(str, span)) for span in find_baseline_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in baseline_spans)
            for kind in BASELINE_RULES
        ]
        assert digest == hex_digest(",".join(baseline_spans))
        assert [
            span for span in spans.split(",") if span in baseline_spans
        ] == baseline_spans
        assert not spans or any(map(str.isdigit, texts[doc_id]))


def test_sequence_packing(spark, folder, texts):
    pieces = queries.sequence_packing(spark, folder).collect()
    tokens_by_doc = token_ids(texts)
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == crc32(np.array(piece_tokens, "<u4"))
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert 4080 <= lengths[1] and lengths[-1] <= 4096


def test_language_model_scores(spark, folder, texts):
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if crc32(str(doc_id).encode()) % 7 != 2
    }
    scores_df = queries.language_model_scores(spark, folder)
    assert collect_by_id(scores_df, *UNIGRAM_COLUMNS) == unigram_scores(
        train_texts, texts
    )
    assert collect_by_id(scores_df, "held_out") == {
        doc_id: (doc_id not in train_texts,) for doc_id in texts
    }


def test_html_extraction(spark, data_dir):
    def extract_article_text(html: str) -> str:
        inner_html = re.sub(
            "</?b>", "", html.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = (
        pq.read_table(data_dir / "sf0.1" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    result_df = queries.html_extraction(spark, str(data_dir / "sf0.1"))
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]), 0)
        for page in pages
    ]
    assert rows(result_df, "page_id", "url", "text", "n_marked_blocks") == expected

    # Without semantic tags or class hints, detecting repeated content extracts the same text.
    semantic_tags = "nav|article|footer"
    html = F.regexp_replace(
        "html", f'<(?:({semantic_tags})|div class="ad")>', "<div class=x$1x>"
    )
    html = F.regexp_replace(html, f"</(?:{semantic_tags})>", "</div>")
    plain_pages_df = queries.read_table(
        spark, str(data_dir / "sf0.1"), "pages"
    ).withColumn("html", html)
    result_df = extract_main_text(plain_pages_df, use_markup=False)
    assert rows(result_df, "page_id", "url", "text", "n_marked_blocks") == expected


def test_lexical_search(spark, folder, texts):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pydict()
    items = dict(zip(items["item_id"], items["text"], strict=True))
    assert rows(queries.lexical_search(spark, folder)) == brute_force_ranking(
        texts, items
    )


def test_tokenizer_alignment(spark, folder, texts):
    assert rows(
        queries.tokenizer_alignment(spark, folder)
    ) == brute_force_alignment_stats(texts)


def test_reports_run_when_workers_cannot_import_package(folder, tmp_path):
    repo_root = Path(queries.__file__).parents[2]
    script = f"import sys; sys.path.append({str(repo_root)!r}); import tests.llm.bare_workers as run"
    command = [sys.executable, "-c", f"{script}; run.main({folder!r})"]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=900)


@pytest.mark.parametrize("report", queries.REPORTS)
def test_empty_tables_produce_empty_reports(spark, empty_corpus, report):
    result_df = report(spark, empty_corpus)
    assert len(result_df.columns) > 3
    assert result_df.collect() == []

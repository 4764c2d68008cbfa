"""Corpus reports, each of which runs one operator with production settings on a folder of tables.

The folder contains ``documents.parquet``, plus ``labels``, ``benchmark`` or ``pages`` for reports
that need them. Reports return counts and digests instead of text so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.corpus import WHITESPACE, select_doc_ids, workspace
from casework.llm.decontamination import contamination_report
from casework.llm.html_extraction import extract_main_text
from casework.llm.language_model import train_and_score
from casework.llm.line_dedup import remove_repeated_lines
from casework.llm.near_dedup import find_near_duplicate_groups
from casework.llm.packing import pack_sequences
from casework.llm.pii import find_personal_data
from casework.llm.pii_labelers import BASE_KINDS, KINDS
from casework.llm.quality import evaluate_quality
from casework.llm.search import search
from casework.llm.substrings import remove_repeated_spans
from casework.llm.suffix_dedup import remove_repeated_bytes
from casework.llm.token_alignment import align_tokens, count_links, describe_alignments
from casework.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from casework.sources.scratch import materialize, create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return pack_sequences(docs, tokenizer_file, END_ID, length=4096, by_word=True)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document overlaps a ``benchmark`` item, and its closest match."""
    docs = read_table(spark, folder, "documents")
    return contamination_report(docs, read_table(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's rule statistics and whether it passes the quality filter."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, read_table(spark, folder, "labels")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document by deduplicating 13-grams against earlier documents.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    deduplicated = remove_repeated_spans(read_table(spark, folder, "documents"), k=13)
    normalized_text = F.trim(F.regexp_replace("text", f"{WHITESPACE}+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed per document as 200-byte duplicates, and a digest of the remainder."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, folder, "documents"), depth=200
    )
    kept_sha256 = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", kept_sha256)


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document segment's position in the training sequences and its token IDs' CRC-32."""
    segments = pack_for_training(read_table(spark, folder, "documents"), tokenizer_dir)
    ids_crc32 = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page is allowed by ``URL_RULES``, falling back to host reputation."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document as lists of ``kind:start:end``.

    The counts and ``base_sha256`` cover only strictly validated spans; ``spans`` lists all spans.
    """
    docs = read_table(spark, folder, "documents")
    span_entry = F.struct(
        F.array_position(F.lit(list(KINDS)), F.col("kind")),
        "start",
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def concat_sorted_labels(entries: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(entries)).label, ",")

    base_kind = F.when(F.col("base"), F.col("kind"))
    counts = {f"n_{kind}": F.count_if(base_kind == kind) for kind in BASE_KINDS}
    pii_by_doc = find_personal_data(docs).groupBy("doc_id")
    pii_by_doc = pii_by_doc.agg(
        *(count.alias(name) for name, count in counts.items()),
        concat_sorted_labels(F.when(F.col("base"), span_entry)).alias("base"),
        concat_sorted_labels(span_entry).alias("spans"),
    )
    report = (
        select_doc_ids(docs).join(pii_by_doc, "doc_id", "left").fillna(0).fillna("")
    )
    return report.select(
        "doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, at 0.8 similarity over four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, threshold=0.8)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on all but a ``held_out`` seventh."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model_dir = create_scratch_folder(spark)
    try:
        scores = train_and_score(docs, ~held_out, model_dir.path)
    finally:
        model_dir.remove()
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page in ``pages``, removing site boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 matching documents for each ``benchmark`` item."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search(docs, items, top=50, saturation_tenths=20, length_percent=50)


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how two tokenizers' tokens align in each document and how frequent the links are."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_files = (os.path.join(tokenizer_dir, name) for name in ALIGNED_TOKENIZERS)
    with workspace(spark) as scratch:
        docs = read_table(spark, folder, "documents")
        aligned = scratch.table(align_tokens(docs, *tokenizer_files, by_word=True))
        return materialize(describe_alignments(aligned, count_links(aligned)))


REPORTS = (
    benchmark_decontamination,
    quality_rules,
    substring_dedup,
    url_filter,
    personal_data,
    line_dedup,
    suffix_array_dedup,
    sequence_packing,
    minhash_dedup,
    language_model_scores,
    html_extraction,
    lexical_search,
    tokenizer_alignment,
)

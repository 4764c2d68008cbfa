"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the folder containing ``documents``,
``labels`` and ``benchmark``. Every stage but the last preserves all input columns and returns one
row per ``doc_id``. Rows with a null id are dropped, empty input produces empty output, and nulls in
other columns pass through; see ``casework.llm.corpus``.

Line deduplication can hide near-duplicates and break up benchmark quotes. The two stages that
follow it therefore check both the original text in ``documents`` and the current text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.corpus import exclude_doc_ids
from casework.llm.decontamination import find_contamination
from casework.llm.line_dedup import deduplicate_lines
from casework.llm.near_dedup import drop_near_duplicates
from casework.llm.quality import evaluate_quality
from casework.llm.queries import pack_for_training, read_table
from casework.llm.uncut import OriginalTextMatcher
from casework.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    quality_results = evaluate_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_doc_ids(docs, quality_results.filter(~F.col("kept")))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate lines, and drop documents that lose all their words.

    ``n_chars`` is recomputed. Text that was already null or empty is left unchanged.
    """
    return deduplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, by current or original text.

    Documents with no words are always kept.
    """
    originals = OriginalTextMatcher(docs, read_table(spark, sf_dir, "documents"))
    return drop_near_duplicates(
        docs, shingle_words=5, threshold=0.8, earlier=originals.texts
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item or still contain a line of such a quote.

    Documents whose quote was removed entirely are kept, as are documents with no words.
    """
    originals = OriginalTextMatcher(docs, read_table(spark, sf_dir, "documents"))
    benchmark = read_table(spark, sf_dir, "benchmark")
    residual_contamination = originals.partly_kept(
        find_contamination(originals.texts, benchmark)
    )
    return exclude_doc_ids(
        docs, find_contamination(docs, benchmark).union(residual_contamination)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack into sequence segments. Null or empty text is one EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), replacing=docs)
        # Packing materializes its own result, so it stays valid after the scratch space is cleared.
        return final_stage(spark, docs, sf_dir)

"""Input conventions and helpers shared by all corpus operators.

All operators handle edge cases the same way:

* Rows with a null ID are dropped because they cannot be identified in the output.
* Rows with the same ID are deduplicated, keeping the lexicographically greatest text. Ties go to
  the row whose other columns, serialized as JSON, sort last.
* Null text is treated as an empty string.
* Operators read only the columns they reference, so other columns may have any name.
* Empty input produces an empty result with the usual schema.

A *word* is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts are never truncated, so a task's memory usage is proportional to the
longest text it processes.
"""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.joins import join_aggregate
from casework.session import enable_skew_splitting, set_if_unset
from casework.sources.scratch import ScratchSpace, materialize

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

# Spark's default Arrow batch of 10,000 rows uses too much memory when every row is a document.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# A broadcast hash table with this many IDs takes under 100 MB.
_MAX_BROADCAST_IDS = 1_000_000

_WORKSPACE_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", by: str = "text"
) -> DataFrame:
    """Return the row with the greatest ``by`` value for each non-null ``key``.

    Ties go to the row with the greatest JSON serialization, regardless of input order. This eagerly
    runs a job on the key column alone. Other columns are shuffled only if duplicate keys exist.
    """
    enable_skew_splitting(df.sparkSession)
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys_df = df.groupBy(key).count().filter(F.col("count") > 1)
    if duplicate_keys_df.isEmpty():
        return df
    packed_df = df.select(key, by, F.struct("*").alias("row"))
    deduplicated = join_aggregate(
        packed_df, duplicate_keys_df, key, "left_semi"
    ).groupBy(key)
    tiebreaker = F.to_json(F.col("row").withField(by, F.lit("")))
    deduplicated = deduplicated.agg(
        F.max_by("row", F.struct(by, tiebreaker)).alias("row")
    )
    return (
        join_aggregate(packed_df, duplicate_keys_df, key, "left_anti")
        .drop(by)
        .union(deduplicated)
        .select("row.*")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python workers, unless already configured."""
    set_if_unset(spark, _BATCH_SETTINGS)


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` cast to long and a non-null ``text``."""
    limit_arrow_batch_size(docs_df.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs_df.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def select_doc_ids(docs_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``doc_id`` values."""
    return docs_df.select(F.col("doc_id").cast("long")).dropna().distinct()


def build_id_filter(df: DataFrame) -> DataFrame:
    """Materialize the distinct ``doc_id`` values for filtering documents with a join.

    The IDs are counted and broadcast if within the threshold. Otherwise the join shuffles the text.
    """
    ids_df = materialize(df.select("doc_id").distinct())
    return F.broadcast(ids_df) if ids_df.count() <= _MAX_BROADCAST_IDS else ids_df


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    filtered_df = deduplicate_by_key(docs_df).join(
        build_id_filter(excluded_df), "doc_id", "left_anti"
    )
    return filtered_df.select(*_quote_identifiers(docs_df.columns))


def _quote_identifiers(names: list[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space for an operator's tables, with shuffle file cleanup after each step."""
    temporary_conf_keys = [
        name for name in _WORKSPACE_SETTINGS if spark.conf.get(name, None) is None
    ]
    set_if_unset(spark, _WORKSPACE_SETTINGS)
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        for name in temporary_conf_keys:
            spark.conf.unset(name)


def digest(value: Column | str) -> Column:
    """Hash a string or binary value to a 16-byte SHA-256 prefix to use as a join or group key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def group_spans_by_document(spans_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each document's ``spans`` as a sorted array of (``start``, ``end``, *extra_cols*).

    A document has at most one span per position, so the array size is bounded by the text length.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", *extra_cols)))
    return spans_df.groupBy("doc_id").agg(sorted_spans.alias("spans"))

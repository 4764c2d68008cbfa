"""Look up the original texts of documents that have had lines removed.

Line deduplication removes exactly the lines that a near-duplicate shares with its source, and can
leave a partial quote behind. Downstream filters therefore need to check the original texts too.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.corpus import NON_WHITESPACE, build_id_filter, select_texts
from casework.sources.scratch import materialize


class OriginalTextMatcher:
    """Match ``docs`` to the ``originals`` they were derived from by removing lines.

    A document counts as trimmed if the original with the same id is longer and contains all of its
    non-blank lines. Documents that are unchanged, are blank, or have a missing or unrelated
    original do not count. The comparison shuffles only line hashes. See ``casework.llm.corpus``
    for how irregular rows are handled.

    ``texts`` holds the ``doc_id`` and original ``text`` of every trimmed document.
    """

    def __init__(self, docs: DataFrame, originals: DataFrame) -> None:
        originals = select_texts(originals)
        current_hashes, original_hashes = (
            texts.select(
                "doc_id", F.octet_length("text"), _hash_lines(F.split("text", "\n"))
            )
            for texts in (select_texts(docs), originals)
        )
        pairs = current_hashes.toDF("doc_id", "size", "kept").hint("shuffle_hash")
        pairs = pairs.join(
            original_hashes.toDF("doc_id", "full_size", "lines"), "doc_id"
        )
        is_subset = (F.size("kept") > 0) & (
            F.size(F.array_except("kept", "lines")) == 0
        )
        trimmed = pairs.filter((F.col("size") < F.col("full_size")) & is_subset)
        self._kept = materialize(trimmed.select("doc_id", "kept"))
        self.texts = originals.join(build_id_filter(self._kept), "doc_id", "left_semi")

    def partly_kept(self, spans: DataFrame) -> DataFrame:
        """Return the ``spans(doc_id, byte_start, byte_end)`` of ``texts`` that overlap a kept line.

        A single sweep processes each document's spans and remaining lines in offset order, so a
        text is read only once, even if it quotes every item of a benchmark.
        """
        lines = self._remaining_lines(build_id_filter(spans)).withColumnRenamed(
            "start", "at"
        )
        last_byte = (F.col("byte_end") - 1).alias("at")
        span_events = spans.select("doc_id", last_byte, F.struct("*").alias("span"))
        running_max_end = F.max("end").over(Window.partitionBy("doc_id").orderBy("at"))
        events = lines.unionByName(span_events, allowMissingColumns=True).withColumn(
            "reached", running_max_end
        )
        return events.filter(F.col("reached") > F.col("span.byte_start")).select(
            "span.*"
        )

    def _remaining_lines(self, doc_ids: DataFrame) -> DataFrame:
        """Return the original byte range ``[start, end)`` of each kept line in ``doc_ids``."""
        texts, kept_hashes = (
            df.join(doc_ids, "doc_id", "left_semi") for df in (self.texts, self._kept)
        )
        lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")))
        size = F.octet_length("col").alias("size")
        line_hash = F.xxhash64("col").alias("line")
        end = (
            F.sum(F.col("size") + 1).over(Window.partitionBy("doc_id").orderBy("pos"))
            - 1
        )
        lines = lines.select("doc_id", "pos", size, line_hash).withColumn("end", end)
        kept_hashes = kept_hashes.select(
            "doc_id", F.explode(F.array_distinct("kept")).alias("line")
        )
        # The line count grows with the corpus, so hint a sort-merge join to prevent a broadcast.
        remaining = lines.join(kept_hashes.hint("merge"), ["doc_id", "line"])
        return remaining.select(
            "doc_id", (F.col("end") - F.col("size")).alias("start"), "end"
        )


def _hash_lines(lines: Column) -> Column:
    """Return a 64-bit hash of each non-blank line."""
    non_blank = F.filter(lines, lambda line: line.rlike(NON_WHITESPACE))
    return F.transform(non_blank, lambda line: F.xxhash64(line))

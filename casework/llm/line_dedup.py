"""Line deduplication with a suffix array over line ids, using only DataFrame operations.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so it
terminates any suffix that reaches it. Adjacent suffix array entries with a common prefix of at
least ``n`` lines form an *interval*: all occurrences of one run of ``n`` lines. The first
occurrence in each interval is kept and the rest are removed. When entire runs of repeated lines
are identical, as in duplicate documents, only the first is added to the suffix array.

In a large corpus every short line appears in many documents, so frequency alone cannot identify
boilerplate. Content matters: braces, ``else:`` and ``Yes.`` never qualify. So does position: headers
and footers cluster at the start and end of documents, while common sentences appear anywhere.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.corpus import (
    NON_WHITESPACE,
    digest,
    deduplicate_by_key,
    group_spans_by_document,
    select_texts,
    workspace,
)
from casework.llm.suffix_array import (
    SUFFIX_ORDER_COLUMNS,
    sort_suffixes,
    split_duplicate_runs,
    with_lcp,
)
from casework.operators.joins import join_aggregate
from casework.operators.ordered import running_sum, with_sliced_window_measures
from casework.sources.scratch import ScratchSpace, materialize

# Match a newline followed by a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = rf"\n(?=[\x20\x09\x0B-\x0D]*+{NON_WHITESPACE})"

_TRIM_CHARS = " \t\x0b\x0c\r"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_WORD_WITH_LETTER_PATTERN = rf"\p{{L}}{NON_WHITESPACE}*"

# Source code heuristic: indentation, a brace, semicolon or equals sign, or a trailing colon.
_CODE_LINE_PATTERN = r"^[\x20\x09]|[{};=]|:\s*+$"


class _DedupConfig(NamedTuple):
    """Thresholds that define a repeat; see ``find_repeated_line_runs``."""

    min_lines: int = 3
    long_line: int = 40
    many_documents: int = 20
    min_words: int = 3
    edge_lines: int = 3


def remove_repeated_lines(docs: DataFrame, **rule: int) -> DataFrame:
    """Remove the lines found by ``find_repeated_line_runs``, along with their trailing blank lines.

    Returns one row per document with ``doc_id``, the remaining ``text``, and the number of lines
    (``n_removed``) and runs (``n_runs``) removed. Null texts and texts consisting entirely of
    repeats become empty strings. Other texts are unchanged if nothing is removed.
    """
    texts = select_texts(docs)
    return _remove_runs(texts, _find_runs(texts, _DedupConfig(**rule)))


def deduplicate_lines(docs: DataFrame, **rule: int) -> DataFrame:
    """Remove repeated lines as ``remove_repeated_lines`` does, preserving all input columns.

    Documents that lose all their letters and digits are dropped, and ``n_chars`` is updated if
    present. Documents with no lines removed are returned unchanged, even if their text is null.
    """
    original_row = F.struct("*").withField("text", F.lit("")).alias("others")
    unique_docs = deduplicate_by_key(docs).select("doc_id", "text", original_row)
    row = F.col("others").withField("text", F.col("text"))
    is_changed = F.col("n_removed") > 0
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("others.n_chars"))
        )
    # Use explode because a filter would be pushed down and evaluate the line removal twice.
    should_keep = ~is_changed | F.col("text").rlike(_LETTER_OR_DIGIT)
    retained_row = F.explode(F.when(should_keep, F.array(row)))
    cleaned = _remove_runs(unique_docs, find_repeated_line_runs(docs, **rule))
    return cleaned.select(retained_row.alias("row")).select("row.*")


def find_repeated_line_runs(docs: DataFrame, **rule: int) -> DataFrame:
    """Return the maximal runs of lines that repeat earlier ones: ``doc_id``, ``start``, ``end``.

    Only lines with a letter or digit count; other lines are included only inside a repeat. A
    repeat is

    * a run of ``min_lines`` (3) such lines, including any other lines between them;
    * a single such line of at least ``long_line`` (40) characters after trimming; or
    * a single phrase that occurs in at least ``many_documents`` (20) documents and is concentrated
      in their first and last ``edge_lines`` (3) lines: it appears in the body at most half as often
      as expected by chance. A phrase is a line that has at least ``min_words`` (3) words containing
      a letter and does not look like source code.

    An occurrence is a duplicate if the same repeat also starts in a document with a smaller
    ``doc_id`` or earlier in the same document, including overlapping occurrences.

    Lines are split on line feeds and compared verbatim. Blank lines are skipped, except that
    leading blank lines count as line 0. ``end`` is exclusive. Null and empty texts have no
    runs. See ``casework.llm.corpus`` for how irregular rows are handled.
    """
    return _find_runs(select_texts(docs), _DedupConfig(**rule))


def _split_lines() -> Column:
    return F.split("text", _LINE_BREAK_PATTERN)


def _remove_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove ``runs`` from the ``text`` column, and add ``n_removed`` and ``n_runs``."""
    # The runs grow with the corpus but compress so well that Spark would underestimate their size
    # and broadcast them. A shuffle hash join also avoids sorting the texts.
    with_spans = texts.join(
        group_spans_by_document(runs).hint("shuffle_hash"), "doc_id", "left"
    )
    removed_positions = F.flatten(
        F.transform("spans", lambda run: F.sequence(run["start"], run["end"] - 1))
    )

    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), removed_positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    # The one-element array binds the split text to a lambda variable, avoiding a re-split per line.
    cleaned_text = F.transform(F.array(_split_lines()), join_remaining_lines)[0]
    output_columns = {
        "text": F.when(F.isnotnull("spans"), cleaned_text).otherwise(F.col("text")),
        "n_removed": F.zeroifnull(F.array_size(removed_positions)).cast("long"),
        "n_runs": F.zeroifnull(F.array_size("spans")).cast("long"),
    }
    return with_spans.withColumns(output_columns).drop("spans")


def _find_runs(texts: DataFrame, rule: _DedupConfig) -> DataFrame:
    if rule.min_lines < 1:
        raise ValueError("a run has at least one line")
    with workspace(texts.sparkSession) as scratch:
        distinct_runs, duplicate_runs = split_duplicate_runs(
            _find_repeated_lines(texts, rule, scratch), scratch
        )
        still_repeated = distinct_runs.groupBy("symbol").count().filter("count > 1")
        suffixes = sort_suffixes(
            join_aggregate(distinct_runs, still_repeated, "symbol", "left_semi"),
            scratch,
        )
        spans = _find_later_occurrences(with_lcp(suffixes, scratch), scratch)
        spans = spans.union(_find_repeats_in_duplicate_runs(duplicate_runs))
        doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return materialize(
            spans.withColumn("opens", (F.col("start") > prev_max_end).cast("int"))
            .withColumn("run", F.zeroifnull(F.sum("opens").over(doc_window)))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("run")
        )


def _find_repeated_lines(
    texts: DataFrame, rule: _DedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return lines that occur more than once: ``doc_id``, ``position``, and their id as ``symbol``.

    ``alone`` flags lines that qualify as a repeat on their own. ``depth`` is the number of lines a
    run starting at this line needs to qualify, or null if no run can start here.
    """
    line = F.col("line")
    trimmed = F.btrim("line", F.lit(_TRIM_CHARS))
    has_alnum = line.rlike(_LETTER_OR_DIGIT)
    is_long = F.length(trimmed) >= rule.long_line
    has_min_words = (
        F.regexp_count(trimmed, F.lit(_WORD_WITH_LETTER_PATTERN)) >= rule.min_words
    )
    is_phrase = ~is_long & has_min_words & ~line.rlike(_CODE_LINE_PATTERN)
    # An inner explode would add a filter for empty arrays, which splits every text again.
    lines = scratch.table(
        texts.select("doc_id", _split_lines().alias("lines"))
        .withColumn("n_lines", F.size("lines"))
        .select("doc_id", "n_lines", F.posexplode_outer("lines"))
        .withColumn("line", F.substring_index("col", "\n", 1))
        .filter((F.col("pos") > 0) | line.rlike(NON_WHITESPACE))
        .select("doc_id", "n_lines", "pos", digest(line), has_alnum, is_long, is_phrase)
        .toDF("doc_id", "n_lines", "position", "line", "counts", "long", "phrase")
    )
    boilerplate = _find_boilerplate_lines(lines.filter("phrase"), rule)
    repeated = lines.groupBy("line").count().filter("count > 1")
    repeated = repeated.join(boilerplate, "line", "left").sortWithinPartitions("line")
    symbol = F.monotonically_increasing_id().alias("symbol")
    line_ids = scratch.table(
        repeated.select("line", symbol, F.isnotnull("documents").alias("common"))
    )
    is_standalone = (F.col("counts") & (F.col("long") | F.col("common"))).alias("alone")
    # The run may span a unique line, in which case no common prefix can reach that length.
    alnum_last_window = Window.partitionBy("doc_id").orderBy("counts", "position")
    run_length = (
        F.lead("position", rule.min_lines - 1).over(alnum_last_window)
        - F.col("position")
        + 1
    )
    depth = F.when(F.col("counts"), run_length).alias("depth")
    return lines.join(line_ids, "line").select(
        "doc_id", "position", is_standalone, depth, "symbol"
    )


def _find_boilerplate_lines(phrases: DataFrame, rule: _DedupConfig) -> DataFrame:
    """Return each ``line`` concentrated at the edges of many ``documents``, weighted equally."""

    def to_permille(numerator: Column, denominator: Column) -> Column:
        # Use integers so the sums do not depend on aggregation order.
        return F.floor(numerator / denominator * 1000)

    n_lines = F.col("n_lines")
    edge_lines = rule.edge_lines
    in_body = F.col("position").between(edge_lines, n_lines - edge_lines - 1)
    doc_rates = phrases.groupBy("line", "doc_id").agg(
        to_permille(F.count_if(in_body), F.count("*")).alias("inside"),
        F.max(
            to_permille(F.greatest(n_lines - 2 * edge_lines, F.lit(0)), n_lines)
        ).alias("by_chance"),
    )
    at_edges = (2 * F.sum("inside") <= F.sum("by_chance")).alias("at_edges")
    line_stats = doc_rates.groupBy("line").agg(
        F.count("*").alias("documents"), at_edges
    )
    is_frequent = F.col("documents") >= rule.many_documents
    return line_stats.filter(is_frequent & F.col("at_edges")).drop("at_edges")


def _find_repeats_in_duplicate_runs(duplicate_runs: DataFrame) -> DataFrame:
    """For each line of a duplicate run, return the longest repeat from there that fits the run."""
    start = F.col("position")
    length = F.when(start + F.col("depth") <= F.col("end"), F.col("depth")).when(
        F.col("alone"), 1
    )
    return duplicate_runs.select(
        "doc_id", start.alias("start"), (start + length).alias("end")
    ).dropna()


def _find_later_occurrences(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the repeated line range of every suffix but the first occurrence in each interval."""
    is_start = F.when(F.col("lcp") >= F.col("depth"), 0).otherwise(1).cast("long")
    numbered = with_sliced_window_measures(
        suffixes, "symbol", SUFFIX_ORDER_COLUMNS, interval=running_sum(is_start)
    )
    run_interval = F.struct("interval", F.col("depth").alias("lines"))
    # Suffixes whose first line is a standalone repeat also belong to interval 0, of depth one.
    line_interval = F.struct(
        F.lit(0).cast("long").alias("interval"), F.lit(1).alias("lines")
    )
    intervals = F.when(F.col("alone"), F.array(run_interval, line_interval)).otherwise(
        F.array(run_interval)
    )
    occurrences = scratch.table(numbered.select("symbol", "place", F.inline(intervals)))
    earliest = occurrences.groupBy("symbol", "interval").agg(
        F.min("place").alias("first")
    )
    duplicates = join_aggregate(occurrences, earliest, ["symbol", "interval"]).filter(
        F.col("place") > F.col("first")
    )
    start = F.col("place.position")
    return duplicates.select(
        "place.doc_id", start.alias("start"), (start + F.col("lines")).alias("end")
    )

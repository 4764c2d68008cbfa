"""Build a generalised suffix array and its LCP array using only DataFrame operations.

The input has one row per symbol: ``doc_id``, ``position`` and a long ``symbol``. A *run* is a
maximal sequence of consecutive positions in one document, and each suffix ends where its run ends.
Suffixes are ordered by ``SUFFIX_ORDER_COLUMNS``: first by their symbols, then by ``place``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casework.llm.corpus import digest
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate
from casework.operators.ordered import previous_row, with_sliced_window_measures
from casework.sources.scratch import ScratchSpace

SUFFIX_ORDER_COLUMNS = ("ranks", "place")


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("position")


def _run_group_key() -> Column:
    """Return a gaps-and-islands key, constant within a run and increasing across a document."""
    return F.col("position") - F.row_number().over(_document_window())


def split_duplicate_runs(
    symbols: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into first occurrences of each run and duplicates, which also get ``end``.

    Every suffix of a duplicate run equals a suffix of the first occurrence, so it need not be
    sorted. Each run is shuffled as a single row, whose size is bounded by the document length.
    """
    row = F.struct("position", *symbols.drop("position").columns)
    runs = symbols.withColumn("shift", _run_group_key()).groupBy("doc_id", "shift")
    runs = runs.agg(F.sort_array(F.collect_list(row)).alias("rows"))
    content_hash = digest(F.col("rows.symbol").cast("string")).alias("spelling")
    location = F.struct("doc_id", "shift").alias("place")
    runs = scratch.table(runs.select(content_hash, location, "rows"))

    first_occurrences = runs.groupBy("spelling").agg(F.min("place").alias("first"))
    is_duplicate = (F.col("place") > F.col("first")).alias("later")
    flagged = join_aggregate(runs, first_occurrences, "spelling").select(
        is_duplicate, "rows"
    )
    flagged = scratch.table(flagged, replacing=runs)
    end = (F.array_max("rows.position") + 1).alias("end")
    duplicates = (
        flagged.filter("later").select("rows", end).select(F.inline("rows"), "end")
    )
    return flagged.filter(~F.col("later")).select(F.inline("rows")), duplicates


def sort_suffixes(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Rank suffixes by prefix doubling.

    Adds each suffix's ``length``, its preceding symbol (``before``) and its sort keys.

    Entry ``k`` of ``ranks`` orders a suffix by its first ``2 ** k`` symbols, and the array ends
    with the first entry that covers the whole suffix. Ranks need not be dense, so each iteration
    numbers its sorted pairs without counting across partitions. A run is dropped from the loop once
    its suffixes are fully ranked, so a few long runs do not force the rest to be reprocessed.
    """
    symbols = symbols.withColumn("shift", _run_group_key())
    run_window = Window.partitionBy("doc_id", "shift")
    initial_columns = {
        "stretch": F.count("*").over(run_window),
        "length": F.max("position").over(run_window) - F.col("position") + 1,
        "before": F.lag("symbol").over(run_window.orderBy("position")),
        "ranks": F.array("symbol"),
    }
    active = scratch.table(symbols.withColumns(initial_columns).drop("shift"))
    max_run_length = active.agg(F.max("stretch")).first()[0] or 0

    intermediates = []
    completed = []
    prefix_length = 1
    while prefix_length < max_run_length:
        intermediates.append(active)
        completed.append(active.filter(F.col("stretch") <= prefix_length))
        rank_pair = F.concat(
            F.slice("ranks", -1, 1),
            F.lead("ranks", prefix_length).over(_document_window()),
        )
        paired = active.filter(F.col("stretch") > prefix_length)
        paired = paired.withColumn(
            "pair", F.when(F.col("length") > prefix_length, rank_pair)
        )
        pairs = paired.select("pair").dropna().distinct().orderBy("pair")
        ranked = scratch.table(
            pairs.withColumn("rank", F.monotonically_increasing_id())
        )
        ranks = F.array_compact(F.array_append("ranks", F.col("rank")))
        doubled = paired.join(ranked, "pair", "left").withColumn("ranks", ranks)
        active = scratch.table(doubled.drop("pair", "rank"), replacing=ranked)
        prefix_length *= 2
    suffixes = scratch.table(union_all([*completed, active]).drop("stretch"))
    scratch.release(*intermediates, active)
    return suffixes.withColumn("place", F.struct("doc_id", "position"))


def with_lcp(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``lcp``, the length of the longest common prefix with the previous suffix in sort order.

    ``neighbour`` is the ``place`` of that suffix, or null if there is no common prefix.

    If both suffixes are preceded by the same symbol, the LCP is reducible: it is one less than at
    the previous position. Only irreducible pairs are compared, and their LCPs sum to O(n log n)
    however repetitive the input is (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = previous_row("place", "ranks", "length", "before")
    suffixes = with_sliced_window_measures(
        suffixes, "symbol", SUFFIX_ORDER_COLUMNS, previous=previous
    )
    rank_matches = F.zip_with(
        "ranks", "previous.ranks", lambda left, right: left.eqNullSafe(right)
    )
    unequal_prefix_length = F.pow(2, F.array_position(rank_matches, False) - 1).cast(
        "int"
    )
    trivial_lcp = F.when(F.isnull("previous"), 0)
    trivial_lcp = trivial_lcp.when(
        F.col("ranks") == F.col("previous.ranks"), F.col("length")
    )
    is_reducible = F.coalesce(F.col("before") == F.col("previous.before"), F.lit(False))
    upper_bound = F.least(unequal_prefix_length, "length", "previous.length")
    lcp_columns = {
        "neighbour": F.col("previous.place"),
        "lcp": trivial_lcp,
        "limit": F.when(trivial_lcp.isNull() & ~is_reducible, upper_bound),
    }
    suffixes = scratch.table(
        suffixes.withColumns(lcp_columns).drop("previous", "before")
    )

    offsets = F.explode(F.sequence(F.lit(1), F.col("limit") - 1)).alias("offset")
    probes = suffixes.filter(F.col("limit") > 1).select("place", "neighbour", offsets)
    for side in ("place", "neighbour"):
        join_keys = {
            "doc_id": F.col(side).doc_id,
            "position": F.col(side).position + F.col("offset"),
        }
        symbols = suffixes.select(*join_keys, F.col("symbol").alias(f"at_{side}"))
        probes = (
            probes.withColumns(join_keys)
            .join(symbols, list(join_keys))
            .drop(*join_keys)
        )
    mismatches = (
        probes.filter(F.col("at_place") != F.col("at_neighbour"))
        .groupBy("place.doc_id", "place.position")
        .agg(F.min("offset").alias("mismatch"))
    )
    # The end position of the common prefix is non-decreasing within a document.
    end = F.max(F.col("position") + F.coalesce("lcp", "mismatch", "limit")).over(
        _document_window()
    )
    result = suffixes.join(mismatches, ["doc_id", "position"], "left")
    result = result.withColumn("lcp", end - F.col("position")).drop("mismatch", "limit")
    return scratch.table(result, replacing=suffixes)

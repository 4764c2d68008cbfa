"""Byte-level deduplication using a depth-limited radix sort of suffixes.

Two suffixes that share their first ``depth`` bytes start with a repeated window, and their order
beyond that is irrelevant. Suffixes are therefore sorted by most-significant-digit (MSD) passes
that stop at ``depth``, and a suffix is dropped as soon as its group is a singleton. The remaining
groups are exactly the repeated windows.

The leading digit is a window's *anchor* (its minimizer): the minimum hash over its substrings of a
fixed, shorter length. Equal windows have equal anchors, anchors are evenly distributed across the
cluster, and adjacent windows usually share an anchor. Suffixes can therefore be shuffled in
overlapping *segments*, costing a few bytes each instead of ``depth``. All subsequent digits are
the raw bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.corpus import digest, group_spans_by_document, select_texts, workspace
from casework.llm.kernels.arrays import (
    range_coverage_mask,
    sliding_uint64_view,
    run_bounds,
    run_start_mask,
    expand_ranges,
    merge_consecutive_positions,
    rolling_hash,
    rolling_min,
)
from casework.llm.kernels.texts import TextBuffer, iter_chunks, flatten_struct_lists
from casework.llm.shuffles import Batches, map_groups
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate
from casework.sources.scratch import ScratchSpace, materialize

_ANCHORED_RANGE_SCHEMA = (
    "doc_id long, start long, end long, anchor long, sightings long"
)
_SEGMENT_SCHEMA = "doc_id long, start long, anchor long, text binary"
_REPEATED_SEGMENT_SCHEMA = "segment binary, first long, count long"
_DEDUPLICATED_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
)

_WINDOWS_PER_CHUNK = 1 << 15
_MAX_SEGMENT_SUFFIXES = 256
_TASK_DIGIT_BYTES = 8
_SHUFFLE_DIGIT_BYTES = 64


def remove_repeated_bytes(
    docs: DataFrame, depth: int = 200, max_task_suffixes: int = 1_000_000
) -> DataFrame:
    """Remove every byte covered by a window of ``depth`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Returns one row per document: ``doc_id``, the ``kept``
    bytes (binary, since a removal can split a character), the original size ``n_bytes``,
    ``n_removed``, and ``n_spans``, the number of maximal removed runs. Nothing is removed from
    texts that are null, empty or shorter than ``depth``. See ``casework.llm.corpus`` for how
    irregular rows are handled.

    An anchor's suffixes are sorted in a single task if there are at most ``max_task_suffixes``,
    and by a distributed sort otherwise. Both paths give the same result.
    """
    if depth < 1:
        raise ValueError("depth must be positive")
    texts = select_texts(docs)
    spans = group_spans_by_document(
        _find_repeated_ranges(texts, depth, max_task_suffixes)
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, _DEDUPLICATED_SCHEMA
    )


def _find_repeated_ranges(
    texts: DataFrame, depth: int, max_task_suffixes: int
) -> DataFrame:
    """Return overlapping byte ranges covering repeated windows: ``doc_id``, ``start``, ``end``."""
    with workspace(texts.sparkSession) as scratch:
        # The first pass shuffles only offsets. Most suffixes have a unique anchor and drop out.
        anchored = scratch.table(
            texts.mapInArrow(
                partial(_compute_anchor_ranges, depth), _ANCHORED_RANGE_SCHEMA
            )
        )
        repeated_anchors = (
            anchored.groupBy("anchor")
            .agg(F.sum("sightings").alias("n"))
            .filter("n > 1")
        )
        ranges = group_spans_by_document(
            join_aggregate(anchored, repeated_anchors, "anchor", "left_semi"), "anchor"
        )
        marked = texts.join(scratch.table(ranges, replacing=anchored), "doc_id")
        occurrences = marked.mapInArrow(
            partial(_extract_segments, depth), _SEGMENT_SCHEMA
        )
        occurrences = scratch.table(occurrences.withColumn("segment", digest("text")))

        # Deduplicate segments so each is sorted once. This also avoids skew from exact copies.
        segments = scratch.table(
            occurrences.groupBy("anchor", "text")
            .agg(F.count("*").alias("copies"))
            .withColumns(
                {"segment": digest("text"), "count": F.length("text") - depth + 1}
            )
        )
        anchor_sizes = segments.groupBy("anchor").agg(F.sum("count").alias("n"))
        skewed_anchors = scratch.table(
            anchor_sizes.filter(F.col("n") > max_task_suffixes)
        )
        matches = [
            segments.filter("copies > 1").select(
                "segment", F.lit(0).alias("first"), "count"
            )
        ]
        if not skewed_anchors.isEmpty():
            skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi")
            matches.append(_radix_sort_distributed(skewed_segments, depth, scratch))
            segments = segments.join(skewed_anchors, "anchor", "left_anti")
        matches.append(
            map_groups(
                segments,
                "anchor",
                partial(_radix_sort_local, depth),
                _REPEATED_SEGMENT_SCHEMA,
            )
        )

        start = F.col("start") + F.col("first")
        repeated = scratch.table(union_all(matches))
        return materialize(
            occurrences.join(repeated, "segment").select(
                "doc_id",
                start.alias("start"),
                (start + F.col("count") + depth - 1).alias("end"),
            )
        )


def _compute_anchor_ranges(depth: int, batches: Batches) -> Batches:
    """Yield ranges of suffixes that share an ``anchor``.

    ``sightings`` is the number of substring occurrences that supplied the anchor in each range.
    """
    for chunk in iter_chunks(batches):
        texts = TextBuffer(chunk["text"])
        starts, anchors = np.concatenate(
            list(_iter_anchor_changes(texts, depth)), axis=1
        )
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        limits = texts.bounds[rows + 1] - depth
        ends = np.minimum(np.r_[starts, len(texts.data)][1:], limits)
        starts, ends, anchors, rows = np.stack([starts, ends, anchors, rows])[
            :, starts < limits
        ]
        bounds = run_bounds(rows, anchors)
        first_indices = bounds[:-1]
        last_indices = bounds[1:] - 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows[first_indices]),
                "start": starts[first_indices] - texts.bounds[rows[first_indices]],
                "end": ends[last_indices] - texts.bounds[rows[first_indices]],
                "anchor": anchors[first_indices],
                "sightings": np.diff(bounds),
            }
        )


def _iter_anchor_changes(
    texts: TextBuffer, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets at which the anchor substring changes, and the new anchors.

    The anchor comes from the leftmost substring with the minimum hash, so it changes when that
    hash changes or when the substring slides out of the window. Long texts are hashed in chunks.
    """
    ngram_size = max(depth // 3, 1)
    for chunk_start in range(0, len(texts.data), _WINDOWS_PER_CHUNK):
        overlap_start = max(chunk_start - 1, 0)
        hashes = rolling_hash(
            texts.data[overlap_start : chunk_start + _WINDOWS_PER_CHUNK + depth - 1],
            ngram_size,
        )
        anchors = rolling_min(hashes, depth - ngram_size + 1)
        changed = run_start_mask(anchors)
        changed[1:] |= hashes[: len(anchors)][:-1] == anchors[1:]
        text_starts = texts.bounds - overlap_start
        changed[text_starts[(text_starts >= 0) & (text_starts < len(changed))]] = True
        changed[: chunk_start - overlap_start] = False
        yield overlap_start + np.flatnonzero(changed), anchors[changed].view(np.int64)


def _extract_segments(depth: int, marked: Batches) -> Batches:
    """Yield the bytes needed to sort each span's suffixes, in segments of bounded length."""
    for chunk in iter_chunks(marked):
        rows, starts, ends, anchors = flatten_struct_lists(chunk["spans"])
        segment_counts = -((starts - ends) // _MAX_SEGMENT_SUFFIXES)
        rows, starts, ends, anchors = np.repeat(
            [rows, starts, ends, anchors], segment_counts, axis=1
        )
        starts = starts + expand_ranges(0, segment_counts) * _MAX_SEGMENT_SUFFIXES
        ends = np.minimum(starts + _MAX_SEGMENT_SUFFIXES, ends) + depth - 1
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        ranges = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts,
                "anchor": anchors,
                "text": pa.array(
                    [texts[row][start:end] for row, start, end in ranges], "binary"
                ),
            }
        )


def _radix_sort_local(depth: int, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Radix-sort complete anchor groups in memory and return the runs of repeated windows."""
    texts = TextBuffer(segments["text"])
    counts = segments["count"].to_numpy()
    digits = sliding_uint64_view(np.pad(texts.data, (0, _TASK_DIGIT_BYTES)), ">u8")
    suffixes = expand_ranges(texts.bounds[:-1], counts)
    is_group_start = run_start_mask(np.repeat(segments["anchor"].to_numpy(), counts))
    for offset in range(0, depth, _TASK_DIGIT_BYTES):
        digit = digits[suffixes + offset] >> 8 * max(
            offset + _TASK_DIGIT_BYTES - depth, 0
        )
        splits = run_start_mask(digit) & ~is_group_start
        if splits.any():
            # Only groups in which this digit varies need sorting.
            group_ids = np.cumsum(is_group_start)
            to_sort = np.flatnonzero(
                np.isin(group_ids, group_ids[splits], kind="table")
            )
            order = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
            is_group_start |= run_start_mask(digit)
        is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_repeated]
        is_group_start = is_group_start[is_repeated]
    suffixes.sort()
    rows, starts, ends = merge_consecutive_positions(
        np.searchsorted(texts.bounds, suffixes, "right") - 1, suffixes
    )
    start_offsets = starts - texts.bounds[rows]
    return pa.record_batch(
        {
            "segment": segments["segment"].take(rows),
            "first": start_offsets,
            "count": ends - starts,
        }
    )


def _radix_sort_distributed(
    segments: DataFrame, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Like ``_radix_sort_local`` for groups of any size: each pass is an aggregation and a join."""
    suffixes = segments.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    suffixes = suffixes.select(
        "segment",
        "first",
        F.unhex(F.lpad(F.hex("anchor"), 16, "0")).alias("group"),
        F.substring("text", F.col("first") + 1, depth).alias("rest"),
    )
    next_digit = {
        "group": digest(
            F.concat("group", F.substring("rest", 1, _SHUFFLE_DIGIT_BYTES))
        ),
        "rest": F.substring("rest", _SHUFFLE_DIGIT_BYTES + 1, depth),
    }
    for _ in range(0, depth, _SHUFFLE_DIGIT_BYTES):
        refined = suffixes.withColumns(next_digit)
        repeated_groups = refined.groupBy("group").count().filter("count > 1")
        suffixes = scratch.table(
            join_aggregate(refined, repeated_groups, "group", "left_semi"),
            replacing=suffixes,
        )
    return suffixes.select("segment", "first", F.lit(1).alias("count"))


def _remove_spans(marked: Batches) -> Batches:
    for chunk in iter_chunks(marked):
        texts = TextBuffer(chunk["text"])
        rows, starts, ends = flatten_struct_lists(chunk["spans"])
        removed = range_coverage_mask(
            starts + texts.bounds[rows], ends + texts.bounds[rows], len(texts.data)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "kept": texts.without(removed),
                "n_bytes": texts.lengths,
                "n_removed": texts.count(removed),
                "n_spans": texts.count(removed & run_start_mask(removed)),
            }
        )

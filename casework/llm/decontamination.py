"""Benchmark decontamination: find documents that contain an evaluation item.

1. Compute SimHash fingerprints over weighted shingles for each item, and for each document window
   whose size matches some item. Shingles absent from the benchmark have zero weight, so most corpus
   windows have too little weight to need a fingerprint.
2. Join on Hamming blocks to find every (window, item) pair within a radius. This join is the only
   link between the two: the corpus scan has the shingle weights, but not the items they came from.
3. Verify each candidate by comparing the passage around the window with the item exactly.

A prompt shared by many items is therefore looked up once, has a low weight in their fingerprints,
and does not produce candidates on its own.

Words are normalized by lowercasing A-Z and treating ASCII punctuation as whitespace.
"""

import string
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.corpus import select_doc_ids, select_texts, exclude_doc_ids, workspace
from casework.llm.hamming import within_radius
from casework.llm.kernels.arrays import (
    run_bounds,
    run_start_mask,
    expand_ranges,
    rolling_hash,
)
from casework.llm.kernels.simhash import (
    FingerprintedWindows,
    WindowFingerprinter,
    compute_fingerprints,
)
from casework.llm.kernels.texts import (
    TextBuffer,
    WordIndex,
    binary_column,
    iter_chunks,
    flatten_struct_lists,
)
from casework.llm.shuffles import BLOCK_BYTES, Batches
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate
from casework.sources.scratch import ScratchSpace, materialize

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

_PASSAGE_SCHEMA = (
    "doc_id long, offset long, size int, text binary, fingerprints array<long>"
)
_MATCH_SCHEMA = (
    "doc_id long, content long, byte_start long, byte_end long, similarity double"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 11,
    fingerprints: int = 6,
    block_words: int = 5_000_000,
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark(item_id, text)``.

    The output has ``doc_id``, ``item_id``, the ``similarity`` of the best window (the earliest on
    ties), and the ``byte_start`` and ``byte_end`` of the item's words in that window. Similarity is
    the fraction of the item's shingle weight found in a window of the item's length, and must be at
    least ``threshold``. Shingles that occur in more items have lower weights, so a shared prompt
    alone does not count as contamination. An item shorter than a shingle must match in full.

    A window is verified if any of its 64-bit ``fingerprints`` is within Hamming distance ``radius``
    of the item's. This always holds for exact matches and, with the defaults, for over 99% of the
    matches that barely reach the threshold.

    Items without words never match, nor do null or empty documents. Items with duplicate or null
    IDs are all searched and reported under that ID or null. See ``casework.llm.corpus`` for
    document edge cases.

    The documents are scanned once, and only passages that resemble the benchmark are shuffled. The
    broadcast weights take 20 bytes per word, so a benchmark with more than ``block_words`` words is
    searched in blocks of that size, with one scan per block.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    with workspace(spark) as scratch:
        item_shingles = scratch.table(_build_item_shingles(benchmark, shingle_words))
        items = scratch.table(_build_item_fingerprints(item_shingles, fingerprints))
        num_blocks = ceil((items.agg(F.sum("size")).first()[0] or 1) / block_words)
        candidates = []
        for block in range(num_blocks):
            block_items = items.filter(F.pmod("content", F.lit(num_blocks)) == block)
            weights = spark.sparkContext.broadcast(
                _compute_shingle_weights(block_items)
            )
            scan = partial(
                _fingerprint_passages, weights, shingle_words, threshold, fingerprints
            )
            passages = scratch.table(texts.mapInArrow(scan, _PASSAGE_SCHEMA))
            weights.destroy()
            candidates.append(
                _candidates(passages, block_items, radius, fingerprints, scratch)
            )

        matches = union_all(candidates).mapInArrow(
            partial(_verify_candidates, shingle_words), _MATCH_SCHEMA
        )
        matches = matches.filter(F.col("similarity") >= threshold)
        window = F.struct("byte_start", "byte_end", "similarity")
        best_window = F.min_by(
            window, F.struct(-F.col("similarity"), "byte_start", "byte_end")
        )
        item_matches = matches.join(
            item_shingles.select("content", "item_id"), "content"
        )
        item_matches = item_matches.groupBy("doc_id", "item_id").agg(
            best_window.alias("best")
        )
        return materialize(item_matches.select("doc_id", "item_id", "best.*"))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count ``n_items`` and best match.

    ``best_item`` and ``similarity`` are null for clean documents. ``options`` are passed to
    ``find_contamination``.
    """
    doc_matches = find_contamination(docs, benchmark, **options).groupBy("doc_id")
    doc_matches = doc_matches.agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
            "best_item"
        ),
        F.max("similarity").alias("similarity"),
    )
    report = (
        select_doc_ids(docs).join(doc_matches, "doc_id", "left").fillna({"n_items": 0})
    )
    return report.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), *doc_matches.columns[1:]
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_doc_ids(docs, find_contamination(docs, benchmark, **options))


def _build_item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``item_id`` with its word count ``size``, ``shingles`` and ``content`` hash."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), text).mapInArrow(
        partial(_shingle_items, shingle_words),
        "item_id long, size int, shingles array<long>",
    )
    return (
        items.filter("size > 0")
        .withColumn("content", F.xxhash64("shingles"))
        .distinct()
    )


def _build_item_fingerprints(item_shingles: DataFrame, fingerprints: int) -> DataFrame:
    """Return the ``size``, sorted ``weighted`` shingles and ``fingerprints`` per ``content``."""
    shingles = item_shingles.drop("item_id").distinct()
    shingles = shingles.select(
        "content", "size", F.explode("shingles").alias("shingle")
    )
    weight = 1 / F.log2(1 + F.count_distinct("content"))
    weights = shingles.groupBy("shingle").agg(weight.alias("weight"))
    weighted_shingles = F.sort_array(
        F.collect_list(F.struct("shingle", "weight"))
    ).alias("weighted")
    items = (
        join_aggregate(shingles, weights, "shingle")
        .groupBy("content", "size")
        .agg(weighted_shingles)
    )
    schema_df = items.withColumn("fingerprints", F.lit(None).cast("array<long>"))
    return items.mapInArrow(partial(_fingerprint_items, fingerprints), schema_df.schema)


def _compute_shingle_weights(items: DataFrame) -> pa.Table:
    """Build the ``WindowFingerprinter`` lookup table, which has at most one row per item word."""
    total_weight = F.aggregate(
        "weighted.weight", F.lit(0.0), lambda acc, weight: acc + weight
    )
    shingles = items.withColumn("total", total_weight).select(
        "size", "total", F.inline("weighted")
    )
    weights = shingles.groupBy("shingle", "size").agg(
        F.max("weight").cast("float").alias("weight"),
        F.max(F.col("weight") / F.col("total")).cast("float").alias("share"),
    )
    return weights.toArrow().sort_by([("shingle", "ascending"), ("size", "ascending")])


def _candidates(
    passages: DataFrame,
    items: DataFrame,
    radius: int,
    fingerprints: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return distinct (passage, item) pairs where a window is within ``radius`` of the item."""

    def explode_fingerprints(df: DataFrame, *key_cols: str) -> DataFrame:
        exploded = df.select(
            *key_cols, "size", F.posexplode("fingerprints").alias("at", "fingerprint")
        )
        return exploded.withColumn("seed", F.col("at") % fingerprints).drop("at")

    probe_df = explode_fingerprints(passages)
    build_df = explode_fingerprints(items, "content")
    neighbors = scratch.table(
        within_radius(probe_df, build_df, radius, on=["size", "seed"])
    )
    pairs = explode_fingerprints(passages, "doc_id", "offset").join(
        neighbors, probe_df.columns
    )
    pairs = pairs.select("doc_id", "offset", "size", "content").distinct()
    candidate_passages = passages.drop("fingerprints").join(
        pairs, ["doc_id", "offset", "size"]
    )
    return candidate_passages.join(items.select("content", "weighted"), "content")


def _shingle_items(shingle_words: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words = WordIndex(TextBuffer(chunk["text"], _NORMALIZATION_TABLE))
        item_hashes = np.split(words.hashes(), words.bounds[1:-1])
        shingles = [
            rolling_hash(hashes, min(len(hashes) or 1, shingle_words))
            for hashes in item_hashes
        ]
        shingle_lists = pa.array(
            [hashes.view(np.int64) for hashes in shingles], pa.list_(pa.int64())
        )
        columns = [chunk["item_id"], words.counts.astype(np.int32), shingle_lists]
        yield pa.record_batch(columns, names=["item_id", "size", "shingles"])


def _fingerprint_items(fingerprints: int, batches: Batches) -> Batches:
    for batch in batches:
        rows, shingles, weights = flatten_struct_lists(batch["weighted"])
        bounds = run_bounds(rows)
        simhashes = compute_fingerprints(
            shingles, weights, bounds[:-1], bounds[1:], fingerprints
        )
        yield batch.append_column(
            "fingerprints", pa.array(list(simhashes), pa.list_(pa.int64()))
        )


def _fingerprint_passages(
    weights: Broadcast,
    shingle_words: int,
    threshold: float,
    fingerprints: int,
    batches: Batches,
) -> Batches:
    fingerprinter = WindowFingerprinter(weights.value, threshold, fingerprints)
    widths = fingerprinter.widths(shingle_words)
    for chunk in iter_chunks(batches, BLOCK_BYTES // 4):
        words = WordIndex(TextBuffer(chunk["text"], _NORMALIZATION_TABLE))
        hashes = words.hashes()
        for width in widths:
            shingles = rolling_hash(hashes, width).view(np.int64)
            window_groups = fingerprinter.windows(shingles, width, words.bounds)
            if passages := [
                _build_passage_batch(chunk, words, width, windows)
                for windows in window_groups
            ]:
                yield pa.concat_batches(passages)


def _build_passage_batch(
    chunk: pa.RecordBatch, words: WordIndex, width: int, windows: FingerprintedWindows
) -> pa.RecordBatch:
    """Merge overlapping windows into passages, one per item-length range of start positions."""
    rows = words.bounds.searchsorted(windows.firsts, "right") - 1
    bounds = run_bounds(rows, (windows.firsts - words.bounds[rows]) // windows.size)
    rows = rows[bounds[:-1]]
    starts = words.starts[windows.firsts[bounds[:-1]]]
    lengths = words.ends[windows.lasts[bounds[1:] - 1] + width - 1] - starts
    simhashes = windows.fingerprints
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "offset": starts - words.texts.bounds[rows],
            "size": np.full(len(rows), windows.size, np.int32),
            "text": binary_column(
                words.texts.data[expand_ranges(starts, lengths)], lengths
            ),
            "fingerprints": pa.ListArray.from_arrays(
                bounds * simhashes.shape[1], simhashes.ravel()
            ),
        }
    )


def _verify_candidates(shingle_words: int, candidates: Batches) -> Batches:
    for chunk in iter_chunks(candidates):
        words = WordIndex(TextBuffer(chunk["text"]))
        rows, shingles, weights = flatten_struct_lists(chunk["weighted"])
        distinct = run_start_mask(rows, shingles)
        item_bounds, shingles, weights = (
            run_bounds(rows[distinct]),
            shingles[distinct],
            weights[distinct],
        )
        sizes, hashes = chunk["size"].to_numpy(), words.hashes()
        widths = np.minimum(sizes, shingle_words)
        shingles_by_width = {
            width: rolling_hash(hashes, width).view(np.int64)
            for width in set(widths.tolist())
        }
        best_windows = [
            _find_best_window(
                shingles_by_width[width][begin : end - width + 1], size - width, *item
            )
            for (begin, end), size, width, *item in zip(
                pairwise(words.bounds.tolist()),
                sizes.tolist(),
                widths.tolist(),
                np.split(shingles, item_bounds[1:-1]),
                np.split(weights, item_bounds[1:-1]),
                strict=True,
            )
        ]
        similarities, first_matches, last_matches = map(
            np.array, zip(*best_windows, strict=True)
        )
        byte_shifts = chunk["offset"].to_numpy() - words.texts.bounds[:-1]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "content": chunk["content"],
                "byte_start": words.starts[words.bounds[:-1] + first_matches]
                + byte_shifts,
                "byte_end": words.ends[words.bounds[:-1] + last_matches + widths - 1]
                + byte_shifts,
                "similarity": similarities,
            }
        )


def _find_best_window(
    passage: np.ndarray, max_offset: int, shingles: np.ndarray, weights: np.ndarray
) -> tuple[float, int, int]:
    """Return the best window's similarity and the positions of its first and last matches.

    A window spans ``max_offset + 1`` shingles. The item is given as its sorted, distinct
    ``shingles`` and their ``weights``.
    """
    shingle_idx = shingles.searchsorted(passage, "right") - 1
    positions = np.flatnonzero(shingles[shingle_idx] == passage)
    if not len(positions):
        return 0.0, 0, 0
    # Count an occurrence only in windows that contain it and start after the previous occurrence.
    sorted_positions = positions[np.argsort(shingle_idx[positions], kind="stable")]
    prev_positions = np.where(
        run_start_mask(shingle_idx[sorted_positions]), -1, np.roll(sorted_positions, 1)
    )
    normalized_weights = weights[shingle_idx[sorted_positions]] / weights.sum()
    deltas = np.bincount(
        np.maximum(prev_positions + 1, sorted_positions - max_offset),
        normalized_weights,
        len(passage) + 1,
    )
    deltas -= np.bincount(sorted_positions + 1, normalized_weights, len(passage) + 1)
    similarities = np.cumsum(deltas).round(9)
    start = similarities.argmax()
    window_positions = positions[
        (positions >= start) & (positions <= start + max_offset)
    ]
    return (
        float(similarities[start]),
        int(window_positions[0]),
        int(window_positions[-1]),
    )

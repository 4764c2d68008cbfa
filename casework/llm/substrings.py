"""Substring deduplication using a compacted De Bruijn graph of a corpus's repeated word sequences.

Each ``k``-word window is an *edge* from the *node* of its first ``k - 1`` words to the node of its
last ``k - 1`` words. A document traverses this graph, and only its *walks* over repeated edges are
relevant here. A node is a *junction* if walks enter or leave it by different edges, or if a walk
starts or ends there. Junctions are connected by non-branching *paths*: a walk that includes one
edge of a path includes them all. A path can therefore represent all of its edges, so a long
duplicate is compared once instead of once per word.

Edges and nodes are 64-bit hashes, and a collision can only add a walk or a junction. Before any
text is removed, each path is read back from its offsets and verified to equal its source.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.corpus import digest, group_spans_by_document, select_texts, workspace
from casework.llm.kernels.arrays import (
    range_coverage_mask,
    mix64,
    find_duplicates,
    merge_consecutive_positions,
    segment_sums,
    rolling_hash,
)
from casework.llm.kernels.texts import (
    TextBuffer,
    WordIndex,
    iter_chunks,
    flatten_struct_lists,
)
from casework.llm.shuffles import (
    BLOCK_BYTES,
    Batches,
    bundle_schema,
    bundle_records,
    unbundle_records,
)
from casework.operators.joins import join_aggregate
from casework.sources.scratch import ScratchSpace, materialize

_EDGE_SCHEMA = bundle_schema("edge", "doc_id", "position", "repeated")
_POSITION_SCHEMA = bundle_schema("doc_id", "position")

_SPAN_COLUMNS = ("doc_id", "start", "end", "source_id", "source_start")
_SPAN_TEXT_SCHEMA = "doc_id long, start long, end long, text string"
_NODE_VISIT_SCHEMA = "doc_id long, start long, position long, node long, turn long"

# Sentinel ``turn`` value for the first and last node of a walk.
_TERMINAL_EDGE = 0


def remove_repeated_spans(docs: DataFrame, k: int = 13) -> DataFrame:
    """Remove the words covered by ``find_repeated_spans``, along with their trailing whitespace.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words`` (before
    removal) and ``n_removed``. A null or empty text is returned as empty, with both counts 0.
    """
    texts = select_texts(docs)
    texts_with_spans = texts.join(
        group_spans_by_document(_find_repeated_spans(texts, k)), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans, "doc_id long, text string, n_words long, n_removed long"
    )


def find_repeated_spans(docs: DataFrame, k: int = 13) -> DataFrame:
    """Find spans covering exactly the ``k``-word windows that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``start`` and ``end`` (word offsets, end exclusive), and the first
    occurrence of the same words as ``source_id`` and ``source_start``. Adjacent spans overlap.
    Words are compared without normalization, and repeats within a single document are ignored.
    Among identical texts, the one with the smallest ID is left intact. Texts shorter than ``k``
    words have no spans. See ``casework.llm.corpus`` for how invalid rows are handled.
    """
    return _find_repeated_spans(select_texts(docs), k)


def _find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    if k < 2:
        raise ValueError("an edge needs at least two words")
    is_duplicate = F.col("source_id") < F.col("doc_id")
    with workspace(texts.sparkSession) as scratch:
        ranges = scratch.table(_find_walk_ranges(texts, k))
        walk_texts = texts.join(group_spans_by_document(ranges), "doc_id").mapInArrow(
            _extract_walk_texts, _SPAN_TEXT_SCHEMA
        )
        walks = scratch.table(walk_texts.withColumn("words", digest("text")))
        # A walk that appears in full in an earlier document adds nothing to the graph. Dropping it
        # keeps duplicate documents and boilerplate out of the stages that emit one row per node.
        walks_with_sources = scratch.table(_with_sources(walks.drop("text")))
        original_walks = walks.join(
            walks_with_sources.filter(~is_duplicate), ["doc_id", "start"], "left_semi"
        )
        paths = _with_sources(
            _compact_walks(scratch.table(original_walks.drop("words")), k, scratch)
        )
        return materialize(
            walks_with_sources.unionByName(paths)
            .filter(is_duplicate)
            .select(*_SPAN_COLUMNS)
        )


def _find_walk_ranges(texts: DataFrame, k: int) -> DataFrame:
    """Find the maximal word ranges whose edges all repeat, as ``doc_id``, ``start`` and ``end``."""
    # Size each bucket to hold about one text block's worth of edges, regardless of corpus size.
    n_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BLOCK_BYTES + 1

    def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * n_buckets >> 32

    def emit_edges(batches: Batches) -> Batches:
        for block in iter_chunks(batches, BLOCK_BYTES):
            words = WordIndex(TextBuffer(block["text"]))
            rows, window_starts, edges = words.shingles(k)
            doc_ids = block["doc_id"].to_numpy()
            positions = window_starts - words.bounds[rows]
            is_repeated, is_representative = find_duplicates(edges)
            # Only one occurrence per block is bucketed by edge hash. The rest are already known to
            # repeat and are bucketed by document, so frequent edges do not cause skew.
            yield bundle_records(
                np.where(
                    is_representative,
                    hash_to_bucket(edges),
                    hash_to_bucket(mix64(doc_ids.view(np.uint64)))[rows],
                ),
                edge=edges.view(np.int64),
                doc_id=doc_ids[rows],
                position=positions.astype(np.int32),
                repeated=is_repeated.view(np.int8),
            )

    def filter_repeated_edges(bucket: pa.Table) -> pa.Table:
        edges = unbundle_records(bucket)
        is_repeated = (edges["repeated"] > 0) | find_duplicates(edges["edge"])[0]
        doc_ids = edges["doc_id"][is_repeated]
        positions = edges["position"][is_repeated].astype(np.int32)
        doc_buckets = hash_to_bucket(mix64(doc_ids.view(np.uint64)))
        return pa.Table.from_batches(
            [bundle_records(doc_buckets, doc_id=doc_ids, position=positions)]
        )

    def merge_into_ranges(bucket: pa.Table) -> pa.Table:
        occurrences = unbundle_records(bucket)
        doc_ids, starts, ends = merge_consecutive_positions(
            occurrences["doc_id"], occurrences["position"]
        )
        return pa.table({"doc_id": doc_ids, "start": starts, "end": ends + k - 1})

    edges = texts.mapInArrow(emit_edges, _EDGE_SCHEMA)
    occurrences = edges.groupBy("bucket").applyInArrow(
        filter_repeated_edges, _POSITION_SCHEMA
    )
    return occurrences.groupBy("bucket").applyInArrow(
        merge_into_ranges, "doc_id long, start long, end long"
    )


def _compact_walks(walks: DataFrame, k: int, scratch: ScratchSpace) -> DataFrame:
    """Split walks into non-branching paths: ``doc_id``, ``start``, ``end`` and a ``words`` digest."""
    visits = walks.mapInArrow(partial(_emit_node_visits, k), _NODE_VISIT_SCHEMA)
    junctions = (
        visits.groupBy("node")
        .agg(F.min("turn").alias("one"), F.max("turn").alias("other"))
        .filter((F.col("one") != F.col("other")) | (F.col("one") == _TERMINAL_EDGE))
    )
    junction_positions = (
        visits.join(scratch.table(junctions.select("node")), "node", "left_semi")
        .groupBy("doc_id", "start")
        .agg(F.sort_array(F.collect_list("position")).alias("stops"))
    )
    paths = walks.join(scratch.table(junction_positions), ["doc_id", "start"])
    paths = paths.mapInArrow(partial(_extract_path_texts, k), _SPAN_TEXT_SCHEMA)
    return scratch.table(
        paths.select("doc_id", "start", "end", digest("text").alias("words"))
    )


def _with_sources(spans: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``source_start`` from the first span with the same ``words`` digest."""
    sources = spans.groupBy("words").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    sources = sources.select("words", "first.*").toDF(
        "words", "source_id", "source_start"
    )
    return join_aggregate(spans, sources, "words").drop("words")


def _emit_node_visits(k: int, walks: Batches) -> Batches:
    """Emit one row per node of each walk, with a ``turn`` hash of its incoming and outgoing edges."""
    for chunk in iter_chunks(walks):
        words = WordIndex(TextBuffer(chunk["text"]))
        hashes = words.hashes()
        rows, window_starts = words.windows(k - 1)
        positions = window_starts - words.bounds[rows]
        is_interior = (positions > 0) & (positions + k - 1 < words.counts[rows])
        edge_pair_hashes = np.full(len(rows), _TERMINAL_EDGE, np.uint64)
        edge_pair_hashes[is_interior] = rolling_hash(hashes, k + 1)[
            window_starts[is_interior] - 1
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": chunk["start"].take(rows),
                "position": positions,
                "node": rolling_hash(hashes, k - 1)[window_starts].view(np.int64),
                "turn": edge_pair_hashes.view(np.int64),
            }
        )


def _extract_walk_texts(marked: Batches) -> Batches:
    for chunk in iter_chunks(marked):
        yield _build_span_text_batch(
            chunk, *flatten_struct_lists(chunk["spans"]), shifts=0
        )


def _extract_path_texts(k: int, walks: Batches) -> Batches:
    for chunk in iter_chunks(walks):
        path_bounds = [
            (row, *endpoints)
            for row, junction_positions in enumerate(chunk["stops"].to_pylist())
            for endpoints in pairwise(junction_positions)
        ]
        rows, first_nodes, last_nodes = np.array(path_bounds, np.int64).T
        shifts = chunk["start"].to_numpy()[rows]
        yield _build_span_text_batch(
            chunk, rows, first_nodes, last_nodes + k - 1, shifts
        )


def _build_span_text_batch(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    shifts: np.ndarray | int,
) -> pa.RecordBatch:
    """Extract word ranges from a chunk as single-spaced text, adding ``shifts`` to their offsets."""
    words = [text.split() for text in chunk["text"].cast(pa.large_binary()).to_pylist()]
    ranges = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
    span_texts = [b" ".join(words[row][start:end]) for row, start, end in ranges]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "start": starts + shifts,
            "end": ends + shifts,
            "text": pa.array(span_texts, pa.binary()).view(pa.string()),
        }
    )


def _remove_spans(marked: Batches) -> Batches:
    for chunk in iter_chunks(marked):
        texts = TextBuffer(chunk["text"])
        words = WordIndex(texts)
        rows, starts, ends = flatten_struct_lists(chunk["spans"])
        starts = starts + words.bounds[rows]
        ends = ends + words.bounds[rows]
        byte_ends = np.minimum(
            np.r_[words.starts, len(texts.data)][ends], texts.bounds[rows + 1]
        )
        remaining_texts = texts.without(
            range_coverage_mask(words.starts[starts], byte_ends, len(texts.data))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": remaining_texts.view(pa.string()),
                "n_words": words.counts,
                "n_removed": segment_sums(
                    range_coverage_mask(starts, ends, len(words.starts)), words.bounds
                ),
            }
        )

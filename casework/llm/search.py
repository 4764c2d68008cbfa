"""Ranked lexical search over a corpus for a fixed set of query items, without building an index.

All query terms are compiled into one Aho-Corasick automaton, each padded with spaces so that only
whole terms match. The automaton is broadcast and run over the texts twice: once to compute corpus
statistics and once to score documents. Each task keeps only its top documents per item, so neither
the texts nor their terms are ever shuffled or stored.
"""

import string
from functools import partial
from itertools import pairwise
from math import ceil, floor, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from ahocorasick import STORE_INTS, Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.corpus import select_texts, workspace
from casework.llm.kernels.arrays import lengths_to_offsets, run_bounds, expand_ranges
from casework.llm.kernels.texts import TextBuffer, WordIndex, iter_chunks
from casework.llm.shuffles import Batches
from casework.operators.grouping import union_all
from casework.sources.scratch import materialize

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# Reserved term IDs for aggregating the corpus totals along with the document frequencies.
_DOCUMENTS, _LENGTH = -2, -1

_SCORES_PER_STEP = 1 << 19

# Each item's per-task top hits are pruned within this many salt buckets before the final ranking.
_NUM_SALT_BUCKETS = 256


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    saturation_tenths: int = 20,
    length_percent: int = 50,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the ``top`` documents for each of ``items(item_id, text)``, ranked by integer BM25.

    A *term* is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. Let ``N`` be the number of documents with at least one term, ``L`` their total term
    count, and ``df`` a term's document frequency. The term's IDF weight is
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. A document with ``n`` terms has the length norm
    ``m = 100 - length_percent + length_percent n N // L``. Each distinct query term that occurs
    ``tf`` times in it adds its weight times ``10**9 tf // (1000 tf + saturation_tenths m)``.

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by ascending
    ``doc_id``. Zero scores are omitted, so null or empty documents and items produce no rows. Null
    or duplicate item IDs are handled the same way as document IDs; see ``casework.llm.corpus``.

    Items are broadcast in blocks of about ``block_bytes`` of text, and each block requires two
    passes over the documents.
    """
    if top < 1 or saturation_tenths < 0 or not 0 <= length_percent <= 100:
        raise ValueError(
            "top must be positive, saturation not negative, and length a percentage"
        )
    spark = docs.sparkSession
    texts = select_texts(docs)
    block_results = []
    with workspace(spark) as scratch:
        items = select_texts(items.select(F.col("item_id").alias("doc_id"), "text"))
        items = scratch.table(items.toDF("item_id", "text").filter(F.col("text") != ""))
        n_blocks = ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
        )
        for block in range(n_blocks):
            block_items = items.filter(
                F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block
            ).toArrow()
            automaton, postings = _build_automaton(block_items["text"])
            matcher = spark.sparkContext.broadcast(automaton)
            idf_weights, corpus_totals = _compute_corpus_statistics(texts, matcher)
            scoring = spark.sparkContext.broadcast(
                (block_items["item_id"].to_numpy(), postings, idf_weights)
            )
            bm25_params = *corpus_totals, saturation_tenths, length_percent
            score_partition = partial(
                _score_batches, matcher, scoring, *bm25_params, top
            )
            hits = texts.mapInArrow(
                score_partition, "item_id long, doc_id long, score long"
            )
            hits = _select_top_hits(
                hits, top, F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SALT_BUCKETS))
            )
            block_results.append(materialize(_select_top_hits(hits, top)))
            matcher.destroy()
            scoring.destroy()
    return union_all(block_results)


def _build_automaton(item_texts: pa.ChunkedArray) -> tuple[Automaton, pa.ListArray]:
    """Build an automaton mapping terms to term IDs, and a postings list of item rows for each ID."""
    postings = {}
    for row, text in enumerate(item_texts.cast(pa.binary()).to_pylist()):
        for term in dict.fromkeys(text.translate(_NORMALIZATION_TABLE).split()):
            postings.setdefault(term, []).append(row)
    automaton = Automaton(STORE_INTS)
    for term_id, term in enumerate(postings):
        automaton.add_word(f" {term.decode('latin-1')} ", term_id)
    automaton.make_automaton()
    return automaton, pa.array(postings.values(), pa.list_(pa.int32()))


def _compute_corpus_statistics(
    texts: DataFrame, matcher: Broadcast
) -> tuple[np.ndarray, tuple[int, int]]:
    """Return the IDF weights, and the number of documents with terms and their total term count."""
    partial_counts = texts.mapInArrow(partial(_count, matcher), "term long, count long")
    term_ids, sums = partial_counts.groupBy("term").sum("count").toArrow().columns
    counts = np.zeros(len(matcher.value) + 2, np.int64)
    counts[term_ids.to_numpy()] = sums.to_numpy()
    *doc_frequencies, n_docs, total_length = counts.tolist()
    idf_weights = [
        floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in doc_frequencies
    ]
    return np.array(idf_weights, np.int64), (n_docs, total_length)


def _select_top_hits(hits: DataFrame, top: int, *salt_cols: Column) -> DataFrame:
    window = Window.partitionBy("item_id", *salt_cols).orderBy(
        F.desc("score"), "doc_id"
    )
    rank = F.row_number().over(window).alias("rank")
    return hits.select("item_id", rank, "doc_id", "score").filter(F.col("rank") <= top)


def _match_terms(automaton: Automaton, chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each text's term count, and the row, ID and frequency of each matched query term."""
    texts = TextBuffer(chunk["text"], _NORMALIZATION_TABLE)
    matches = [np.zeros(0, np.int64)]
    # Latin-1 gives one character per byte. Normalization has already replaced each text's
    # terminating newline with a space.
    padded_text = " " + texts.data.tobytes().decode("latin-1")
    for row, (start, end) in enumerate(
        pairwise(texts.bounds.tolist()) if len(automaton) else ()
    ):
        term_ids = map(itemgetter(1), automaton.iter(padded_text[start : end + 1]))
        matches.append(np.fromiter(term_ids, np.int64) + (row << 32))
    keys = np.sort(np.concatenate(matches))
    bounds = run_bounds(keys)
    return (
        WordIndex(texts).counts,
        *np.divmod(keys[bounds[:-1]], 1 << 32),
        np.diff(bounds),
    )


def _count(matcher: Broadcast, batches: Batches) -> Batches:
    counts = np.zeros(len(matcher.value) + 2, np.int64)
    for chunk in iter_chunks(batches):
        doc_lengths, _, term_ids, _ = _match_terms(matcher.value, chunk)
        np.add.at(counts, term_ids, 1)
        counts[[_DOCUMENTS, _LENGTH]] += (
            np.count_nonzero(doc_lengths),
            doc_lengths.sum(),
        )
    term_ids = np.flatnonzero(counts)
    yield pa.record_batch({"term": term_ids, "count": counts[term_ids]})


def _score_batches(
    matcher: Broadcast,
    scoring: Broadcast,
    documents: int,
    length: int,
    saturation_tenths: int,
    length_percent: int,
    top: int,
    batches: Batches,
) -> Batches:
    item_ids, postings, idf_weights = scoring.value
    offsets = postings.offsets.to_numpy()
    postings = postings.values.to_numpy()
    top_hits = _TopKAccumulator(len(item_ids), top)
    for chunk in iter_chunks(batches):
        doc_lengths, rows, term_ids, term_freqs = _match_terms(matcher.value, chunk)
        # Use Python integers because this product can overflow 64 bits on a large corpus.
        relative_lengths = [
            length_percent * n * documents // max(length, 1)
            for n in doc_lengths.tolist()
        ]
        length_norms = saturation_tenths * (
            100 - length_percent + np.array(relative_lengths, np.int64)
        )
        term_scores = idf_weights[term_ids] * (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[rows])
        )

        fan_out = np.diff(offsets)[term_ids]
        bounds = rows.searchsorted(np.arange(len(chunk) + 1))
        cumulative_cost = lengths_to_offsets(fan_out)[bounds[:-1]] + np.arange(
            len(chunk)
        ) * len(item_ids)
        for start, end in pairwise(run_bounds(cumulative_cost // _SCORES_PER_STEP)):
            match_slice = slice(bounds[start], bounds[end])
            flat_indices = np.repeat(
                (rows[match_slice] - start) * len(item_ids), fan_out[match_slice]
            )
            flat_indices += postings[
                expand_ranges(offsets[term_ids[match_slice]], fan_out[match_slice])
            ]
            scores = np.zeros((end - start, len(item_ids)), np.int64)
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                np.repeat(term_scores[match_slice], fan_out[match_slice]),
            )
            top_hits.offer(chunk["doc_id"].to_numpy()[start:end], scores)
    item_indices, doc_ids, scores = top_hits.best()
    yield pa.record_batch(
        {"item_id": item_ids[item_indices], "doc_id": doc_ids, "score": scores}
    )


class _TopKAccumulator:
    """Track the ``top`` documents per item, buffering up to about twice that many."""

    def __init__(self, n_items: int, top: int) -> None:
        self._top = top
        self._least = np.ones(n_items, np.int64)
        self._held = [np.zeros((3, 0), np.int64)]
        self._waiting = 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidate documents. ``scores`` has one row per document and one column per item."""
        rows, item_indices = np.nonzero(scores >= self._least)
        self._held.append(
            np.stack([item_indices, doc_ids[rows], scores[rows, item_indices]])
        )
        self._waiting += len(rows)
        if self._waiting > self._top * len(self._least):
            self._held, self._waiting = [self.best()], 0

    def best(self) -> np.ndarray:
        """Return the top hits' item indices, document IDs and scores.

        Also updates each item's score cutoff, so that later candidates below it are discarded.
        """
        item_indices, doc_ids, scores = candidates = np.concatenate(self._held, axis=1)
        item_indices, _, scores = candidates = candidates[
            :, np.lexsort((doc_ids, -scores, item_indices))
        ]
        ranks = expand_ranges(1, np.diff(run_bounds(item_indices)))
        self._least[item_indices[ranks == self._top]] = scores[ranks == self._top]
        return candidates[:, ranks <= self._top]

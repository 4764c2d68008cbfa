"""Align two tokenisations of a corpus for cross-tokenizer distillation.

Tokenizers A and B both encode the text with a leading space. The byte offsets at which both end a
token split their tokens into *groups* that decode to the same bytes. A *link* pairs the last A
token of a group with its last B token. ``casework.llm.kernels.diagonals`` finds those offsets.
"""

from functools import partial
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.corpus import limit_arrow_batch_size, select_texts
from casework.llm.kernels.arrays import lengths_to_offsets, run_bounds, segment_sums
from casework.llm.kernels.diagonals import find_shared_ends
from casework.llm.kernels.encoders import TOKEN_ID
from casework.llm.kernels.spelling import TokenizerAdapter, split_into_words
from casework.llm.kernels.texts import binary_column, iter_chunks, flatten_binary_column
from casework.llm.shuffles import BLOCK_BYTES, Batches

_ALIGNMENT_COLUMNS = ("doc_id", "ids_a", "ids_b", "closes_a", "closes_b")
_COUNT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokens(
    docs: DataFrame, file_a: str, file_b: str, by_word: bool = False
) -> DataFrame:
    """Encode each full text with both tokenizers, without special tokens, and align the results.

    Returns ``doc_id``; ``ids_a`` and ``ids_b``, as little-endian unsigned 32-bit integers; and
    ``closes_a`` and ``closes_b``, with one byte per token that is 1 if the token ends a group. A
    text has no tokens if it is null or empty, or if either encoding does not round-trip exactly.
    See ``casework.llm.corpus`` for how irregular rows are handled. No shuffle is needed.

    Each file is a byte-level tokenizer from the ``tokenizers`` library or a SentencePiece model,
    and is read on the driver. Set ``by_word`` if no token in either vocabulary has a space after a
    non-space character: token ids are then cached per word, which is several times faster.
    """
    # Safe to broadcast: just two vocabulary files, regardless of corpus size.
    definitions = [Path(file).read_bytes() for file in (file_a, file_b)]
    shared = docs.sparkSession.sparkContext.broadcast({"definitions": definitions})
    schema = ", ".join(
        ["doc_id long", *(f"{name} binary" for name in _ALIGNMENT_COLUMNS[1:])]
    )
    return select_texts(docs).mapInArrow(
        partial(_align_batches, shared, by_word), schema
    )


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Explode the output of ``align_tokens`` into one row per group.

    Returns ``doc_id``, the zero-based ``group`` index, ``ids_a`` and ``ids_b``.
    """
    limit_arrow_batch_size(aligned.sparkSession)
    schema = "doc_id long, group long, ids_a array<int>, ids_b array<int>"
    return aligned.select(*_ALIGNMENT_COLUMNS).mapInArrow(
        _explode_group_batches, schema
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each linked pair of ``id_a`` and ``id_b`` with its occurrence ``count``.

    ``best`` flags the highest count per ``id_b``, including ties, which gives a mapping from B to
    A. In every link one token is a suffix of the other, so the row count is bounded by the size of
    the vocabularies in bytes.
    """
    limit_arrow_batch_size(aligned.sparkSession)
    links = aligned.select(*_ALIGNMENT_COLUMNS).mapInArrow(
        _count_batch_links, "id_a long, id_b long, count long"
    )
    counts = links.groupBy("id_a", "id_b").agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("id_b"))
    return counts.withColumn("best", F.col("count") == max_count)


def describe_alignments(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """Summarise how well each aligned document agrees with the ``links`` from ``count_links``.

    Returns ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups`` and ``n_links``;
    ``n_best``, the number of its links flagged ``best``; ``count_sum``, the sum of its links'
    counts, with unknown links counted as 0; and ``groups_sha256``, the digest of its groups
    serialised as ``a1,a2|b1;a3|b2,b3``. A document with no tokens has zero counts and an empty
    string as its digest.
    """
    limit_arrow_batch_size(aligned.sparkSession)
    # Safe to broadcast: bounded by the two vocabularies, regardless of corpus size.
    shared = aligned.sparkSession.sparkContext.broadcast(links.toArrow())
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "groups_sha256 string"]
    )
    return aligned.select(*_ALIGNMENT_COLUMNS).mapInArrow(
        partial(_describe, shared), schema
    )


class _TokenizedBatch:
    """One tokenizer's flattened ``ids`` for a batch; document ``i`` starts at ``bounds[i]``."""

    def __init__(self, aligned: pa.RecordBatch, name: str) -> None:
        self.ids, self.counts = flatten_binary_column(aligned[f"ids_{name}"], TOKEN_ID)
        self.bounds = lengths_to_offsets(self.counts)
        self.closes = flatten_binary_column(aligned[f"closes_{name}"], bool)[0]
        self.group_bounds = np.r_[0, np.flatnonzero(self.closes) + 1]


def _encode_link_keys(a: _TokenizedBatch, b: _TokenizedBatch) -> np.ndarray:
    return a.ids[a.closes].astype(np.int64) << 32 | b.ids[b.closes]


def _align_batches(shared: Broadcast, by_word: bool, batches: Batches) -> Batches:
    # Cache the tokenizers on the broadcast value, which a Python worker reuses across tasks.
    if "spellers" not in shared.value:
        shared.value["spellers"] = list(
            map(TokenizerAdapter, shared.value["definitions"])
        )
    tokenizers = shared.value["spellers"]
    for chunk in iter_chunks(batches, BLOCK_BYTES // 2):
        prefixed = pc.binary_join_element_wise(
            b"", chunk["text"].cast(pa.binary()), b" "
        )
        words = split_into_words(prefixed) if by_word else prefixed
        encodings, is_valid = [
            tokenizer.encode(words) for tokenizer in tokenizers
        ], pc.not_equal(prefixed, b" ")
        for tokenizer, encoding in zip(tokenizers, encodings, strict=True):
            is_valid = pc.and_(is_valid, pc.equal(tokenizer.spell(encoding), prefixed))
        encodings = [pc.if_else(is_valid, encoding, b"") for encoding in encodings]

        # Every text ends on a token boundary on both sides, so align the chunk as one sequence.
        ids, counts = zip(
            *(flatten_binary_column(encoding, TOKEN_ID) for encoding in encodings),
            strict=True,
        )
        ends = (
            np.cumsum(tokenizer.token_bytes[token_ids])
            for tokenizer, token_ids in zip(tokenizers, ids, strict=True)
        )
        group_end_flags = map(binary_column, find_shared_ends(*ends), counts)
        yield pa.record_batch(
            [chunk["doc_id"], *encodings, *group_end_flags], names=_ALIGNMENT_COLUMNS
        )


def _explode_group_batches(aligned: Batches) -> Batches:
    for batch in aligned:
        a, b = _TokenizedBatch(batch, "a"), _TokenizedBatch(batch, "b")
        group_offsets = a.group_bounds.searchsorted(a.bounds)
        rows = np.repeat(np.arange(len(batch)), np.diff(group_offsets))
        id_lists = (
            pa.ListArray.from_arrays(side.group_bounds, side.ids.view(np.int32))
            for side in (a, b)
        )
        columns = [
            batch["doc_id"].take(rows),
            np.arange(len(rows)) - group_offsets[rows],
            *id_lists,
        ]
        yield pa.record_batch(columns, names=["doc_id", "group", "ids_a", "ids_b"])


def _count_batch_links(aligned: Batches) -> Batches:
    for batch in aligned:
        keys = np.sort(
            _encode_link_keys(_TokenizedBatch(batch, "a"), _TokenizedBatch(batch, "b"))
        )
        bounds = run_bounds(keys)
        columns = [*np.divmod(keys[bounds[:-1]], 1 << 32), np.diff(bounds)]
        yield pa.record_batch(columns, names=["id_a", "id_b", "count"])


def _describe(shared: Broadcast, aligned: Batches) -> Batches:
    links = {
        name: shared.value[name].to_numpy()
        for name in ("id_a", "id_b", "count", "best")
    }
    link_lookup = pd.Index(links["id_a"] << 32 | links["id_b"])
    # Unknown links get index -1, which selects the defaults appended here.
    counts = np.r_[links["count"], 0]
    is_best = np.r_[links["best"], False]
    for batch in aligned:
        a = _TokenizedBatch(batch, "a")
        b = _TokenizedBatch(batch, "b")
        group_offsets, link_indices = a.group_bounds.searchsorted(
            a.bounds
        ), link_lookup.get_indexer(_encode_link_keys(a, b))
        sums = (
            segment_sums(values[link_indices], group_offsets)
            for values in (is_best, counts)
        )
        columns = [
            batch["doc_id"],
            a.counts,
            b.counts,
            np.diff(group_offsets),
            np.diff(group_offsets),
            *sums,
        ]
        yield pa.record_batch(
            [*columns, _compute_digests(a, b)], names=[*_COUNT_COLUMNS, "groups_sha256"]
        )


def _compute_digests(a: _TokenizedBatch, b: _TokenizedBatch) -> pa.Array:
    """Return the SHA-256 digest of each document's serialised groups.

    Each token is serialised as its id plus a delimiter, using a lookup table of all combinations.
    """
    n_ids = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    lookup_table = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, "", delimiter) for delimiter in ",|;"]
    )
    group_sizes = np.column_stack(
        [np.diff(a.group_bounds), np.diff(b.group_bounds)]
    ).ravel()
    from_a = np.repeat(np.arange(len(group_sizes)) % 2 == 0, group_sizes)
    indices = np.empty(len(from_a), np.int32)
    indices[from_a], indices[~from_a] = (
        a.ids + n_ids * a.closes,
        b.ids + 2 * n_ids * b.closes,
    )
    serialised, lengths = flatten_binary_column(lookup_table.take(indices), np.uint8)
    doc_ranges = pairwise(
        lengths_to_offsets(segment_sums(lengths, a.bounds + b.bounds)).tolist()
    )
    digests = (
        sha256(serialised[start : end - 1]).hexdigest() if start < end else ""
        for start, end in doc_ranges
    )
    return pa.array(digests, pa.string())

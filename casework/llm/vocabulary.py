"""Build a language model vocabulary and encode texts as sequences of token ids.

A text's tokens are its words, with A-Z lowercased, followed by one end token. Words are identified
by 64-bit hashes. Every word in the training texts has its own id, and all out-of-vocabulary words
share one id. Ids are assigned in descending order of frequency. Only the most frequent words are
broadcast; the remaining ids are looked up with a join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.kernels.arrays import lengths_to_offsets, run_bounds, expand_ranges
from casework.llm.kernels.texts import (
    LOWERCASE_TABLE,
    TextBuffer,
    WordIndex,
    binary_column,
    iter_chunks,
    flatten_struct_lists,
)
from casework.llm.shuffles import BLOCK_BYTES, Batches
from casework.operators.ordered import SLICE_COLUMN, sort_into_slices
from casework.sources.scratch import ScratchSpace

# Used as both token ids and word hashes. The end token also pads the context at a text's start.
END, UNSEEN = 0, 1
_FIRST_WORD_ID = 2

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
_TOKENS_PER_BLOCK = 1 << 20


def write_vocabulary(
    texts: DataFrame, path: str, n_frequent: int, scratch: ScratchSpace
) -> None:
    """Write each token's ``word`` hash, ``count``, ``id`` and ``frequent`` flag to Parquet."""
    counts = texts.mapInArrow(_count_words, "word long, count long")
    counts = scratch.table(counts.groupBy("word").agg(F.sum("count").alias("count")))
    words = counts.where(F.col("word") != END).withColumn("rarity", -F.col("count"))
    sorted_words = sort_into_slices(words, ["rarity", "word"])
    indexed = scratch.table(
        sorted_words.withColumn("place", F.monotonically_increasing_id())
    )
    # One row per partition, regardless of vocabulary size.
    partition_stats = indexed.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    last_id = F.sum("size").over(Window.orderBy(SLICE_COLUMN)) + _FIRST_WORD_ID - 1
    id_offsets = partition_stats.select(
        SLICE_COLUMN, (last_id - F.col("last")).alias("shift")
    )
    word_ids = indexed.join(F.broadcast(id_offsets), SLICE_COLUMN)
    word_ids = word_ids.select(
        "word", "count", (F.col("place") + F.col("shift")).alias("id")
    )
    end_token = counts.where(F.col("word") == END).withColumn("id", F.col("word"))
    is_frequent = F.col("id").between(_FIRST_WORD_ID, _FIRST_WORD_ID + n_frequent - 1)
    word_ids.union(end_token).withColumn("frequent", is_frequent).write.parquet(path)
    scratch.release(counts, indexed)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary written by ``write_vocabulary``."""
    return spark.read.schema(
        "word long, count long, id long, frequent boolean"
    ).parquet(path)


def encode_texts(
    texts: DataFrame, vocabulary: DataFrame, id_type: np.dtype, scratch: ScratchSpace
) -> DataFrame:
    """Return each text's ``doc_id``, ``n_tokens`` and token ``ids`` packed as one binary value."""
    frequent = vocabulary.where("frequent").select("id", "word").toArrow().sort_by("id")
    frequent = np.r_[END, UNSEEN, frequent["word"].to_numpy()]
    frequent = texts.sparkSession.sparkContext.broadcast(frequent)
    rare_tokens = scratch.table(
        texts.mapInArrow(
            partial(_extract_rare_tokens, frequent),
            "doc_id long, position int, word long",
        )
        .join(vocabulary.where(~F.col("frequent")), "word")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("position", "id")).alias("rare"))
    )
    partly_encoded = texts.mapInArrow(
        partial(_encode_frequent_tokens, frequent, id_type), _ENCODED_SCHEMA
    )
    # Never broadcast the rare tokens: they grow with the corpus. The merge join also sorts rows.
    partly_encoded = partly_encoded.join(rare_tokens.hint("merge"), "doc_id", "left")
    encoded = scratch.table(
        partly_encoded.mapInArrow(
            partial(_fill_rare_token_ids, id_type), _ENCODED_SCHEMA
        )
    )
    scratch.release(rare_tokens)
    frequent.destroy()
    return encoded


class EncodedBlock:
    """Flattened token ``ids`` for a block of documents; document ``i`` starts at ``bounds[i]``."""

    def __init__(self, batch: pa.RecordBatch, id_type: np.dtype) -> None:
        self.doc_ids = batch["doc_id"].to_numpy()
        self.counts = batch["n_tokens"].to_numpy()
        self.bounds = lengths_to_offsets(self.counts)
        self.ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype(
            np.int64
        )

    def trigrams(self) -> list[np.ndarray]:
        """Return the ids at positions ``i - 1``, ``i - 2`` and ``i`` for each token ``i``."""
        previous_ids = np.roll(self.ids, 1)
        return [
            previous_ids,
            np.where(previous_ids == END, END, np.roll(previous_ids, 1)),
            self.ids,
        ]


def blocks(encoded: Batches, id_type: np.dtype) -> Iterator[EncodedBlock]:
    """Yield the output of ``encode_texts`` in blocks of about a million tokens."""
    for batch in encoded:
        offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        for start, end in pairwise(run_bounds(offsets // _TOKENS_PER_BLOCK)):
            yield EncodedBlock(batch[start:end], id_type)


def _hash_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token hashes and the token count of each text."""
    hashes, counts = [], []
    for chunk in iter_chunks([block]):
        words = WordIndex(TextBuffer(chunk["text"], LOWERCASE_TABLE))
        hashes.append(np.insert(words.hashes().view(np.int64), words.bounds[1:], END))
        counts.append(words.counts + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def _count_words(batches: Batches) -> Batches:
    for block in iter_chunks(batches, BLOCK_BYTES):
        words, counts = np.unique(_hash_tokens(block)[0], return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _lookup_token_ids(
    frequent: Broadcast, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's document ids, token counts, hashes and ids (-1 if not in ``frequent``)."""
    word_lookup = pd.Index(frequent.value)
    for block in iter_chunks(batches, BLOCK_BYTES):
        hashes, counts = _hash_tokens(block)
        yield block["doc_id"].to_numpy(), counts, hashes, word_lookup.get_indexer(
            hashes
        )


def _extract_rare_tokens(frequent: Broadcast, batches: Batches) -> Batches:
    for doc_ids, counts, hashes, ids in _lookup_token_ids(frequent, batches):
        columns = (
            np.repeat(doc_ids, counts),
            expand_ranges(0, counts).astype(np.int32),
            hashes,
        )
        rare_indices = np.flatnonzero(ids < 0)
        yield pa.record_batch(
            [column[rare_indices] for column in columns], ["doc_id", "position", "word"]
        )


def _encode_frequent_tokens(
    frequent: Broadcast, id_type: np.dtype, batches: Batches
) -> Batches:
    for doc_ids, counts, _, ids in _lookup_token_ids(frequent, batches):
        ids = np.where(ids < 0, UNSEEN, ids).astype(id_type)
        columns = [doc_ids, counts, binary_column(ids, counts)]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])


def _fill_rare_token_ids(id_type: np.dtype, batches: Batches) -> Batches:
    for batch in batches:
        block = EncodedBlock(batch, id_type)
        rows, positions, ids = flatten_struct_lists(batch["rare"])
        block.ids[block.bounds[rows] + positions] = ids
        packed_ids = binary_column(block.ids.astype(id_type), block.counts)
        yield batch.select(["doc_id", "n_tokens"]).append_column("ids", packed_ids)

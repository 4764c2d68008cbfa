"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each partition is packed independently as a *lane* with a fixed number of open bins (windows).
Documents are placed by best fit. When a document fits no open bin and the limit on open bins has
been reached, the fullest bin is emitted. Bins that are still underfilled at the end of a lane are
leftovers, which are repacked in progressively fewer lanes until a single lane remains.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.corpus import select_texts, workspace
from casework.llm.kernels.encoders import TOKEN_ID, Encoder, WordEncoder
from casework.llm.kernels.texts import iter_chunks
from casework.llm.shuffles import BLOCK_BYTES, Batches
from casework.operators.grouping import union_all
from casework.sources.scratch import materialize

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "ids",
    "sequence_id",
    "offset",
)
_PIECE_COLUMN_TYPES = {
    name: "binary" if name == "ids" else "long" for name in _PIECE_COLUMNS
}
_PIECE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _PIECE_COLUMN_TYPES.items()
)

# A sequence id holds the lane number in its high bits and a per-lane counter in this many low bits.
_SEQUENCE_BITS = 32
_LANES_PER_MERGE = 64
_PIECES_PER_BATCH = 512


class _Piece(NamedTuple):
    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, position: int) -> tuple["_Piece", "_Piece"]:
        head = self._replace(
            length=position, ids=self.ids[: position * TOKEN_ID.itemsize]
        )
        tail_ids = self.ids[position * TOKEN_ID.itemsize :]
        return head, self._replace(
            start=self.start + position, length=self.length - position, ids=tail_ids
        )


@dataclass
class _Bin:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


@dataclass(frozen=True)
class _Packer:
    length: int
    open_windows: int
    max_padding: int

    def lane(self, pieces: Iterable[_Piece], first_lane: int, last: bool) -> Batches:
        """Pack one partition. Leftovers get a null sequence id unless this is the ``last`` lane."""
        sequence_ids = count(
            first_lane + TaskContext.get().partitionId() << _SEQUENCE_BITS
        )

        def iter_rows() -> Iterator[tuple]:
            for packed_bin in self._merged(pieces) if last else self._best_fit(pieces):
                is_complete = last or packed_bin.room <= self.max_padding
                sequence_id = next(sequence_ids) if is_complete else None
                offset = 0
                for piece in packed_bin.pieces:
                    yield *piece, sequence_id, offset
                    offset += piece.length

        arrow_types = [
            pa.binary() if dtype == "binary" else pa.int64()
            for dtype in _PIECE_COLUMN_TYPES.values()
        ]
        rows = iter_rows()
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows), arrow_types)), names=_PIECE_COLUMNS
            )

    def _best_fit(self, pieces: Iterable[_Piece]) -> Iterator[_Bin]:
        free_space = attrgetter("room")
        open_bins: list[_Bin] = []
        for piece in pieces:
            best_idx = bisect_left(open_bins, piece.length, key=free_space)
            if (
                best_idx == len(open_bins) == self.open_windows
                and piece.length < self.length
            ):
                fullest_bin = open_bins.pop(0)
                if fullest_bin.room > self.max_padding:
                    head, piece = piece.cut(fullest_bin.room)
                    fullest_bin.add(head)
                yield fullest_bin
                best_idx = bisect_left(open_bins, piece.length, key=free_space)
            target_bin = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else _Bin(self.length)
            )
            target_bin.add(piece)
            if target_bin.room:
                insort(open_bins, target_bin, key=free_space)
            else:
                yield target_bin
        yield from open_bins

    def _merged(self, pieces: Iterable[_Piece]) -> Iterator[_Bin]:
        """Pack by best fit, then repack the underfilled bins using a single open bin."""
        leftovers = []
        for packed_bin in self._best_fit(pieces):
            if packed_bin.room <= self.max_padding:
                yield packed_bin
            else:
                leftovers += packed_bin.pieces
        yield from _Packer(self.length, 1, self.max_padding)._best_fit(leftovers)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 4096,
    open_windows: int = 64,
    max_padding: int = 16,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``length`` tokens.

    Each document is encoded without special tokens and terminated with ``end_id``, so a null or
    empty text yields only that token. Returns one row per piece: ``doc_id``, ``start`` within the
    document, ``length``, ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` and
    ``offset`` within the sequence. Every token is in exactly one piece, and sequences have no gaps.

    All but one of the sequences need at most ``max_padding`` padding tokens. A document is split
    only if it is longer than a sequence, or to satisfy that limit. Which documents share a sequence
    depends on the partitioning. Ties between bins with equal free space go to the one that has
    waited longest. See ``casework.llm.corpus`` for how malformed rows are handled.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver. Set ``by_word`` if the
    tokenizer discards whitespace and encodes each word independently: token ids are then cached
    per word, which is several times faster.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    spark = docs.sparkSession
    texts = select_texts(docs)
    packer = _Packer(length, open_windows, max_padding)
    # Safe to broadcast: the size of the tokenizer definition is independent of the corpus size.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_texts(batches: Batches) -> Batches:
        # Python workers reuse broadcast values across tasks, so cache the encoder there.
        new_encoder = (WordEncoder if by_word else Encoder)(
            tokenizer_broadcast.value["definition"]
        )
        encoder = tokenizer_broadcast.value.setdefault("encoder", new_encoder)
        return packer.lane(
            _tokenize_into_pieces(batches, encoder, end_id, length),
            first_lane=0,
            last=False,
        )

    def pack_leftovers(first_lane: int, last: bool, batches: Batches) -> Batches:
        pieces = (_Piece(**row) for batch in batches for row in batch.to_pylist())
        return packer.lane(pieces, first_lane, last)

    assigned_dfs, lanes_used = [], 0
    packed = texts.mapInArrow(pack_texts, _PIECE_SCHEMA)
    with workspace(spark):
        while True:
            # Materialize so that recomputation after executor loss cannot reassign a piece.
            packed = materialize(packed.withColumn("lane", F.spark_partition_id()))
            assigned_dfs.append(packed.filter(F.col("sequence_id").isNotNull()))
            leftovers = packed.filter(F.col("sequence_id").isNull())
            leftover_length_sum = F.sum(
                F.when(F.col("sequence_id").isNull(), F.col("length"))
            )
            max_lane, remaining_tokens = packed.agg(
                F.max("lane"), leftover_length_sum
            ).first()
            if not remaining_tokens:
                return union_all(assigned_dfs).select(*_PIECE_COLUMNS)
            lanes_used += max_lane + 1
            num_lanes = 1 + remaining_tokens // (
                _LANES_PER_MERGE * open_windows * length
            )
            packed = (
                leftovers.select(*_Piece._fields)
                .repartition(num_lanes)
                .sortWithinPartitions(F.desc("length"), "doc_id", "start")
                .mapInArrow(
                    partial(pack_leftovers, lanes_used, num_lanes == 1), _PIECE_SCHEMA
                )
            )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces of each sequence into one row for a data loader.

    Returns ``sequence_id``, the unpadded token ``ids``, and the piece ``lengths`` needed to build
    attention masks.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.withColumns({"ids": ids, "lengths": F.col("pieces.length")}).drop(
        "pieces"
    )


def _tokenize_into_pieces(
    batches: Batches, encoder: Encoder, end_id: int, length: int
) -> Iterator[_Piece]:
    """Tokenize each document and split it into pieces of ``length`` tokens plus any remainder."""
    end_token = np.array([end_id], TOKEN_ID).tobytes()
    for chunk in iter_chunks(batches, BLOCK_BYTES):
        encoded = encoder.encode(chunk["text"]).to_pylist()
        for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded, strict=True):
            ids += end_token
            doc_tokens = len(ids) // TOKEN_ID.itemsize
            for start in range(0, doc_tokens, length):
                piece_ids = ids[
                    start * TOKEN_ID.itemsize : (start + length) * TOKEN_ID.itemsize
                ]
                yield _Piece(
                    doc_id,
                    start,
                    min(length, doc_tokens - start),
                    doc_tokens,
                    piece_ids,
                )

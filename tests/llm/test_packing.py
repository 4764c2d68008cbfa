import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casework.llm.kernels.encoders import Encoder, WordEncoder
from casework.llm.packing import assemble_sequences, pack_sequences
from casework.llm.queries import END_ID, TOKENIZER
from tests.llm.samples import (
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import rows


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts: dict, name: str = TOKENIZER) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for doc_id, text in texts.items()
    }


def sequence_lengths(pieces: list) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence has no gaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packed_pieces_reconstruct_every_document(spark, monkeypatch, name, by_word):
    monkeypatch.setattr("casework.llm.packing._LANES_PER_MERGE", 2)
    monkeypatch.setattr("casework.llm.packing.BLOCK_BYTES", 20_000)
    texts = [random_text(seed, seed % 90, line_words=7) for seed in range(600)] + [
        random_text(0, 30_000)
    ]
    texts += ["It's ΟΔΟΣ e\u0301 \u0301x <|endoftext|>a\x85b\x1c 12 's"]
    texts = with_edge_case_texts(assign_doc_ids(texts))
    docs = make_dirty_documents(spark, texts).repartition(12)
    pieces = pack_sequences(
        docs, tokenizer_file(name), END_ID, 256, 4, 3, by_word
    ).collect()

    expected = token_ids(texts, name)
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed == expected
    _, second_shortest, *_, longest = sequence_lengths(pieces)
    assert 256 - 3 <= second_shortest and longest <= 256


def test_best_fit_does_not_split_documents_that_fill_sequences_exactly(spark):
    texts = assign_doc_ids("a " * (size - 1) for size in (6, 7, 3, 4, 5))
    docs = documents(spark, texts).coalesce(1)
    sequences = assemble_sequences(
        pack_sequences(docs, tokenizer_file(), END_ID, 10, 2, 0)
    )
    ids = token_ids(texts)
    expected = [([5], ids[4]), ([6, 4], ids[0] + ids[3]), ([7, 3], ids[1] + ids[2])]
    assert rows(sequences, "lengths", "ids") == [
        (lengths, np.array(tokens, "<u4").tobytes()) for lengths, tokens in expected
    ]


def test_packing_matches_reference_best_fit(spark):
    rng = random.Random(0)
    seq_length = 40
    max_open_bins = 3
    sizes = [rng.randint(1, seq_length - 1) for _ in range(400)]
    closed_bins = []
    open_bins = []

    def free_space(doc_ids: list[int]) -> int:
        return seq_length - sum(sizes[i] for i in doc_ids)

    # The least recently updated bin comes first in the list, so it wins ties.
    for i, size in enumerate(sizes):
        best_bin = min(
            (open_bin for open_bin in open_bins if free_space(open_bin) >= size),
            key=free_space,
            default=[],
        )
        if best_bin:
            open_bins.remove(best_bin)
        elif len(open_bins) == max_open_bins:
            closed_bins.append(min(open_bins, key=free_space))
            open_bins.remove(closed_bins[-1])
        (open_bins if free_space(best_bin) > size else closed_bins).append(
            [*best_bin, i]
        )

    docs = documents(
        spark, assign_doc_ids("a " * (size - 1) for size in sizes)
    ).coalesce(1)
    pieces = pack_sequences(
        docs,
        tokenizer_file(),
        END_ID,
        seq_length,
        max_open_bins,
        max_padding=seq_length,
    )
    sequences = defaultdict(list)
    for sequence_id, _, doc_id in rows(pieces, "sequence_id", "offset", "doc_id"):
        sequences[sequence_id].append(doc_id)
    assert sorted(sequences.values()) == sorted(closed_bins + open_bins)


def test_word_encoder_matches_full_text_encoder_when_cache_overflows():
    tokenizer_json = Path(tokenizer_file()).read_text("utf-8")
    rng = random.Random(0)
    text_encoder = Encoder(tokenizer_json)
    word_encoder = WordEncoder(tokenizer_json, memory=300)
    parts = [
        *"aSé İΣß1.,'s \n\t\x00\x1c\x85\xa0\u0301\u0344\u1100\u1161\u2003😀",
        "<|endoftext|>",
    ]
    for _ in range(30):
        texts = pa.array(
            ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(50)]
        )
        assert word_encoder.encode(texts).equals(text_encoder.encode(texts))

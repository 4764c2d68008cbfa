"""Lossless tokenization, in which every token maps to a byte range of the original text."""

import os
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casework.llm.kernels.arrays import lengths_to_offsets
from casework.llm.kernels.encoders import TOKEN_ID, WordCache
from casework.llm.kernels.texts import binary_column, iter_chunks, flatten_binary_column

# Limit the input per call: a tokenizer's internal structures use about 100x the text's memory.
_BYTES_PER_CALL = 1 << 14

_WORD_CACHE_SIZE = 1_000_000

# Maps texts, each starting with a space, to their token ids.
_EncodeFn = Callable[[list[str]], Iterable[list[int]]]


class TokenizerAdapter:
    """Wraps a byte-level tokenizer from the ``tokenizers`` library, or a SentencePiece model.

    ``definition`` is the tokenizer file's content. Special token strings are treated as plain text.
    """

    def __init__(self, definition: bytes) -> None:
        load = (
            _load_byte_level_tokenizer
            if definition.startswith(b"{")
            else _load_sentencepiece_tokenizer
        )
        self._encode_some, id_to_bytes = load(definition)
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self.token_bytes = pc.binary_length(self._spellings).to_numpy()
        self._memory = WordCache(_WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts, or their ``split_into_words`` output, as a binary column of token ids."""
        if pa.types.is_list(texts.type):
            return self._memory.encode(texts, self._encode_words)
        return self._encode_words(texts)

    def spell(self, encoded: pa.Array) -> pa.Array:
        """Decode each encoded text by concatenating the bytes of its tokens."""
        ids, counts = flatten_binary_column(encoded, TOKEN_ID)
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), self._spellings.take(ids)
        )
        return pc.binary_join(tokens, b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for chunk in iter_chunks([pa.record_batch({"text": words})], _BYTES_PER_CALL):
            raw_texts = chunk["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
            id_lists = list(
                self._encode_some([raw.decode(errors="replace") for raw in raw_texts])
            )
            flat_ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID)
            encoded.append(
                binary_column(flat_ids, np.array([len(ids) for ids in id_lists]))
            )
        return pa.concat_arrays(encoded)


def split_into_words(texts: pa.Array) -> pa.ListArray:
    """Split space-prefixed texts before each subsequent space that starts a word.

    Such a space does not follow another space and is adjacent to a printable ASCII character.
    Tokenizers that attach a space to the next word always split there and ignore earlier context.
    """
    data, lengths = flatten_binary_column(texts, np.uint8)
    bounds = lengths_to_offsets(lengths)
    printable = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.r_[data == ord(" "), True]
    is_boundary[1:-2] &= (data[:-2] != ord(" ")) & (printable[:-2] | printable[2:])
    is_boundary[bounds[1:] - 1], is_boundary[bounds] = False, True
    word_offsets = np.flatnonzero(is_boundary)
    words = binary_column(data, np.diff(word_offsets)).view(pa.string())
    return pa.ListArray.from_arrays(word_offsets.searchsorted(bounds), words)


def _load_byte_level_tokenizer(definition: bytes) -> tuple[_EncodeFn, list[bytes]]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters map to their own byte; code points from U+0100 map to the rest.
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(invisible_bytes, 256))
    vocab = tokenizer.get_vocab()
    id_to_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        id_to_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", "replace"
        )

    def encode(texts: list[str]) -> Iterable[list[int]]:
        return (
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    return encode, id_to_bytes


def _load_sentencepiece_tokenizer(definition: bytes) -> tuple[_EncodeFn, list[bytes]]:
    model = SentencePieceProcessor(model_proto=definition)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("▁", " ").encode()

    def encode(texts: list[str]) -> Iterable[list[int]]:
        # Strip the leading space, since the model adds its own.
        return model.encode([text[1:] for text in texts], num_threads=1)

    return encode, list(map(decode_token, range(model.get_piece_size())))

"""Encode text columns into token id columns using the ``tokenizers`` library."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casework.llm.kernels.arrays import lengths_to_offsets
from casework.llm.kernels.texts import binary_column

TOKEN_ID = np.dtype("<u4")

_WORDS_PER_CALL = 64


class Encoder:
    """Encodes whole texts. The tokenizer is serialized as JSON ``definition`` and built lazily."""

    def __init__(self, definition: str) -> None:
        self._definition, self._built = definition, None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without special tokens, as a binary column."""
        encode = self._tokenizer().encode_batch_fast
        id_lists = (
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, TOKEN_ID).tobytes() for ids in id_lists], pa.binary()
        )

    def _tokenizer(self) -> Tokenizer:
        if self._built is None:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._built = Tokenizer.from_str(self._definition)
            self._built.no_truncation()
            self._built.no_padding()
        return self._built


class WordCache:
    """Caches the token ids of about ``size`` words."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(
        self, word_lists: pa.ListArray, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word list's ids as a binary column. Cache misses go to ``encode_words``."""
        if len(self._words) > self._size:
            # Evict the newest entries, since the words seen first tend to be the frequent ones.
            num_retained = self._size * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        words = word_lists.values.dictionary_encode()
        # Build the hash table on the batch's few distinct words: cheaper than on the whole cache.
        batch_idx = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = words.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, encode_words(misses)])
        ids = self._ids.take(cache_idx).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


class WordEncoder(Encoder):
    """Encoder for tokenizers that encode each word independently. Caches about ``memory`` words."""

    def __init__(self, definition: str, memory: int = 1_500_000) -> None:
        super().__init__(definition)
        self._memory = WordCache(memory)

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return self._memory.encode(word_lists, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to amortize call overhead, then split the ids by offset."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, token_starts = [], []
        for i in range(0, len(word_list), _WORDS_PER_CALL):
            batch, batch_offset = word_list[i : i + _WORDS_PER_CALL], int(
                word_starts[i]
            )
            encoding = self._tokenizer().encode(
                " ".join(batch), add_special_tokens=False
            )
            ids += encoding.ids
            token_starts += [start + batch_offset for start, _ in encoding.offsets]
        counts = np.diff(np.searchsorted(token_starts, word_starts))
        return binary_column(np.array(ids, TOKEN_ID), counts)

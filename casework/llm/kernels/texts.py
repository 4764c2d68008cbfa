"""Flat byte buffers and word indexes for batches of text."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casework.llm.kernels.arrays import (
    lengths_to_offsets,
    run_bounds,
    hash_spans,
    expand_ranges,
    segment_sums,
    rolling_hash,
)

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy() + 1
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch[start:end]


def binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary column whose row ``i`` holds the next ``lengths[i]`` of ``data``."""
    offsets = lengths_to_offsets(lengths * data.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def flatten_binary_column(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and each row's length. The inverse of ``binary_column``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def flatten_struct_lists(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into each struct's row index, then one array per field."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    fields = (field.to_numpy() for field in column.flatten().flatten())
    return np.repeat(np.arange(len(column)), counts), *fields


class TextBuffer:
    """The concatenated UTF-8 bytes of a text column, with a newline separator after each text.

    Text ``i`` is ``data[bounds[i] : bounds[i + 1] - 1]``. ``translation_table`` is an optional
    ``bytes.translate`` table, used for example for case folding.
    """

    def __init__(
        self, column: pa.Array, translation_table: bytes | None = None
    ) -> None:
        joined = b"\n".join([*column.cast(pa.large_binary()).to_pylist(), b""])
        self.data = np.frombuffer(
            joined.translate(translation_table) if translation_table else joined,
            np.uint8,
        )
        self.lengths = pc.binary_length(column).to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(self.lengths + 1)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text, including its newline separator."""
        return segment_sums(mask, self.bounds)

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return each text with the bytes selected by ``drop_mask`` removed."""
        keep_mask = ~drop_mask
        keep_mask[self.bounds[1:] - 1] = False
        return binary_column(self.data[keep_mask], self.count(keep_mask))


class WordIndex:
    """An index of the words in a text buffer. Text ``i`` has words ``[bounds[i], bounds[i + 1])``.

    ``starts`` and ``ends`` give each word's byte range in ``texts.data``.
    """

    def __init__(self, texts: TextBuffer) -> None:
        self.texts = texts
        self.in_word = (texts.data != ord(" ")) & (
            texts.data - ord("\t") > ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_spans(self.texts.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and first word index of every ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), expand_ranges(
            self.bounds[:-1], counts
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the result of ``windows`` plus a 64-bit hash of each window."""
        rows, window_starts = self.windows(width)
        return rows, window_starts, rolling_hash(self.hashes(), width)[window_starts]

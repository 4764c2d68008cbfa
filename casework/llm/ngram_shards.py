"""Sharded storage for a trigram model: n-gram partitioning, smoothing, serialization and lookup.

An n-gram is a path of 64-bit word ids: its context, most recent word first, followed by the
predicted word. Each shard of an order is a trie of these paths. Leaves store probabilities smoothed
with interpolated absolute discounting and their parents store back-off weights, both quantized to
one byte.

N-grams are partitioned by the word immediately before the predicted one, so backing off usually
reads only one other file. When a word is too frequent for one shard, its trigrams are spread over
several by the older context word. A context that is itself too frequent is *split*: its n-grams are
also partitioned by the predicted word. No single shard can then sum that context's counts, so the
layout stores the totals aggregated by Spark.
"""

from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from casework.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    run_bounds,
    argsort_rows,
    segment_sums,
)
from casework.llm.kernels.elias_fano import MISSING, Trie

# A columnar batch of n-grams: one array of word ids per path position.
NGrams = Sequence[np.ndarray]

DISCOUNT = 0.75

# A stored byte encodes -log10(probability) in steps of this size.
QUANTIZATION_STEP = 1 / 16

# Split contexts: their word ids, and the number of tokens and distinct words that follow them.
SPLITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("latest", "older", "total", "kinds")]
)

# Sentinel for the ``older`` word of a bigram context, which has none.
NO_WORD = -1

_LOOKUPS_PER_STEP = 1 << 16

# Ids below this limit cover most tokens, so their classes use a lookup table, not a binary search.
_MAX_LOOKUP_TABLE_IDS = 1 << 20


def build_id_classes(
    masses: np.ndarray, n_ids: np.ndarray, shard_tokens: int
) -> pa.Table:
    """Build one row per *class*: ``n_ids`` consecutive ids with the same add-one count (``mass``).

    Ids map to positions that are range-partitioned into shards every ``shard_tokens``. The ids of a
    class start at its ``offset`` and are ``stride`` apart. Heavy (high-frequency) ids come first,
    and each gets a whole number of dedicated ``shards``.
    """
    is_heavy = masses > shard_tokens // 2
    shards_per_id = np.where(is_heavy, -(-masses // shard_tokens), 1)
    strides = np.where(is_heavy, shards_per_id * shard_tokens, masses)
    heavy_offsets = lengths_to_offsets(n_ids * strides * is_heavy)
    pooled_offsets = heavy_offsets[-1] + lengths_to_offsets(n_ids * strides * ~is_heavy)
    return pa.table(
        {
            "first_id": lengths_to_offsets(n_ids)[:-1],
            "n_ids": n_ids,
            "mass": masses,
            "offset": np.where(is_heavy, heavy_offsets[:-1], pooled_offsets[:-1]),
            "stride": strides,
            "shards": shards_per_id,
            "shard_tokens": np.full(len(masses), shard_tokens),
        }
    )


def to_bigrams(trigrams: NGrams) -> NGrams:
    """Convert trigrams to bigrams by dropping the older context word."""
    latest, _, words = trigrams
    return latest, words


def select_ngrams(ngrams: NGrams, indexer: np.ndarray | slice) -> NGrams:
    """Select n-grams by index array, boolean mask or slice."""
    return [ids[indexer] for ids in ngrams]


def _quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.log10(probabilities) / -QUANTIZATION_STEP)
        .clip(0, 255)
        .astype(np.uint8)
    )


def hash_to_buckets(ids: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Deterministically hash each id to a bucket in ``[0, num_buckets)``."""
    return (mix64(ids.view(np.uint64)) >> 32).view(np.int64) * num_buckets >> 32


class IdLayout:
    """Maps word ids to masses and n-grams to shards, using ``build_id_classes`` and ``SPLITS_SCHEMA`` tables."""

    def __init__(self, classes: pa.Table, splits: pa.Table | None = None) -> None:
        (
            self._first_ids,
            n_ids,
            self._masses,
            self._offsets,
            self._strides,
            self._spread,
        ) = (
            classes[name].to_numpy()
            for name in ("first_id", "n_ids", "mass", "offset", "stride", "shards")
        )
        self.shard_tokens = classes["shard_tokens"][0].as_py()
        last_id_shards = (
            self._offsets + (n_ids - 1) * self._strides
        ) // self.shard_tokens
        self.n_shards = int((last_id_shards + self._spread).max())
        # Shards before ``first_pooled`` belong to heavy ids. No other id spans multiple shards.
        is_heavy = self._masses > self.shard_tokens // 2
        self.first_pooled = int(n_ids[is_heavy] @ self._spread[is_heavy])
        self.n_ids, self.total_mass = int(n_ids.sum()), int(n_ids @ self._masses)
        self.id_type = np.dtype(np.int64 if self.n_ids >> 31 else np.int32)
        lookup_counts = np.diff(
            np.minimum(lengths_to_offsets(n_ids), _MAX_LOOKUP_TABLE_IDS)
        )
        self._listed = np.repeat(np.arange(len(n_ids), dtype=np.int32), lookup_counts)

        splits = SPLITS_SCHEMA.empty_table() if splits is None else splits
        latest, older, totals, distinct_counts = (
            splits[name].to_numpy() for name in SPLITS_SCHEMA.names
        )
        # Ids are assigned by descending count, so the words of split contexts have small ids.
        self._split_ids = int(max(latest.max(initial=-1), older.max(initial=-1))) + 1
        keys = self._context_keys(latest, older)
        order = np.argsort(keys)
        self._split_keys = keys[order]
        self._totals = totals[order]
        self._kinds = distinct_counts[order]

    def masses(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's training count plus one."""
        return self._masses[self._classes(ids)]

    def ids_above(self, count: int) -> int:
        """Return an exclusive upper bound on the ids that occur more than ``count`` times."""
        class_ends = np.append(self._first_ids[1:], self.n_ids)
        return int(class_ends[self._masses - 1 > count].max(initial=0))

    def shards(self, ngrams: NGrams) -> np.ndarray:
        """Return the shard of each n-gram."""
        classes = self._classes(ngrams[0])
        positions = (
            self._offsets[classes]
            + (ngrams[0] - self._first_ids[classes]) * self._strides[classes]
        )
        shards = positions // self.shard_tokens
        heavy_idx = np.flatnonzero(self._spread[classes] > 1)
        ngrams = select_ngrams(ngrams, heavy_idx)
        shard_counts = self._spread[classes[heavy_idx]]
        _, *older, words = ngrams
        shard_offsets = (
            hash_to_buckets(older[0], shard_counts) if older else np.zeros_like(words)
        )
        split_idx, totals, _ = self.split_contexts(ngrams)
        shard_offsets[split_idx] += hash_to_buckets(
            words[split_idx], -(-totals // self.shard_tokens)
        )
        shards[heavy_idx] += shard_offsets % shard_counts
        return shards

    def split_contexts(
        self, ngrams: NGrams
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of n-grams with a split context, and its ``total`` and ``kinds``."""
        candidate_idx = np.flatnonzero(
            np.maximum(ngrams[0], ngrams[-2]) < self._split_ids
        )
        keys = self._context_keys(*select_ngrams(ngrams[:-1], candidate_idx))
        rows = self._split_keys.searchsorted(keys, "right") - 1
        is_split = self._split_keys[rows] == keys
        return (
            candidate_idx[is_split],
            self._totals[rows[is_split]],
            self._kinds[rows[is_split]],
        )

    def backs_off_afar(self, trigrams: NGrams) -> np.ndarray:
        """Flag trigrams whose bigram context is split, so that backing off spans several shards."""
        is_cross_shard = np.zeros(len(trigrams[0]), bool)
        is_cross_shard[self.split_contexts(to_bigrams(trigrams))[0]] = True
        return is_cross_shard

    def _context_keys(
        self, latest: np.ndarray, older: np.ndarray | int = NO_WORD
    ) -> np.ndarray:
        return latest * (self._split_ids + 1) + older

    def _classes(self, ids: np.ndarray) -> np.ndarray:
        classes = self._listed.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= _MAX_LOOKUP_TABLE_IDS)
        classes[rare_idx] = self._first_ids.searchsorted(ids[rare_idx], "right") - 1
        return classes.astype(np.intp)


class ShardStore:
    """Reads and writes the shard files in ``folder`` for a model with the given id ``layout``.

    The most recently used shard of each order is cached.
    """

    def __init__(self, folder: str, layout: IdLayout) -> None:
        self._system, self._folder = fs.FileSystem.from_uri(
            folder.replace("s3a://", "s3://", 1)
        )
        self.layout, self._open = layout, {}

    def write(
        self,
        shard: int,
        ngrams: NGrams,
        counts: np.ndarray,
        lower_log_probs: np.ndarray | None = None,
    ) -> int:
        """Write a shard's sorted, distinct n-grams and return its size in bytes.

        Lower orders must be written first. Trigrams with cross-shard back-off require
        ``lower_log_probs``, the log10 probabilities of the next lower order.
        """
        context_bounds = run_bounds(*ngrams[:-1])
        sizes = np.diff(context_bounds)
        totals = segment_sums(counts, context_bounds)
        distinct_counts = sizes.copy()
        split_idx, *global_counts = self.layout.split_contexts(
            select_ngrams(ngrams, context_bounds[:-1])
        )
        totals[split_idx], distinct_counts[split_idx] = global_counts
        backoffs = DISCOUNT * distinct_counts / totals
        probabilities = 10 ** (
            self._lower(ngrams) if lower_log_probs is None else lower_log_probs
        )
        probabilities *= np.repeat(backoffs, sizes)
        probabilities += (counts - DISCOUNT) / np.repeat(totals, sizes)
        arrays = [
            _quantize_probabilities(backoffs),
            _quantize_probabilities(probabilities),
        ]
        del context_bounds, sizes, totals, distinct_counts, backoffs, probabilities
        arrays += Trie.encode(ngrams)

        columns = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
        batch = pa.record_batch(columns, names=list(map(str, range(len(arrays)))))
        # Idempotent and atomic: a retried task writes the same bytes; readers see no partial file.
        temp_path = f"{self._folder}/_draft-{uuid4().hex}"
        with self._system.open_output_stream(temp_path) as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write(batch)
        self._system.move(temp_path, self._file(len(ngrams), shard))
        return batch.nbytes

    def log_probabilities(self, ngrams: NGrams) -> np.ndarray:
        """Return the log10 probability of each n-gram's last word.

        All n-grams must belong to the same shard, and none may need cross-shard back-off.
        """
        log_probs, unseen = self.look_up(ngrams)
        log_probs[unseen] += self._lower(select_ngrams(ngrams, unseen))
        return log_probs

    def look_up(self, ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return one shard's contribution to the log10 probabilities and a mask of unseen n-grams.

        Unseen n-grams get their context's back-off weight; the caller adds the lower-order term.
        """
        size = len(ngrams[0])
        log_probs = np.zeros(size)
        unseen = np.zeros(size, bool)
        if not size:
            return log_probs, unseen
        # A split context's back-off weight applies even in a shard that has none of its n-grams.
        split_idx, totals, distinct_counts = self.layout.split_contexts(ngrams)
        log_probs[split_idx] = (
            _quantize_probabilities(DISCOUNT * distinct_counts / totals)
            * -QUANTIZATION_STEP
        )
        (shard,) = self.layout.shards(select_ngrams(ngrams, slice(1)))
        backoffs, probabilities, trie = self._opened(len(ngrams), shard)
        for chunk_idx in np.array_split(
            argsort_rows(*ngrams[:2]), size // _LOOKUPS_PER_STEP + 1
        ):
            *_, contexts, leaves = trie.walk(select_ngrams(ngrams, chunk_idx))
            seen = leaves != MISSING
            backed_off = ~seen & (contexts != MISSING)
            log_probs[chunk_idx[seen]] = (
                probabilities[leaves[seen]] * -QUANTIZATION_STEP
            )
            log_probs[chunk_idx[backed_off]] = (
                backoffs[contexts[backed_off]] * -QUANTIZATION_STEP
            )
            unseen[chunk_idx[~seen]] = True
        return log_probs, unseen

    def _lower(self, ngrams: NGrams) -> np.ndarray:
        if len(ngrams) == 2:
            return np.log10(self.layout.masses(ngrams[-1]) / self.layout.total_mass)
        return self.log_probabilities(to_bigrams(ngrams))

    def _file(self, order: int, shard: int) -> str:
        return f"{self._folder}/{order}-gram-{shard}.arrow"

    def _opened(self, order: int, shard: int) -> tuple[np.ndarray, np.ndarray, Trie]:
        """Load and cache a shard, memory-mapping local files and fetching remote ones."""
        if shard not in self._open.get(order, {}):
            is_local = isinstance(self._system, fs.LocalFileSystem)
            open_file = pa.memory_map if is_local else self._system.open_input_file
            with open_file(self._file(order, shard)) as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            backoffs, probabilities, *trie_arrays = (
                column.values.to_numpy() for column in batch.columns
            )
            self._open[order] = {
                shard: (backoffs, probabilities, Trie(trie_arrays, order))
            }
        return self._open[order][shard]

"""Distributed training and scoring of a trigram language model on a corpus of any size.

The model is stored as a folder containing:

* ``vocabulary``: all words, with their ids and exact counts (``casework.llm.vocabulary``);
* ``classes``: a small table of frequency classes, each covering the ids with the same count;
* ``splits``: the totals of skewed contexts, which are too frequent for one shard;
* ``tries``: every bigram and trigram, in sharded Elias-Fano tries (``casework.llm.ngram_shards``).

Classes and splits are broadcast. N-grams are shuffled to their shards for counting or scoring,
and a task holds one shard of each order at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.corpus import select_texts, workspace
from casework.llm.kernels.arrays import run_bounds, argsort_rows, segment_sums
from casework.llm.ngram_shards import (
    NO_WORD,
    QUANTIZATION_STEP,
    SPLITS_SCHEMA,
    NGrams,
    IdLayout,
    ShardStore,
    to_bigrams,
    build_id_classes,
    select_ngrams,
    hash_to_buckets,
)
from casework.llm.shuffles import (
    Batches,
    Records,
    rebalance_bundles,
    bundle_schema,
    bundle_records,
    iter_buckets,
    repartition_by_bucket,
)
from casework.llm.vocabulary import (
    END,
    blocks,
    encode_texts,
    read_vocabulary,
    write_vocabulary,
)
from casework.sources.files import Folder
from casework.sources.scratch import ScratchSpace, materialize

_NGRAM_FIELDS = {2: ("latest", "word"), 3: ("latest", "older", "word")}
_TRIE_STATS_COLUMNS = ("order", "shard", "n_grams", "n_bytes")

# Contexts with under 1 / _MAX_SPLITS of all tokens are never split, which bounds the splits table.
_MAX_SPLITS = 1 << 20

# Scores are summed as fixed-point integers in this unit, so summation order does not matter.
_SCORE_UNIT = 2.0**-32

_DOCUMENTS_PER_BUCKET = 1 << 13
_RECORDS_PER_MERGE = 1 << 20


def train_language_model(
    docs: DataFrame, folder: str, **size_options: int
) -> DataFrame:
    """Train on all ``docs`` and write the model to a new ``folder``.

    ``folder`` is resolved as a Spark path and must be accessible to PyArrow on the executors. The
    ``vocabulary_size`` (262,144) most frequent words are broadcast rather than joined, and each
    shard targets about ``shard_tokens`` (a million) tokens. Neither option affects the n-grams or
    the scores. Returns each trie's ``order``, ``shard``, ``n_grams`` and ``n_bytes``.

    A null or empty text is encoded as just the end token. An empty corpus gives a model with no
    known words. See ``casework.llm.corpus`` for how irregular rows are handled.
    """
    with workspace(docs.sparkSession) as scratch:
        _train(select_texts(docs), F.lit(True), folder, scratch, **size_options)
    return docs.sparkSession.read.parquet(f"{folder}/tries")


def score_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Score each document's full text with the model in ``folder``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the model's
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` under an add-one
    smoothed unigram baseline, and ``score`` under the trigram model. The perplexity is
    ``10 ** (-score / n_tokens)``. A null or empty text is encoded as just the end token. See
    ``casework.llm.corpus`` for how irregular rows are handled.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    classes = spark.read.parquet(f"{folder}/classes").toArrow().sort_by("first_id")
    model = _ShardedModel(
        spark, folder, classes, spark.read.parquet(f"{folder}/splits").toArrow()
    )
    with workspace(spark) as scratch:
        encoded = encode_texts(texts, model.vocabulary, model.layout.id_type, scratch)
        return _score_encoded(model, encoded, scratch)


def train_and_score(
    docs: DataFrame, train_filter: Column, folder: str, **size_options: int
) -> DataFrame:
    """Train on the documents whose ``doc_id`` satisfies ``train_filter``, then score all documents.

    Equivalent to ``train_language_model`` followed by ``score_documents``, but encodes only once.
    """
    with workspace(docs.sparkSession) as scratch:
        return _score_encoded(
            *_train(select_texts(docs), train_filter, folder, scratch, **size_options),
            scratch,
        )


class _ShardedModel:
    """A handle to a model's folder and layout tables, used to run tasks against its shards."""

    def __init__(self, spark: SparkSession, folder: str, *tables: pa.Table) -> None:
        self.layout = IdLayout(*tables)
        self._uri = Folder(spark, folder).uri()
        self.vocabulary = read_vocabulary(spark, f"{folder}/vocabulary")
        # Broadcast plain tables, because workers cannot unpickle a class whose module they lack.
        self._tables = spark.sparkContext.broadcast(tables)

    def map(self, df: DataFrame, schema: str, task: Callable, *args: Any) -> DataFrame:
        """Run ``task(shards, batches, *args)`` on every partition of ``df``."""
        uri, tables = self._uri, self._tables

        def process_partition(batches: Batches) -> Batches:
            return task(ShardStore(uri, IdLayout(*tables.value)), batches, *args)

        return df.mapInArrow(process_partition, schema)


def _train(
    texts: DataFrame,
    train_filter: Column,
    folder: str,
    scratch: ScratchSpace,
    vocabulary_size: int = 1 << 18,
    shard_tokens: int = 1 << 20,
) -> tuple[_ShardedModel, DataFrame]:
    """Train on the texts matching ``train_filter``; return the model and all texts as token ids."""
    if vocabulary_size < 0:
        raise ValueError("the number of words to broadcast cannot be negative")
    spark = texts.sparkSession
    vocab_path = f"{folder}/vocabulary"
    write_vocabulary(texts.filter(train_filter), vocab_path, vocabulary_size, scratch)
    classes = _build_frequency_classes(read_vocabulary(spark, vocab_path), shard_tokens)
    unsplit_model = _ShardedModel(spark, folder, classes)
    all_encoded = encode_texts(
        texts, unsplit_model.vocabulary, unsplit_model.layout.id_type, scratch
    )
    encoded = all_encoded.filter(train_filter)
    splits = _find_skewed_contexts(encoded, unsplit_model)
    for name, table in (("classes", classes), ("splits", splits)):
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/{name}")
    model = _ShardedModel(spark, folder, classes, splits)

    def build_tries(order: int, counts: DataFrame, n_shards: int) -> None:
        # Write a file for every shard, so a missing file is an error rather than an empty shard.
        placeholders = spark.range(n_shards, numPartitions=1).selectExpr(
            "int(id) AS bucket", "0 AS size"
        )
        counts = repartition_by_bucket(
            counts.unionByName(placeholders, allowMissingColumns=True), n_shards
        )
        stats = model.map(
            counts,
            ", ".join(f"{name} long" for name in _TRIE_STATS_COLUMNS),
            _build_shards,
            order,
        )
        stats.write.mode("append").parquet(f"{folder}/tries")

    def compute_counts(order: int, task: Callable, *args: Any) -> DataFrame:
        return model.map(
            encoded, bundle_schema(*_NGRAM_FIELDS[order], "count"), task, *args
        )

    if model.layout.first_pooled:
        build_tries(
            2, compute_counts(2, _count_heavy_bigrams), model.layout.first_pooled
        )
    counts = compute_counts(3, _count_trigrams, False)
    if len(splits):
        # Route trigrams of split words through their bigram shards to fetch lower-order scores.
        remote_counts = rebalance_bundles(compute_counts(3, _count_trigrams, True))
        remote_counts = model.map(
            remote_counts,
            bundle_schema(*_NGRAM_FIELDS[3], "lower", "count"),
            _fetch_lower_order,
        )
        counts = remote_counts.unionByName(counts, allowMissingColumns=True)
    build_tries(3, counts, model.layout.n_shards)
    return model, all_encoded


def _score_encoded(
    model: _ShardedModel, encoded: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    n_doc_buckets = encoded.count() // _DOCUMENTS_PER_BUCKET + 1
    requests = rebalance_bundles(
        model.map(
            encoded, bundle_schema(*_NGRAM_FIELDS[3], "doc_id"), _emit_lookup_requests
        )
    )
    response_schema = bundle_schema(*_NGRAM_FIELDS[2], "doc_id", "units")
    responses = scratch.table(
        model.map(requests, response_schema, _lookup_trigrams, n_doc_buckets)
    )
    backoff_requests = rebalance_bundles(
        responses.filter(F.isnull("units")).drop("units")
    )
    partials = model.map(
        backoff_requests,
        bundle_schema("doc_id", "units"),
        _lookup_bigrams,
        n_doc_buckets,
    )
    partials = partials.union(
        responses.filter(F.isnotnull("units")).select(*partials.columns)
    )
    scores = repartition_by_bucket(partials, n_doc_buckets).mapInArrow(
        _sum_partial_scores, "doc_id long, units long"
    )

    unigram_schema = "doc_id long, n_tokens long, n_known long, log_mass double"
    scores = model.map(encoded, unigram_schema, _sum_unigram_scores).join(
        scores, "doc_id"
    )
    train_tokens, n_distinct = model.vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    log_normalizer = F.col("n_tokens") * np.log10(train_tokens + n_distinct + 1)
    return materialize(
        scores.select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("log_mass") - log_normalizer).alias("base_score"),
            (F.col("units") * _SCORE_UNIT).alias("score"),
        )
    )


def _build_frequency_classes(vocabulary: DataFrame, shard_tokens: int) -> pa.Table:
    """Build one class for the end token, one for unseen words, and one per distinct word count."""
    # Distinct counts sum to at most the N tokens, so there are fewer than sqrt(2N) of them.
    classes = vocabulary.groupBy(
        (F.col("id") == END).alias("end"), F.col("count").alias("times")
    )
    histogram = classes.count().toArrow().sort_by([("times", "descending")])
    is_end, frequencies, n_words = (column.to_numpy() for column in histogram.columns)
    masses = np.r_[frequencies[is_end].sum(), 0, frequencies[~is_end]] + 1
    return build_id_classes(masses, np.r_[1, 1, n_words[~is_end]], shard_tokens)


def _find_skewed_contexts(encoded: DataFrame, model: _ShardedModel) -> pa.Table:
    """Find the bigram and trigram contexts whose token count exceeds the target shard size.

    Continuations are hash-partitioned by word. The buckets are disjoint, so their total and
    distinct counts can be summed.
    """
    layout = model.layout
    threshold = max(layout.shard_tokens, layout.total_mass // _MAX_SPLITS)
    if not (common_ids := layout.ids_above(threshold)):
        return SPLITS_SCHEMA.empty_table()
    n_buckets = int(layout.masses(np.arange(common_ids)).sum()) // layout.shard_tokens
    continuations = bundle_schema(*_NGRAM_FIELDS[3], "count")
    continuations = model.map(
        encoded, continuations, _count_continuations, common_ids, n_buckets
    )
    partials = repartition_by_bucket(continuations, n_buckets).mapInArrow(
        _aggregate_continuations,
        ", ".join(f"{name} long" for name in SPLITS_SCHEMA.names),
    )
    totals = (
        partials.groupBy("latest", "older")
        .sum("total", "kinds")
        .toDF(*SPLITS_SCHEMA.names)
    )
    return totals.filter(F.col("total") > threshold).toArrow()


def _sum_by_key(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Group by all columns but the last and sum the last. The result is sorted by key."""
    *keys, values = select_ngrams(columns, argsort_rows(*columns[:-1]))
    bounds = run_bounds(*keys)
    return [*select_ngrams(keys, bounds[:-1]), segment_sums(values, bounds)]


def _totals(chunks: Iterator[list[np.ndarray]]) -> list[np.ndarray]:
    """Apply ``_sum_by_key`` across one or more chunks. Memory scales with the distinct keys."""

    def merge_buffer() -> list[np.ndarray]:
        columns = [np.concatenate(parts) for parts in zip(*buffer, strict=True)]
        buffer.clear()
        return _sum_by_key(columns)

    buffer, n_pending = [], 0
    for chunk in chunks:
        if n_pending >= _RECORDS_PER_MERGE and n_pending >= len(buffer[0][0]):
            buffer, n_pending = [merge_buffer()], 0
        buffer.append(chunk)
        n_pending += len(chunk[0])
    return merge_buffer()


def _columns(records: Records, *names: str) -> list[np.ndarray]:
    return [records[name] for name in names]


def _bundle_ngrams(
    layout: IdLayout, buckets: np.ndarray, grams: NGrams, **fields: np.ndarray
) -> pa.RecordBatch:
    ids = (column.astype(layout.id_type) for column in grams)
    return bundle_records(
        buckets, **dict(zip(_NGRAM_FIELDS[len(grams)], ids, strict=True)), **fields
    )


def _count_ngrams(grams: NGrams) -> tuple[NGrams, np.ndarray]:
    """Pre-aggregate n-grams into counts. A hash collision may leave an n-gram in several rows."""
    suffix_hash = hash_to_buckets(grams[-1] + (grams[-2] << 32), 1 << 20)
    grams = select_ngrams(grams, argsort_rows(grams[0], suffix_hash))
    bounds = run_bounds(*grams)
    return select_ngrams(grams, bounds[:-1]), np.diff(bounds).astype(np.int32)


def _count_continuations(
    shards: ShardStore, encoded: Batches, common_ids: int, buckets: int
) -> Batches:
    """Count n-grams whose context has only frequent words. Bigrams set ``older`` to ``NO_WORD``."""
    for block in blocks(encoded, shards.layout.id_type):
        trigrams = block.trigrams()
        latest, older, words = trigrams = select_ngrams(
            trigrams, trigrams[0] < common_ids
        )
        bigrams = latest, np.full_like(older, NO_WORD), words
        for grams, counts in map(
            _count_ngrams, (bigrams, select_ngrams(trigrams, older < common_ids))
        ):
            yield _bundle_ngrams(
                shards.layout, hash_to_buckets(grams[-1], buckets), grams, count=counts
            )


def _aggregate_continuations(bundles: Batches) -> Batches:
    for _, chunks in iter_buckets(bundles):
        *contexts, _, counts = _totals(
            _columns(chunk, *_NGRAM_FIELDS[3], "count") for chunk in chunks
        )
        bounds = run_bounds(*contexts)
        stats = segment_sums(counts, bounds), np.diff(bounds)
        yield pa.record_batch(
            [*select_ngrams(contexts, bounds[:-1]), *stats], schema=SPLITS_SCHEMA
        )


def _count_heavy_bigrams(shards: ShardStore, encoded: Batches) -> Batches:
    """Count bigrams for non-pooled shards. Pooled shards derive theirs from their own trigrams."""
    layout = shards.layout
    for block in blocks(encoded, layout.id_type):
        grams = to_bigrams(block.trigrams())
        grams, counts = _count_ngrams(
            select_ngrams(grams, layout.shards(grams) < layout.first_pooled)
        )
        yield _bundle_ngrams(layout, layout.shards(grams), grams, count=counts)


def _count_trigrams(shards: ShardStore, encoded: Batches, afar: bool) -> Batches:
    """Count the trigrams that back off to a remote shard if ``afar``, or the rest otherwise.

    Trigrams with a remote backoff are routed to their bigram shards, and the rest to their own.
    """
    layout = shards.layout
    for block in blocks(encoded, layout.id_type):
        grams = block.trigrams()
        grams, counts = _count_ngrams(
            select_ngrams(grams, layout.backs_off_afar(grams) == afar)
        )
        buckets = layout.shards(to_bigrams(grams) if afar else grams)
        yield _bundle_ngrams(layout, buckets, grams, count=counts)


def _fetch_lower_order(shards: ShardStore, bundles: Batches) -> Batches:
    layout = shards.layout
    for _, chunks in iter_buckets(bundles):
        for chunk in chunks:
            grams = _columns(chunk, *_NGRAM_FIELDS[3])
            counts = chunk["count"].astype(np.int32)
            lower_order = (
                shards.log_probabilities(to_bigrams(grams)) / QUANTIZATION_STEP
            ).astype(np.int16)
            yield _bundle_ngrams(
                layout, layout.shards(grams), grams, lower=lower_order, count=counts
            )


def _build_shards(shards: ShardStore, bundles: Batches, order: int) -> Batches:
    def write_trie(
        grams: NGrams, counts: np.ndarray, lower_order: np.ndarray | None
    ) -> pa.RecordBatch:
        stats = (
            len(grams),
            shard,
            len(counts),
            shards.write(shard, grams, counts, lower_order),
        )
        return pa.record_batch([[value] for value in stats], names=_TRIE_STATS_COLUMNS)

    for shard, chunks in iter_buckets(bundles):
        # Identical n-grams have the same lower-order score, so it can be part of the grouping key.
        filled_chunks = (
            {"lower": np.zeros_like(chunk["count"])} | chunk for chunk in chunks
        )
        fields = *_NGRAM_FIELDS[order], "lower", "count"
        *grams, lower_order, counts = _totals(
            _columns(chunk, *fields) for chunk in filled_chunks
        )
        if shard >= shards.layout.first_pooled:
            *bigrams, bigram_counts = _sum_by_key([*to_bigrams(grams), counts])
            yield write_trie(bigrams, bigram_counts, None)
            del bigrams, bigram_counts
        has_remote_backoff = order == 3 and shards.layout.backs_off_afar(grams).any()
        yield write_trie(
            grams,
            counts,
            lower_order * QUANTIZATION_STEP if has_remote_backoff else None,
        )


def _sum_unigram_scores(shards: ShardStore, encoded: Batches) -> Batches:
    """Compute each document's total and known token counts and its unnormalised unigram score."""
    for block in blocks(encoded, shards.layout.id_type):
        masses = shards.layout.masses(block.ids)
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.counts,
                "n_known": segment_sums(masses > 1, block.bounds),
                "log_mass": segment_sums(np.log10(masses), block.bounds),
            }
        )


def _build_lookup_requests(
    layout: IdLayout, grams: NGrams, doc_ids: np.ndarray
) -> pa.RecordBatch:
    return _bundle_ngrams(layout, layout.shards(grams), grams, doc_id=doc_ids)


def _build_partial_scores(
    doc_ids: np.ndarray, scores: np.ndarray, homes: int
) -> pa.RecordBatch:
    """Sum token scores into per-document partials, hashed by ``doc_id`` into ``homes`` buckets."""
    bounds = run_bounds(doc_ids)
    units = segment_sums(np.rint(scores / _SCORE_UNIT).astype(np.int64), bounds)
    doc_ids = doc_ids[bounds[:-1]]
    return bundle_records(hash_to_buckets(doc_ids, homes), doc_id=doc_ids, units=units)


def _emit_lookup_requests(shards: ShardStore, encoded: Batches) -> Batches:
    for block in blocks(encoded, shards.layout.id_type):
        yield _build_lookup_requests(
            shards.layout, block.trigrams(), np.repeat(block.doc_ids, block.counts)
        )


def _lookup_trigrams(shards: ShardStore, questions: Batches, homes: int) -> Batches:
    """Yield partial scores, plus backoff requests for the bigram shards of split words."""
    layout = shards.layout
    for _, chunks in iter_buckets(questions):
        for chunk in chunks:
            grams = _columns(chunk, *_NGRAM_FIELDS[3])
            doc_ids = chunk["doc_id"]
            scores, unseen = shards.look_up(grams)
            is_remote = unseen & layout.backs_off_afar(grams)
            is_local = unseen & ~is_remote
            scores[is_local] += shards.log_probabilities(
                select_ngrams(to_bigrams(grams), is_local)
            )
            requests = _build_lookup_requests(
                layout, select_ngrams(to_bigrams(grams), is_remote), doc_ids[is_remote]
            )
            responses = map(
                pa.table, (requests, _build_partial_scores(doc_ids, scores, homes))
            )
            yield from pa.concat_tables(
                responses, promote_options="default"
            ).to_batches()


def _lookup_bigrams(shards: ShardStore, questions: Batches, homes: int) -> Batches:
    for _, chunks in iter_buckets(questions):
        for chunk in chunks:
            scores = shards.log_probabilities(_columns(chunk, *_NGRAM_FIELDS[2]))
            yield _build_partial_scores(chunk["doc_id"], scores, homes)


def _sum_partial_scores(answers: Batches) -> Batches:
    for _, chunks in iter_buckets(answers):
        totals = _totals(_columns(chunk, "doc_id", "units") for chunk in chunks)
        yield pa.record_batch(totals, names=["doc_id", "units"])

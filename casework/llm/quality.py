"""Quality filtering with two heuristic rules and an isolation forest over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.corpus import select_texts
from casework.llm.kernels.arrays import (
    range_coverage_mask,
    mix64,
    find_duplicates,
    run_start_mask,
    hash_spans,
    segment_sums,
    rolling_hash,
)
from casework.llm.kernels.isolation_forest import IsolationForest
from casework.llm.kernels.texts import TextBuffer, WordIndex, iter_chunks
from casework.llm.shuffles import Batches
from casework.sources.scratch import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_punctuation",
    "n_doubled_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5

# Features are rates, mostly below 1. Tree splits can fall this far outside the range observed
# in good documents.
_MARGIN = 0.15

_DAMPING_WORDS, _DAMPING_CHARACTERS = 10, 50

# Scores are rounded to this many decimals to bound the size of the calibration histogram.
_SCORE_DECIMALS = 4


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts, which are all 0 for a null or empty text.

    - ``n_words``: words.
    - ``word_chars``: code points within words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a five-word window that occurs more than once in the text.
    - ``n_upper``: letters A-Z.
    - ``n_punctuation``: non-alphanumeric ASCII characters within words.
    - ``n_doubled_words``: words equal to the preceding word.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTIC_COLUMNS))
    return select_texts(docs).mapInArrow(_count, schema)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    n_trees: int = 128,
    rows_per_tree: int = 256,
    max_training_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return ``compute_rule_statistics`` plus ``base_failed``, ``kept`` and an ``anomaly`` score.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and
    empty texts) or if more than ``max_repeat_percent`` of its words are repeated. Other documents
    are kept unless their score exceeds a threshold. Identical texts get identical results.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Nulls are ignored, and
    conflicting labels resolve to bad. The isolation forest is trained on a sample of at most
    ``max_training_rows`` good documents, and the threshold minimizes misclassifications over *all*
    labeled documents. Only the base rules apply unless both good and bad labeled documents pass
    them. See ``casework.llm.corpus`` for how invalid rows are handled.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats = materialize(compute_rule_statistics(docs))
    stats = stats.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )

    is_good = F.min(F.col("quality").cast("int")) > 0
    doc_labels = labels.groupBy("doc_id").agg(is_good.alias("good")).dropna()
    labeled = materialize(
        stats.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    )
    training_features = (
        _sample_by_id(labeled.filter("good"), max_training_rows, seed)
        .select(*_build_features())
        .toArrow()
    )
    forest = IsolationForest.fit(
        _to_matrix(training_features.columns), n_trees, rows_per_tree, _MARGIN, seed
    )

    @F.arrow_udf("double")
    def score(*features: pa.Array) -> pa.Array:
        return pa.array(forest.score(_to_matrix(features)).round(_SCORE_DECIMALS))

    anomaly = score(*_build_features()).alias("anomaly")
    threshold = _calibrate_threshold(labeled.select(anomaly, "good"))
    passes_filter = ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    return stats.select("*", anomaly).select(
        *stats.columns, passes_filter.alias("kept"), "anomaly"
    )


def _sample_by_id(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` rows by ID hash, prefiltering to about twice that to limit shuffling."""
    sample_key = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    candidates = df.filter(sample_key <= 2 * size / max(df.count(), 1))
    return candidates.orderBy(sample_key, "doc_id").limit(size)


def _build_features() -> list[Column]:
    """Build words per character and per-word rates of the other counts, smoothed for short texts."""
    smoothed_words = F.col("n_words") + _DAMPING_WORDS
    smoothed_chars = F.col("word_chars") + _DAMPING_CHARACTERS
    return [
        smoothed_words / smoothed_chars,
        *(F.col(name) / smoothed_words for name in STATISTIC_COLUMNS[2:]),
    ]


def _to_matrix(columns: list[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the midpoint between scores that minimizes errors. Ties favor the higher threshold."""
    net_good = F.sum(F.when(F.col("good"), 1).otherwise(-1))
    histogram = sorted(scored.groupBy("anomaly").agg(net_good).collect())
    if len(histogram) < 2:
        return 1.0
    scores, net_good_counts = np.array(histogram).T
    gains = np.cumsum(net_good_counts)
    best_index = np.flatnonzero(gains == gains.max())[-1]
    if best_index == len(scores) - 1:
        return 1.0
    return float(scores[best_index : best_index + 2].mean())


def _count(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        texts = TextBuffer(chunk["text"])
        words, data = WordIndex(texts), texts.data
        is_upper = data - ord("A") < 26
        is_alnum_or_non_ascii = (
            is_upper | (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        )
        is_char_start = data & 0xC0 != 0x80
        hashes = _salt_hashes_by_row(
            words.hashes(), np.repeat(np.arange(len(chunk)), words.counts)
        )
        counts = {
            "n_words": words.counts,
            "word_chars": texts.count(words.in_word & is_char_start),
            "n_symbols": texts.count(
                np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
            ),
            "n_dup_lines": _count_repeated_lines(words),
            "n_repeat_words": _count_repeated_words(words, hashes),
            "n_upper": texts.count(is_upper),
            "n_punctuation": texts.count(words.in_word & ~is_alnum_or_non_ascii),
            "n_doubled_words": segment_sums(~run_start_mask(hashes), words.bounds),
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **counts})


def _salt_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return hashes + mix64(rows.astype(np.uint64))


def _count_repeated_lines(words: WordIndex) -> np.ndarray:
    texts = words.texts
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.r_[0, ends[:-1] + 1]
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    _, is_representative = find_duplicates(
        _salt_hashes_by_row(hash_spans(texts.data, starts, ends), rows)
    )
    return segment_sums(~is_representative, np.searchsorted(starts, texts.bounds))


def _count_repeated_words(words: WordIndex, hashes: np.ndarray) -> np.ndarray:
    _, window_starts = words.windows(_REPEAT_WINDOW)
    window_starts = window_starts[
        find_duplicates(rolling_hash(hashes, _REPEAT_WINDOW)[window_starts])[0]
    ]
    return segment_sums(
        range_coverage_mask(
            window_starts, window_starts + _REPEAT_WINDOW, len(words.starts)
        ),
        words.bounds,
    )

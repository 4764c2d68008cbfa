import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from casework.llm.language_model import score_documents, train_language_model
from casework.llm.ngram_shards import (
    DISCOUNT,
    QUANTIZATION_STEP,
    IdLayout,
    ShardStore,
    to_bigrams,
    build_id_classes,
)
from tests.llm.samples import (
    collect_by_id,
    documents,
    lower,
    assign_doc_ids,
    make_dirty_documents,
    with_edge_case_texts,
    words_of,
)
from tests.support import rows, settings, values

END, UNSEEN = " end", " unseen"
UNIGRAM_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def tokenize(text: str | None) -> list[str]:
    return [*words_of(lower(text)), END]


def unigram_scores(train_texts: dict, texts: dict) -> dict[int, tuple]:
    counts = Counter(token for text in train_texts.values() for token in tokenize(text))
    total, scores = counts.total(), {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        scores[doc_id] = (
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            total,
            pytest.approx(score),
        )
    return scores


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram language model."""

    def __init__(self, train_texts: dict) -> None:
        self.counts = Counter(
            token for text in train_texts.values() for token in tokenize(text)
        )
        self.mass = Counter({UNSEEN: 1})
        self.after = defaultdict(Counter)
        for token, count in self.counts.items():
            self.mass[self.id_of(token)] += count + 1
        for text in train_texts.values():
            for prev2, prev1, word in self.trigrams(text):
                self.after[prev2, prev1][word] += 1
                self.after[(prev1,)][word] += 1

    def id_of(self, token: str) -> str:
        return token if token == END or self.counts[token] else UNSEEN

    def trigrams(self, text: str | None) -> zip:
        ids = [END, END, *map(self.id_of, tokenize(text))]
        return zip(ids, ids[1:], ids[2:], strict=False)

    def log_probability(self, context: tuple, word: str) -> float:
        if not context:
            return log10(self.mass[word] / self.mass.total())
        lower_order_log_prob = self.log_probability(context[1:], word)
        successors = self.after.get(context)
        if not successors:
            return lower_order_log_prob
        backoff = DISCOUNT * len(successors) / successors.total()
        if word not in successors:
            return (
                round(log10(backoff) / QUANTIZATION_STEP) * QUANTIZATION_STEP
                + lower_order_log_prob
            )
        probability = (
            successors[word] - DISCOUNT
        ) / successors.total() + backoff * 10**lower_order_log_prob
        return round(log10(probability) / QUANTIZATION_STEP) * QUANTIZATION_STEP

    def score(self, text: str | None) -> float:
        return sum(
            self.log_probability(trigram[:2], trigram[2])
            for trigram in self.trigrams(text)
        )


def markov_text(seed: int, n_words: int) -> str:
    """Generate text from a noisy Markov chain in which about a third of the words are "The"."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (
            (7 * state + rng.randrange(3)) % 50
            if rng.random() < 0.9
            else rng.randrange(3000)
        )
        words.append("The" if state % 3 == 0 else f"w{state}")
    return " ".join(words)


@pytest.mark.parametrize("rare_count", [0, 2])
def test_scores_match_reference_model(spark, tmp_path, rare_count):
    train_texts = with_edge_case_texts(
        assign_doc_ids(markov_text(seed, 2 * seed) for seed in range(80))
    )
    texts = train_texts | assign_doc_ids(
        [markov_text(500, 30_000), "the THE unseen words"], 1000
    )
    model = ReferenceModel(train_texts)
    model_dir = str(tmp_path / "model")
    n_frequent = sum(
        count > rare_count for token, count in model.counts.items() if token != END
    )
    options = {"vocabulary_size": n_frequent, "shard_tokens": 500}
    tries = train_language_model(
        make_dirty_documents(spark, train_texts), model_dir, **options
    )
    assert tries.count() > 20
    n_stored = sum(row.n_grams for row in tries.collect())
    assert n_stored == sum(map(len, model.after.values()))

    scores = score_documents(make_dirty_documents(spark, texts), model_dir)
    assert collect_by_id(scores, *UNIGRAM_COLUMNS) == unigram_scores(train_texts, texts)
    expected = {
        doc_id: (pytest.approx(model.score(text)),) for doc_id, text in texts.items()
    }
    assert collect_by_id(scores, "score") == expected
    held_out = scores.filter("doc_id = 1000").first()
    assert held_out.score > 0.9 * held_out.base_score


def test_words_outside_broadcast_vocabulary_keep_distinct_ngrams(spark, tmp_path):
    train_texts = {1: "red apple", 2: "blue sky"}
    model_dir = str(tmp_path / "model")
    tries = train_language_model(
        documents(spark, train_texts), model_dir, vocabulary_size=0
    )
    assert sum(row.n_grams for row in tries.collect()) == 12
    texts = train_texts | {3: "red sky", 4: "green apple"}
    model = ReferenceModel(train_texts)
    scores = collect_by_id(score_documents(documents(spark, texts), model_dir), "score")
    assert scores == {
        doc_id: (pytest.approx(model.score(text)),) for doc_id, text in texts.items()
    }
    assert scores[1] > scores[3]


def test_shards_distinguish_ids_that_differ_only_in_high_bits(tmp_path):
    n_ids = 1 << 40
    shards = ShardStore(
        str(tmp_path), IdLayout(build_id_classes(np.r_[1], np.r_[n_ids], n_ids))
    )
    ids = np.array([0, 1 << 21, 1 << 32, 1 << 39]) + 5
    for ngrams in to_bigrams([ids] * 3), [ids] * 3:
        shards.write(0, ngrams, np.full(4, 1000))
    assert shards.log_probabilities([ids] * 3).tolist() == [0] * 4
    assert shards.log_probabilities([ids, ids, np.roll(ids, 1)]).max() < -log10(n_ids)


def test_scoring_across_many_shards_and_document_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("casework.llm.language_model._DOCUMENTS_PER_BUCKET", 4)
    texts = assign_doc_ids(markov_text(seed, 60) for seed in range(30))
    model_dir = str(tmp_path / "model")
    assert (
        train_language_model(
            documents(spark, texts), model_dir, shard_tokens=200
        ).count()
        > 16
    )
    model = ReferenceModel(texts)
    scores = score_documents(documents(spark, texts), model_dir)
    expected = {
        doc_id: (pytest.approx(model.score(text)),) for doc_id, text in texts.items()
    }
    assert collect_by_id(scores, "score") == expected


def test_max_shard_size_stays_bounded_with_skewed_bigram(spark, tmp_path):
    """One hot bigram makes up two thirds of the tokens and is always followed by a new word."""
    for n_docs in (15, 60):
        model_dir = str(tmp_path / f"model-{n_docs}")
        train_texts = assign_doc_ids(
            " ".join(f"of the w{n}x{i}" for i in range(60)) for n in range(n_docs)
        )
        tries = train_language_model(
            documents(spark, train_texts), model_dir, shard_tokens=600
        )
        assert 400 < max(values(tries, "n_grams")) < 750

    n_successors = 60 * n_docs
    assert rows(spark.read.parquet(f"{model_dir}/splits"), "total", "kinds") == [
        (n_successors, 1),
        (n_successors, n_successors),
        (n_successors, n_successors),
    ]
    held_out_text = " ".join(
        f"of w1x{i} the w2x{i} of the of of the new" for i in range(60)
    )
    texts = train_texts | {-1: held_out_text}
    model = ReferenceModel(train_texts)
    scores = score_documents(documents(spark, texts), model_dir)
    expected = {
        doc_id: (pytest.approx(model.score(text)),) for doc_id, text in texts.items()
    }
    assert collect_by_id(scores, "score") == expected


def test_shard_is_opened_once_across_lookups(tmp_path, monkeypatch):
    shards = ShardStore(
        str(tmp_path), IdLayout(build_id_classes(np.r_[1], np.r_[9], 100))
    )
    ngrams = [np.arange(9)] * 2
    opened_paths = []
    original_memory_map = pa.memory_map
    shards.write(0, ngrams, np.full(9, 1000))
    monkeypatch.setattr(
        pa,
        "memory_map",
        lambda path: opened_paths.append(path) or original_memory_map(path),
    )
    assert [shards.log_probabilities(ngrams).sum() for _ in range(3)] == [0] * 3
    assert len(opened_paths) == 1


def test_supports_model_path_that_only_spark_can_resolve(spark, tmp_path):
    texts = {1: markov_text(1, 50)}
    model_dir = "viewfs://models/all/modèle one"
    with settings(spark, {"fs.viewfs.mounttable.models.link./all": tmp_path.as_uri()}):
        train_language_model(documents(spark, texts), model_dir)
        scores = score_documents(documents(spark, texts), model_dir)
    assert collect_by_id(scores, "score") == {
        1: (pytest.approx(ReferenceModel(texts).score(texts[1])),)
    }


def test_model_trained_on_empty_corpus_treats_all_words_as_unknown(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    train_language_model(documents(spark, {}), model_dir)
    scores = score_documents(documents(spark, {1: "two words"}), model_dir)
    assert scores.collect() == [(1, 3, 0, 0, 0, pytest.approx(log10(1 / 8)))]

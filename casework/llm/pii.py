"""PII detection using weak supervision.

Regex patterns generate candidate spans and labeling functions vote on them. Spark counts each
combination of votes and features across the corpus. From those counts, expectation-maximization
estimates each labeler's accuracy, and the resulting soft labels train a logistic regression span
classifier, which is applied as a column expression. No Python runs on the executors.
"""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.corpus import group_spans_by_document, select_texts
from casework.llm.kernels.weak_supervision import fit_label_model, fit_logistic
from casework.llm.pii_labelers import (
    CANDIDATE_PATTERNS,
    is_valid,
    build_labeler_votes,
    build_span_features,
)
from casework.sources.scratch import materialize

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 2


@dataclass(frozen=True)
class SpanModel:
    """The estimated accuracy of each labeler, and the classifier's weight for each column."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def confidence(self) -> Column:
        """Return the probability that a row from ``find_labeled_candidates`` is PII."""
        return 1 / (
            1
            + F.exp(-sum(F.col(name) * weight for name, weight in self.weights.items()))
        )


def find_personal_data(docs: DataFrame, min_confidence: float = 0.7) -> DataFrame:
    """Find PII spans: ``doc_id``, ``kind``, ``start``, ``end``, ``base`` and ``confidence``.

    Offsets are zero-based code points, and ``end`` is exclusive. *Base* spans are the email and IP
    addresses, card numbers and international phone numbers that pass strict validation. They are
    always reported, even when spans of different kinds overlap. The classifier adds other
    candidates that reach ``min_confidence``, unless they overlap a base span or an accepted
    candidate that starts earlier; for equal starts, the longer span takes precedence.

    Null and empty texts have no spans. See ``casework.llm.corpus`` for how malformed rows are
    handled.
    """
    candidates = materialize(find_labeled_candidates(docs))
    scored = candidates.withColumn(
        "confidence", fit_span_model(candidates).confidence()
    )
    accepted = scored.filter(F.col("base") | (F.col("confidence") >= min_confidence))

    sort_keys = [F.col("start"), ~F.col("base"), -F.col("end"), F.col("finder")]
    preceding_window, following_window = (
        Window.partitionBy("doc_id")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys in (sort_keys, [key.desc() for key in sort_keys])
    )
    has_overlap = (F.max("end").over(preceding_window) > F.col("start")) | (
        F.min(F.when(F.col("base"), F.col("start"))).over(following_window)
        < F.col("end")
    )
    return (
        accepted.withColumn("stays", F.col("base") | ~has_overlap.eqNullSafe(True))
        .filter("stays")
        .select("doc_id", "kind", "start", "end", "base", "confidence")
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span replaced by a placeholder such as ``[email]``.

    Overlapping spans produce adjacent placeholders. A null text becomes empty. Runtime is linear
    in the text length, regardless of the number of spans.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("reached", F.zeroifnull(max_prev_end))
    docs_with_spans = select_texts(docs).join(
        group_spans_by_document(spans, "kind", "reached"), "doc_id", "left"
    )

    def replace_spans(characters: Column) -> Column:
        def render_gap_and_placeholder(span: Column) -> Column:
            first_idx = span["reached"].cast("int")
            last_idx = span["start"].cast("int") - 1
            indices = F.when(first_idx <= last_idx, F.sequence(first_idx, last_idx))
            gap = F.transform(indices, lambda idx: F.get(characters, idx))
            return F.concat_ws("", gap, F.lit("["), span["kind"], F.lit("]"))

        tail = F.substr("text", F.array_max("spans.end") + 1)
        return F.concat_ws("", F.transform("spans", render_gap_and_placeholder), tail)

    # Each substring call scans from the start of the text, so split into characters once instead.
    redacted = F.transform(F.array(F.split("text", "")), replace_spans)[0]
    redacted = F.when(F.isnotnull("spans"), redacted).otherwise(F.col("text"))
    return docs_with_spans.select("doc_id", redacted.alias("text"))


def find_labeled_candidates(docs: DataFrame) -> DataFrame:
    """Return every pattern match with its offsets, ``base`` flag, and vote and feature columns."""
    text = F.col("text")

    def extract_matches(index: int) -> Column:
        spec = CANDIDATE_PATTERNS[index]
        values = F.regexp_extract_all(text, F.lit(spec.pattern), 0)
        if spec.hints:
            values = F.when(F.arrays_overlap("hints", F.lit(list(spec.hints))), values)
        return F.struct(
            F.lit(index).alias("finder"),
            F.lit(spec.kind).alias("kind"),
            F.lit(spec.base).alias("strict"),
            F.lit(spec.pattern).alias("pattern"),
            values.alias("values"),
        )

    hint_chars = re.escape(
        "".join(sorted({hint for spec in CANDIDATE_PATTERNS for hint in spec.hints}))
    )
    hints = F.array_distinct(F.regexp_extract_all(text, F.lit(f"[{hint_chars}]"), 0))
    matches = (
        select_texts(docs)
        .withColumn("hints", hints)
        .select(
            "doc_id",
            "text",
            F.inline(F.array(*map(extract_matches, range(len(CANDIDATE_PATTERNS))))),
        )
        .filter(F.size("values") > 0)
        .withColumn("gaps", F.split(text, F.col("pattern"), -1))
    )
    # Spark's regex functions do not return match offsets, so derive them from the lengths of the
    # matches and the gaps between them. The gaps also provide each match's context.
    matches_with_context = F.arrays_zip(
        F.col("values").alias("value"),
        F.transform("gaps", lambda gap: F.length(gap)).alias("skipped"),
        F.transform("gaps", lambda gap: F.right(gap, F.lit(_CHARACTERS_BEFORE))).alias(
            "before"
        ),
        F.transform(
            F.slice("gaps", 2, F.size("values")),
            lambda gap: F.left(gap, F.lit(_CHARACTERS_AFTER)),
        ).alias("after"),
    )
    candidates = (
        matches.select(
            "doc_id", "finder", "kind", "strict", F.posexplode(matches_with_context)
        )
        .select("doc_id", "finder", "kind", "strict", "pos", "col.*")
        .filter(F.col("value").isNotNull())
    )
    cumulative_window = Window.partitionBy("doc_id", "finder").orderBy("pos")
    end_offset = F.sum(F.col("skipped") + F.length("value")).over(cumulative_window)
    with_offsets = candidates.withColumns(
        {"end": end_offset, "digits": F.regexp_replace("value", "[^0-9]", "")}
    )
    return with_offsets.select(
        "doc_id",
        "finder",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        (F.col("strict") & is_valid()).alias("base"),
        *(
            column.alias(name)
            for name, column in (build_labeler_votes() | build_span_features()).items()
        ),
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and span classifier on the output of ``find_labeled_candidates``.

    Only the count of each combination of votes and features is collected to the driver. There are
    at most 3^5 * 7 * 2^5 combinations, regardless of the corpus size.
    """
    vote_columns = list(build_labeler_votes())
    columns = [*vote_columns, *build_span_features()]
    combinations = np.array(candidates.groupBy(*columns).count().collect(), float)
    combinations = np.unique(combinations.reshape(-1, len(columns) + 1), axis=0)
    features = combinations[:, :-1]
    counts = combinations[:, -1]
    reliabilities, soft_labels = fit_label_model(
        features[:, : len(vote_columns)], counts
    )
    weights = fit_logistic(features, soft_labels, counts)
    return SpanModel(
        dict(zip(vote_columns, reliabilities.tolist(), strict=True)),
        dict(zip(columns, weights.tolist(), strict=True)),
    )

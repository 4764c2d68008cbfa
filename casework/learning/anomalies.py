"""Frequency-based anomaly scoring for chains of custody."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.analytics.custody import get_annotated_transfers
from casework.functions.custody import TRANSFER_ORDER_COLUMNS, seconds_between
from casework.model.vocabulary import TRANSFER_REASONS
from casework.operators.joins import join_aggregate
from casework.operators.ordered import previous_row, with_window_measures
from casework.sources.database import CaseDatabase, Source, open_database
from casework.sources.scratch import checkpoint

# Wait time, signature count and signer experience use uncapped log-scale buckets, which keeps the
# cardinality of feature combinations low regardless of the size of the custody log.
_FEATURE_COLUMNS = [
    "previous_reason",
    "reason",
    "wait_class",
    "quarter_of_day",
    "signatures",
    "practice",
]

# Sentinel previous_reason for the first transfer in a chain.
_COLLECTION_REASON = -1

_SCORE_COMPONENTS = ("order", "timing", "handlers")


def unusual_custody_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Score each item's custody chain for order, timing and handler anomalies, highest first.

    Baseline frequencies come from the custody log itself: transitions between reasons, wait times,
    time of day, number of signers and signer experience. A transfer's surprisal is -log2 of the
    relative frequency. Each chain takes its maximum surprisal per component, so that one anomalous
    transfer is not diluted by many normal ones, and ``anomaly_score`` is the sum of the three.
    ``main_aspect`` and ``oddest_custody_id`` point auditors to the highest-scoring component and
    transfer. Items without transfers are excluded.
    """
    features_df = checkpoint(_build_transfer_features(open_database(spark, source)))
    score_cols = [f"{component}_bits" for component in _SCORE_COMPONENTS]
    total_score = F.expr(" + ".join(score_cols))
    component_scores = (
        F.struct(
            F.col(f"{component}_bits").alias("bits"), F.lit(component).alias("aspect")
        )
        for component in _SCORE_COMPONENTS
    )
    return (
        features_df.join(_compute_surprisal(features_df), _FEATURE_COLUMNS)
        .groupBy("evidence_id", "case_id")
        .agg(
            F.count("*").alias("transfer_count"),
            *(F.max(score_col).alias(score_col) for score_col in score_cols),
            F.max_by("custody_id", F.struct(total_score, "custody_id")).alias(
                "oddest_custody_id"
            ),
        )
        .withColumn("main_aspect", F.greatest(*component_scores)["aspect"])
        .withColumn("anomaly_score", F.round(total_score, 4))
        .orderBy(F.desc("anomaly_score"), "evidence_id")
    )


def _build_transfer_features(db: CaseDatabase) -> DataFrame:
    """Build features for each transfer of a known item. Chains start at the collection date."""
    # Encode each reason as its 1-based position in the list, and unknown reasons as 0.
    known_reasons = F.lit([reason.lower() for reason in TRANSFER_REASONS])
    reason_index = F.array_position(known_reasons, F.lower("transfer_reason")).alias(
        "reason"
    )
    transfers_df = get_annotated_transfers(
        db, _build_signer_features(db), "scanned_at", reason_index
    )
    transfers_df = transfers_df.fillna(0, ["signatures", "practice"])
    wait_start = F.coalesce(
        "before.scanned_at", F.col("collection_date").cast("timestamp_ntz")
    )
    return (
        with_window_measures(
            transfers_df,
            "evidence_id",
            TRANSFER_ORDER_COLUMNS,
            before=previous_row("reason", "scanned_at"),
        )
        .join(db.relation("evidence_items"), "evidence_id")
        .withColumn("since", wait_start)
        .select(
            "evidence_id",
            "case_id",
            "custody_id",
            F.coalesce("before.reason", F.lit(_COLLECTION_REASON)).alias(
                "previous_reason"
            ),
            "reason",
            _bucketize_wait_time(seconds_between("since", "scanned_at")).alias(
                "wait_class"
            ),
            F.floor(F.hour("scanned_at") / 6).alias("quarter_of_day"),
            "signatures",
            "practice",
        )
    )


def _build_signer_features(db: CaseDatabase) -> DataFrame:
    """Compute each transfer's signature count bucket and minimum signer experience bucket.

    The ``signatures`` buckets are 1, 2, 3-4, 5-8, and so on. The experience bucket, ``practice``,
    increases by one each time a person's total signature count quadruples.
    """
    signatures_df = db.relation("part_of")
    experience_bucket = F.floor(F.log2(F.count("*")) / 2)
    experience_df = signatures_df.groupBy("personnel_id").agg(
        experience_bucket.alias("practice")
    )
    return (
        join_aggregate(signatures_df, experience_df, "personnel_id")
        .groupBy("custody_id")
        .agg(
            F.length(F.bin(2 * F.count("*") - 1)).alias("signatures"),
            F.min("practice").alias("practice"),
        )
    )


def _bucketize_wait_time(seconds: Column) -> Column:
    """Bucket a wait time as floor(log2(1 + hours)): 0 if under an hour, and -1 if negative."""
    bucket = F.floor(F.log2(1 + seconds.cast("double") / 3600))
    return F.when(seconds < 0, -1).otherwise(bucket)


def _compute_surprisal(features_df: DataFrame) -> DataFrame:
    """Compute each score component's surprisal, in bits, for every observed feature combination."""

    def count_by(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*partition_cols))

    def surprisal(total: Column, occurrences: Column) -> Column:
        return F.round(F.log2(total / occurrences), 4)

    counts_df = features_df.groupBy(*_FEATURE_COLUMNS).count()
    # The denominator includes transfers with no successor, so continuing after a reason that
    # usually ends a chain gets a high surprisal.
    reason_totals_df = (
        counts_df.groupBy("reason")
        .agg(F.sum("count"))
        .toDF("previous_reason", "reached")
    )
    outgoing_count = count_by("previous_reason")
    surprisal_cols = {
        "order_bits": surprisal(
            F.coalesce("reached", outgoing_count), count_by("previous_reason", "reason")
        ),
        "timing_bits": surprisal(
            outgoing_count, count_by("previous_reason", "wait_class", "quarter_of_day")
        ),
        "handlers_bits": surprisal(
            count_by("reason"), count_by("reason", "signatures", "practice")
        ),
    }
    counts_df = counts_df.join(reason_totals_df, "previous_reason", "left")
    return counts_df.withColumns(surprisal_cols).select(
        *_FEATURE_COLUMNS, *surprisal_cols
    )

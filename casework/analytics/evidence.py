"""Reports on evidence items and their lab analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.text import lowercase_column, is_in_ignore_case
from casework.operators.joins import semi_join, anti_join
from casework.sources.database import CaseDatabase, Source, open_database

_BLOOD_TYPING = "Blood typing"
_FINGERPRINTING = "Fingerprint comparison"


def same_type_evidence_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count ordered pairs of distinct items per case and evidence type.

    The count is computed as n(n - 1) for n items, which avoids a self-join.
    """
    items = open_database(spark, source).relation("evidence_items")
    n = F.count("*")
    return (
        items.groupBy("case_id", lowercase_column("evidence_type"))
        .agg((n * (n - 1)).alias("same_type_count"))
        .filter(F.col("same_type_count") > 0)
    )


def cases_fully_analyzed(
    spark: SparkSession, source: Source, max_clearance: int = 1
) -> DataFrame:
    """Return cases whose items were all analysed, with no analyst above ``max_clearance``.

    An analysis must match on both ``evidence_id`` and ``case_id``. Cases without items qualify,
    and an unknown analyst or clearance level does not disqualify a case.
    """
    db = open_database(spark, source)
    clearances = db.relation("personnel").select("personnel_id", "clearance_lvl")
    qualifying_items = (
        db.relation("lab_analysis")
        .join(clearances, "personnel_id", "left")
        .groupBy("evidence_id", "case_id")
        .agg(
            F.count_if(F.col("clearance_lvl") > max_clearance).alias("above_clearance")
        )
        .filter(F.col("above_clearance") == 0)
    )
    unmatched_items = db.relation("evidence_items").join(
        qualifying_items, ["evidence_id", "case_id"], "left_anti"
    )
    return anti_join(
        db.relation("case_record").select("case_id"), unmatched_items, "case_id"
    )


def bio_evidence_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return the case ID of each blood-typed biological sample, one row per sample.

    The fingerprint check is uncorrelated: if any item has a fingerprint comparison, every sample
    qualifies. ``bio_evidence_tested`` is stricter and checks only each sample's own analyses.
    """
    db = open_database(spark, source)
    analyses = db.relation("lab_analysis")
    fingerprint_analysis_exists = analyses.filter(
        is_in_ignore_case("technique_used", _FINGERPRINTING)
    ).exists()
    blood_typed_items = (
        analyses.filter(is_in_ignore_case("technique_used", _BLOOD_TYPING))
        .groupBy("evidence_id")
        .agg(F.lit(True).alias("blood_typed"))
    )
    return (
        _get_biological_samples(db)
        .join(blood_typed_items, "evidence_id", "left")
        .filter(F.col("blood_typed") | fingerprint_analysis_exists)
        .select("case_id")
    )


def bio_evidence_tested(spark: SparkSession, source: Source) -> DataFrame:
    """The biological samples that themselves had blood typing or a fingerprint comparison."""
    db = open_database(spark, source)
    matches_technique = is_in_ignore_case(
        "technique_used", _BLOOD_TYPING, _FINGERPRINTING
    )
    matching_analyses = db.relation("lab_analysis").filter(matches_technique)
    return semi_join(_get_biological_samples(db), matching_analyses, "evidence_id")


def lab_backlog_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count items collected, first analysed and still in the backlog per evidence type and month.

    An analysis date earlier than the item's collection date is clamped to the collection date.
    """
    db = open_database(spark, source)
    first_analyses = (
        db.relation("lab_analysis")
        .groupBy("evidence_id")
        .agg(F.min("analysis_date").alias("analysed_on"))
    )
    completion_date = F.when(
        F.isnotnull("analysed_on"), F.greatest("analysed_on", "collection_date")
    )
    collection_event = F.struct(
        F.col("collection_date").alias("day"), F.lit(None).alias("wait")
    )
    analysis_event = F.struct(
        completion_date.alias("day"),
        F.datediff(completion_date, "collection_date").alias("wait"),
    )
    monthly_stats = (
        db.relation("evidence_items")
        .join(first_analyses, "evidence_id", "left")
        .select(
            lowercase_column("evidence_type"),
            F.inline(F.array(collection_event, analysis_event)),
        )
        .filter(F.isnotnull("day"))
        .groupBy("evidence_type", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count_if(F.isnull("wait")).alias("collected"),
            F.count("wait").alias("analysed"),
            F.avg("wait").alias("avg_wait_days"),
        )
    )
    # After aggregation each evidence type has one row per month, so window partitions are small.
    cumulative_window = Window.partitionBy("evidence_type").orderBy("month_start")
    backlog = (
        F.sum(F.col("collected") - F.col("analysed"))
        .over(cumulative_window)
        .alias("backlog")
    )
    return monthly_stats.select(
        "evidence_type",
        "month_start",
        "collected",
        "analysed",
        backlog,
        "avg_wait_days",
    )


def _get_biological_samples(db: CaseDatabase) -> DataFrame:
    samples = db.relation("evidence_items").filter(
        is_in_ignore_case("evidence_type", "biological sample")
    )
    return samples.select("evidence_id", "case_id")

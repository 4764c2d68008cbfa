"""Reports on case status, crime types, duration and related records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import (
    crime_labels,
    days_to_close,
    derive_status,
    has_status,
)
from casework.functions.staff import is_active
from casework.functions.text import is_in_ignore_case
from casework.model.exports import EXPORT_DATE
from casework.model.vocabulary import CLOSED, OPEN
from casework.operators.grouping import union_all
from casework.operators.joins import anti_join
from casework.sources.database import Source, open_database


def case_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return every case with its status derived from its open and close dates."""
    return open_database(spark, source).relation("case_record")


def open_cases_by_crime(
    spark: SparkSession,
    source: Source,
    crimes: Sequence[str] = ("robbery", "assault", "burglary"),
) -> DataFrame:
    """Return Open cases that involve any of ``crimes``, one row per case and matching crime."""
    cases = open_database(spark, source).labelled_cases()
    return (
        cases.filter(has_status(OPEN))
        .select("case_id", derive_status(), "crime_type")
        .filter(is_in_ignore_case("crime_type", *crimes))
        .orderBy("case_id", "crime_type")
    )


def closure_time_by_crime(spark: SparkSession, source: Source) -> DataFrame:
    """Return the Closed case count and average days to close per crime type, slowest first.

    A case with multiple crime types is counted once for each.
    """
    cases = open_database(spark, source).labelled_cases()
    avg_days = F.sum("days").cast("decimal(19, 0)") / F.count("*")
    return (
        cases.filter(has_status(CLOSED))
        .select("crime_type", days_to_close().alias("days"))
        .groupBy("crime_type")
        .agg(
            F.count("*").alias("total_cases"),
            avg_days.cast("decimal(14, 4)").alias("avg_days_to_close"),
        )
        .orderBy(F.desc("avg_days_to_close"), "crime_type")
    )


def frequent_open_crimes(
    spark: SparkSession, source: Source, more_than: int = 3
) -> DataFrame:
    """Return crime types with more than ``more_than`` Open cases."""
    cases = open_database(spark, source).labelled_cases()
    return (
        cases.filter(has_status(OPEN))
        .groupBy("crime_type")
        .agg(F.count("*").alias("number_of_cases"))
        .filter(F.col("number_of_cases") > more_than)
    )


def long_running_cases(
    spark: SparkSession, source: Source, as_of: date = EXPORT_DATE, min_days: int = 30
) -> DataFrame:
    """Return cases lasting at least ``min_days``, using ``as_of`` when the close date is null."""
    cases = open_database(spark, source).relation("case_record")
    working_time = F.datediff(F.coalesce("close_date", F.lit(as_of)), "open_date")
    return cases.filter(working_time >= min_days).select(
        "case_id", "case_status", working_time.alias("working_time")
    )


def long_cases_with_transfers(
    spark: SparkSession, source: Source, min_days: int = 30, more_than: int = 1
) -> DataFrame:
    """Return cases that took at least ``min_days`` to close and exceed ``more_than`` transfers."""
    db = open_database(spark, source)
    long_cases = db.relation("case_record").filter(days_to_close() >= min_days)
    high_transfer_cases = (
        db.transfers("case_id")
        .groupBy("case_id")
        .count()
        .filter(F.col("count") > more_than)
    )
    return long_cases.join(high_transfer_cases, "case_id", "left_semi").select(
        "case_id"
    )


def cases_without_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Return cases that have no evidence items."""
    db = open_database(spark, source)
    return anti_join(
        db.relation("case_record"), db.relation("evidence_items"), "case_id"
    )


def closed_case_resources(spark: SparkSession, source: Source) -> DataFrame:
    """Count the evidence items and currently employed handlers of each Closed case."""
    db = open_database(spark, source)
    active_personnel = db.relation("personnel").filter(is_active())
    active_handlers = db.relation("handle").join(
        active_personnel, "personnel_id", "left_semi"
    )

    def count_by_case(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("case_id").agg(F.count("*").alias(count_column))

    return (
        db.relation("case_record")
        .filter(has_status(CLOSED))
        .select("case_id")
        .join(
            count_by_case(db.relation("evidence_items"), "nb_of_evidence_items"),
            "case_id",
            "left",
        )
        .join(
            count_by_case(active_handlers, "nb_of_working_personnel"), "case_id", "left"
        )
        .fillna(0)
    )


def case_activity_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Combine warrants, events and evidence collections into one timeline per case.

    Rows are deduplicated by case, activity type, description and date.
    """
    db = open_database(spark, source)

    def select_activities(
        relation: str, label: str, type_column: str, date_column: str
    ) -> DataFrame:
        return db.relation(relation).select(
            "case_id",
            F.lit(label).alias("activity_type"),
            F.lower(type_column).alias("description"),
            F.col(date_column).alias("activity_date"),
        )

    activities = union_all(
        [
            select_activities(
                "warrant", "Warrant Issued", "warrant_type", "issue_date"
            ),
            select_activities("case_event", "Case Event", "event_type", "event_date"),
            select_activities(
                "evidence_items",
                "Evidence Collected",
                "evidence_type",
                "collection_date",
            ),
        ]
    )
    return activities.distinct().orderBy(
        "case_id", "activity_date", "activity_type", "description"
    )


def case_dossier(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per case with its status, crimes, related record counts and last activity.

    The six record types are unioned and counted in a single aggregation. This avoids join
    fan-out, and partial aggregation reduces very large cases before the shuffle.
    """
    db = open_database(spark, source)
    count_sources = {
        "warrant_count": (db.relation("warrant"), F.col("issue_date")),
        "event_count": (db.relation("case_event"), F.col("event_date")),
        "item_count": (db.relation("evidence_items"), F.col("collection_date")),
        "analysis_count": (db.relation("lab_analysis"), F.col("analysis_date")),
        "transfer_count": (
            db.transfers("case_id", "scanned_at"),
            F.to_date("scanned_at"),
        ),
        "handler_count": (db.relation("handle"), F.lit(None)),
    }
    related_records = union_all(
        df.select("case_id", F.lit(metric).alias("kind"), activity_date.alias("day"))
        for metric, (df, activity_date) in count_sources.items()
    )
    totals = related_records.groupBy("case_id").agg(
        *(
            F.count_if(F.col("kind") == metric).alias(metric)
            for metric in count_sources
        ),
        F.max("day").alias("last_activity"),
    )
    cases = db.table("case_record").withColumn("labels", F.sort_array(crime_labels()))
    return cases.join(totals, "case_id", "left").select(
        "case_id",
        derive_status(),
        F.when(F.size("labels") > 0, F.array_join("labels", "; ")).alias("crimes"),
        *(F.coalesce(metric, F.lit(0)).alias(metric) for metric in count_sources),
        "last_activity",
    )

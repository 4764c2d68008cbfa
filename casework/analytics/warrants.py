"""Reports on warrants, the judges who sign them and the evidence that they cover."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.text import lowercase_column
from casework.operators.grouping import union_all
from casework.operators.ordered import running_max, running_sum, with_window_measures
from casework.sources.database import Source, open_database

# Sort order for same-day events, so a warrant's issue and expiry dates are both inclusive.
_ISSUED, _COLLECTED, _EXPIRED = range(3)


def search_arrest_warrants(
    spark: SparkSession,
    source: Source,
    patterns: Sequence[str] = ("%search%", "%arrest%"),
) -> DataFrame:
    """Return warrants whose type matches any ILIKE pattern, with their cases, oldest first."""
    db = open_database(spark, source)
    matches_pattern = reduce(
        or_, map(F.col("warrant_type").ilike, patterns), F.lit(False)
    )
    return (
        db.relation("warrant")
        .filter(matches_pattern)
        .join(db.relation("case_record"), "case_id")
        .select(
            "issue_date",
            "exp_date",
            "case_id",
            "open_date",
            "warrant_id",
            "warrant_type",
            "case_status",
        )
        .orderBy("issue_date", "warrant_id")
    )


def above_average_warrant_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return cases whose warrant count exceeds the average among cases with warrants."""
    db = open_database(spark, source)
    warrant_counts = (
        db.relation("warrant")
        .filter(F.isnotnull("case_id"))
        .groupBy("case_id")
        .agg(F.count("*").alias("total_warrants"))
    )
    # Integer division is safe: an integer exceeds the average if and only if it exceeds its floor.
    floored_avg = warrant_counts.agg(
        F.expr("sum(total_warrants) div count(*)")
    ).scalar()
    return (
        warrant_counts.filter(F.col("total_warrants") > floored_avg)
        .join(db.relation("case_record"), "case_id")
        .select("case_id", "case_status", "total_warrants")
    )


def warrant_participants(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the distinct counts of employees and judges who handled warrants."""
    links = open_database(spark, source).relation("handled_by", repeats=True)
    return links.agg(
        F.count_distinct("personnel_id").alias("number_of_personnel"),
        F.count_distinct("judge_id").alias("number_of_judges"),
    )


def judge_warrant_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count each judge's warrants, cases and officers, and rank by warrant count within role."""
    db = open_database(spark, source)
    workload = (
        db.relation("handled_by")
        .join(db.relation("warrant"), "warrant_id")
        .groupBy("judge_id")
        .agg(
            F.count_distinct("warrant_id").alias("warrant_count"),
            F.count_distinct("case_id").alias("case_count"),
            F.count_distinct("personnel_id").alias("personnel_count"),
        )
    )
    judges = (
        db.relation("judge")
        .select("judge_id", "jname", lowercase_column("jrole"))
        .join(workload, "judge_id", "left")
        .fillna(0, ["warrant_count", "case_count", "personnel_count"])
    )
    # The judge table is small and does not grow with case volume, so window partitions stay small.
    role_window = Window.partitionBy("jrole").orderBy(F.desc("warrant_count"))
    return judges.withColumn("role_rank", F.rank().over(role_window))


def evidence_after_warrant(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first warrant date and first strictly later collection date per case and crime."""
    db = open_database(spark, source)
    first_warrants = (
        db.relation("warrant")
        .groupBy("case_id")
        .agg(F.min("issue_date").alias("first_warrant_date"))
    )
    # Deduplicate before the join so each case has at most one row per day, whatever its item count.
    collection_dates = (
        db.relation("evidence_items").select("case_id", "collection_date").distinct()
    )
    first_dates = (
        collection_dates.join(first_warrants, "case_id")
        .filter(F.col("collection_date") > F.col("first_warrant_date"))
        .groupBy("case_id", "first_warrant_date")
        .agg(F.min("collection_date").alias("first_evidence_date"))
    )
    return (
        db.labelled_cases()
        .join(first_dates, "case_id")
        .select("case_id", "crime_type", "first_warrant_date", "first_evidence_date")
        .orderBy("case_id", "crime_type")
    )


def evidence_warrant_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the case's active warrant count and latest issued warrant as of each item's collection.

    A range join of items to warrants would be quadratic for large cases. Instead, a sweep-line
    pass keeps a running count over each case's issue, collection and expiry events in date order.
    """
    db = open_database(spark, source)
    warrants = db.relation("warrant")
    has_valid_date_range = F.col("exp_date") >= F.col("issue_date")

    def select_events(
        df: DataFrame, date_column: str, event_type: int, id_column: str, delta: object
    ) -> DataFrame:
        columns = (
            "case_id",
            date_column,
            F.lit(event_type),
            id_column,
            F.lit(delta).cast("int"),
        )
        return df.select(*columns).toDF("case_id", "day", "step", "id", "change")

    timeline = union_all(
        [
            select_events(
                warrants, "issue_date", _ISSUED, "warrant_id", has_valid_date_range
            ),
            select_events(
                db.relation("evidence_items"),
                "collection_date",
                _COLLECTED,
                "evidence_id",
                0,
            ),
            select_events(
                warrants.filter(has_valid_date_range),
                "exp_date",
                _EXPIRED,
                "warrant_id",
                -1,
            ),
        ]
    )
    timeline_with_coverage = with_window_measures(
        timeline,
        "case_id",
        ["day", "step", "id"],
        warrants_in_force=running_sum(F.col("change")),
        last_issue=running_max(F.when(F.col("step") == _ISSUED, F.struct("day", "id"))),
    )
    return timeline_with_coverage.filter(F.col("step") == _COLLECTED).select(
        F.col("id").alias("evidence_id"),
        "case_id",
        "warrants_in_force",
        F.col("last_issue.id").alias("latest_warrant_id"),
    )

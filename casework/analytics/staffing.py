"""Reports on employees and departments: assignments, workload and performance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.analytics.custody import get_item_transfers
from casework.functions.cases import has_status
from casework.functions.staff import has_role, is_active
from casework.functions.text import lowercase_column
from casework.model.exports import EXPORT_DATE, RECORDS_START
from casework.model.vocabulary import CLOSED, OPEN
from casework.operators.grouping import relational_divide
from casework.operators.joins import join_aggregate, semi_join, anti_join
from casework.sources.database import Source, open_database


def open_case_handlers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the employees assigned to each Open case."""
    db = open_database(spark, source)
    open_cases = db.relation("case_record").filter(has_status(OPEN))
    assignments = db.relation("handle").join(open_cases, "case_id", "left_semi")
    return assignments.select("case_id", "personnel_id")


def multi_case_handlers(
    spark: SparkSession, source: Source, more_than: int = 1
) -> DataFrame:
    """Return employees assigned to more than ``more_than`` Open cases."""
    return (
        open_case_handlers(spark, source)
        .groupBy("personnel_id")
        .agg(F.count("*").alias("count_of_cases"))
        .filter(F.col("count_of_cases") > more_than)
    )


def active_analysts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the forensic analysts who are currently employed."""
    personnel = open_database(spark, source).table("personnel")
    analysts = personnel.filter(has_role("forensic_analyst") & is_active())
    return analysts.select("personnel_id", "p_name")


def handled_all_evidence_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees who have signed for an item of every recorded evidence type."""
    db = open_database(spark, source)
    items = db.relation("evidence_items").select(
        "evidence_id", lowercase_column("evidence_type")
    )
    transfers_with_type = get_item_transfers(db).join(items, "evidence_id")
    return relational_divide(
        db.relation("personnel").select("personnel_id", "p_name", "p_role"),
        pairs=db.relation("part_of").join(transfers_with_type, "custody_id"),
        required=items.select("evidence_type"),
        on="personnel_id",
    )


def high_achievers_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees per department whose closed cases reached its average in at least one year.

    Each yearly average includes only employees who closed a case in that year.
    """
    db = open_database(spark, source)
    closed_cases = (
        db.relation("case_record")
        .filter(has_status(CLOSED))
        .select("case_id", F.year("close_date").alias("year"))
    )
    closure_counts = (
        db.relation("handle")
        .join(closed_cases, "case_id")
        .groupBy("personnel_id", "year")
        .agg(F.count("*").alias("closed"))
        .join(db.relation("personnel").select("personnel_id", "did"), "personnel_id")
    )
    department_totals = closure_counts.groupBy("did", "year").agg(
        F.sum("closed").alias("closed_by_all"), F.count("*").alias("people")
    )
    return (
        join_aggregate(closure_counts, department_totals, ["did", "year"])
        .filter(F.col("closed") * F.col("people") >= F.col("closed_by_all"))
        .groupBy("did")
        .agg(F.count_distinct("personnel_id").alias("nb_of_high_achieving_personnel"))
        .join(db.relation("department"), "did")
        .select("did", "dname", "nb_of_high_achieving_personnel")
    )


def former_staff_without_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return former employees who never participated in a case with events, sorted by department."""
    db = open_database(spark, source)
    former_staff = db.relation("personnel").filter(~is_active())
    links = db.links("participate", "case_id").join(
        former_staff, "personnel_id", "left_semi"
    )
    links_with_events = semi_join(links, db.relation("case_event"), "case_id")
    return (
        anti_join(former_staff, links_with_events, "personnel_id")
        .join(db.relation("department"), "did")
        .select("personnel_id", "p_name", "dname")
        .orderBy(F.lower("dname"), "personnel_id")
    )


def department_open_caseload(
    spark: SparkSession,
    source: Source,
    first_month: date = RECORDS_START,
    last_month: date = EXPORT_DATE,
    aged_days: int = 30,
) -> DataFrame:
    """Count open cases, and those at least ``aged_days`` old, per department and month end.

    Cases with the same month range are aggregated before the range is exploded, so long-running
    cases do not each expand to one row per month.
    """
    db = open_database(spark, source)

    def truncate_to_month(date_column: Column | str) -> Column:
        return F.trunc(date_column, "month")

    # A case is no longer open at the end of the month in which it closes.
    last_open_month = F.add_months(truncate_to_month("close_date"), -1)
    month_ranges = (
        db.relation("case_record")
        .filter(F.isnotnull("open_date"))
        .select(
            "case_id",
            F.greatest(
                truncate_to_month("open_date"), truncate_to_month(F.lit(first_month))
            ).alias("first"),
            F.least(last_open_month, truncate_to_month(F.lit(last_month))).alias(
                "last"
            ),
            truncate_to_month(F.date_add("open_date", aged_days)).alias("aged_from"),
        )
        .filter(F.col("first") <= F.col("last"))
    )
    assignments = (
        db.relation("handle")
        .join(db.relation("personnel"), "personnel_id")
        .select("did", "case_id")
        .distinct()
    )
    aged_count = F.when(F.col("month") >= F.col("aged_from"), F.col("cases")).otherwise(
        0
    )
    return (
        assignments.join(month_ranges, "case_id")
        .groupBy("did", "first", "last", "aged_from")
        .agg(F.count("*").alias("cases"))
        .join(db.relation("department"), "did", "left_semi")
        .withColumn(
            "month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
        )
        .groupBy("did", F.last_day("month").alias("month_end"))
        .agg(F.sum("cases").alias("open_cases"), F.sum(aged_count).alias("aged_cases"))
    )

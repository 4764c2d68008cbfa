"""Consistency audits for records that satisfy the declared constraints but contradict each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.model.relations import RELATIONS
from casework.operators.grouping import union_all
from casework.sources.database import Source, open_database

# Maps each relation that has its own case_id to the parent whose case_id it should match.
_OWNER_RELATIONS = {
    "lab_analysis": "evidence_items",
    "has": "evidence_items",
    "participate": "case_event",
}


def case_mismatch_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count analyses, transfers and attendances whose case differs from their item's or event's.

    The two foreign keys of such a row are independent, so no constraint forces them to agree.
    """
    db = open_database(spark, source)

    def count_by_case_pair(name: str, owner: str) -> DataFrame:
        join_key = RELATIONS[owner].serial
        owner_cases = db.relation(owner).select(
            join_key, F.col("case_id").alias("owner_case_id")
        )
        child_counts = (
            db.relation(name)
            .groupBy(join_key, F.col("case_id").alias("booked_case_id"))
            .count()
        )
        return (
            child_counts.join(owner_cases, join_key)
            .drop(join_key)
            .withColumn("table_name", F.lit(name))
        )

    return (
        union_all(
            count_by_case_pair(name, owner) for name, owner in _OWNER_RELATIONS.items()
        )
        .filter(F.col("booked_case_id") != F.col("owner_case_id"))
        .groupBy("table_name", "owner_case_id", "booked_case_id")
        .agg(F.sum("count").alias("row_count"))
    )


def work_outside_employment(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize work dated outside the employment period, per employee and kind of work."""
    db = open_database(spark, source)

    def select_work(kind: str, df: DataFrame, date_column: str) -> DataFrame:
        columns = (
            "personnel_id",
            F.lit(kind).alias("work_kind"),
            F.to_date(date_column).alias("day"),
        )
        return df.select(*columns)

    def select_linked_work(
        kind: str, link_table: str, df: DataFrame, join_key: str, date_column: str
    ) -> DataFrame:
        return select_work(
            kind, db.links(link_table, join_key).join(df, join_key), date_column
        )

    events = db.relation("case_event")
    warrants = db.relation("warrant")
    transfers = db.transfers("scanned_at")
    all_work = union_all(
        [
            select_work("analysis", db.relation("lab_analysis"), "analysis_date"),
            select_linked_work(
                "transfer", "part_of", transfers, "custody_id", "scanned_at"
            ),
            select_linked_work(
                "event", "participate", events, "case_event_id", "event_date"
            ),
            select_linked_work(
                "warrant", "handled_by", warrants, "warrant_id", "issue_date"
            ),
        ]
    )
    return (
        all_work.join(db.relation("personnel"), "personnel_id")
        .filter(
            (F.col("day") < F.col("start_date")) | (F.col("day") > F.col("end_date"))
        )
        .groupBy("personnel_id", "work_kind")
        .agg(
            F.count("*").alias("outside_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )

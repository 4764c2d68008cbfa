"""Case status history derived from the case change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import derive_status
from casework.functions.requests import is_complete_upsert
from casework.operators.grouping import get_latest_rows, union_all
from casework.operators.ordered import (
    next_row,
    previous_row,
    running_sum,
    with_window_measures,
)
from casework.sources.database import Source, open_database
from casework.sources.scratch import checkpoint


def case_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 status history for each case, to track closures and reopenings.

    The stored row is the first version and has a null ``valid_from``; the current period has a
    null ``valid_to``. Of changes to a case with the same timestamp, the highest ID is kept.
    """
    db = open_database(spark, source)
    upserts = (
        db.table("change_requests")
        .filter(is_complete_upsert())
        .select(
            "case_id",
            F.col("requested_at").alias("valid_from"),
            "change_id",
            derive_status(),
        )
    )
    versions = union_all(
        [
            get_latest_rows(upserts, ["case_id", "valid_from"], ["change_id"]).drop(
                "change_id"
            ),
            db.relation("case_record").select("case_id", "case_status"),
        ]
    )
    versions = with_window_measures(
        versions, "case_id", ["valid_from"], before=previous_row("case_status")
    )
    is_unchanged = F.isnotnull("before") & F.equal_null(
        "case_status", "before.case_status"
    )
    periods = with_window_measures(
        checkpoint(versions.filter(~is_unchanged).drop("before")),
        "case_id",
        ["valid_from"],
        period_no=running_sum(F.lit(1)),
        after=next_row("valid_from"),
    )
    return periods.select(
        "case_id",
        F.col("period_no").cast("int"),
        "case_status",
        "valid_from",
        F.col("after.valid_from").alias("valid_to"),
    )

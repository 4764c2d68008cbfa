"""Streaming admission checks on the intake feed.

Each micro-batch is materialized to a scratch table before it is joined to the stored tables. The
join then uses adaptive query execution, which splits skewed partitions, and Spark cannot skip
reading the batch, which is what commits the streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.staff import has_role
from casework.model.exports import ROLE_ID_COLUMNS
from casework.operators.grouping import union_all
from casework.quality.guards import validate_warrants
from casework.sources.database import open_for_writing
from casework.sources.scratch import ScratchSpace
from casework.sources.snapshots import Snapshot
from casework.streaming.repeats import deduplicate_stream
from casework.streaming.runner import AVAILABLE_NOW, StreamTrigger, run_stream

ADMITTED_WARRANTS = "admitted_warrants"
REFUSED_WARRANTS = "refused_warrants"
ROLE_CONFLICTS = "role_conflicts"


def stream_warrant_admission(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Admit incoming warrants for Open cases, reject the rest, and return daily counts of both.

    Rows are appended unmodified to ``admitted_warrants`` or, with their ``reject_reason``, to
    ``refused_warrants``.
    """
    db = open_for_writing(spark, source, store)
    warrants = pace.read(spark, source, "intake_rows").filter(
        F.col("table_name") == "warrant"
    )

    def route_warrants(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        with ScratchSpace(spark) as scratch:
            validated = validate_warrants(db, scratch.table(batch_df))
            admitted = validated.filter(F.isnull("reject_reason")).drop("reject_reason")
            refused = validated.filter(F.isnotnull("reject_reason"))
            return snapshot.stage(
                append={ADMITTED_WARRANTS: admitted, REFUSED_WARRANTS: refused}
            )

    unique_warrants = deduplicate_stream(warrants, "row_id")
    snapshot = run_stream(
        db.snapshot, "warrant_admission", unique_warrants, route_warrants, pace
    )
    return (
        union_all(map(snapshot.read, (ADMITTED_WARRANTS, REFUSED_WARRANTS)))
        .groupBy(F.to_date("sent_at").alias("sent_date"))
        .agg(
            F.count_if(F.isnull("reject_reason")).alias("admitted"),
            F.count("reject_reason").alias("refused"),
        )
    )


def stream_role_conflicts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Record in ``role_conflicts`` the employees whom incoming grants would give multiple roles.

    ``conflict_at`` is the time of the earliest request at which the employee would have two roles.
    """
    db = open_for_writing(spark, source, store)
    first_request_times = (
        F.min(F.when(F.col("table_name") == role, F.col("sent_at"))).alias(role)
        for role in ROLE_ID_COLUMNS
    )
    grants = (
        pace.read(spark, source, "intake_rows")
        .filter(
            F.col("table_name").isin(*ROLE_ID_COLUMNS) & F.isnotnull("personnel_id")
        )
        .select("row_id", "personnel_id", "table_name", "sent_at")
    )
    requests = (
        deduplicate_stream(grants, "row_id")
        .groupBy("personnel_id")
        .agg(F.count("*").alias("request_count"), *first_request_times)
    )

    def upsert_conflicts(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        with ScratchSpace(spark) as scratch:
            requesters = scratch.table(batch_df).join(
                db.table("personnel"), "personnel_id"
            )
            return snapshot.upsert(
                ROLE_CONFLICTS, _find_role_conflicts(requesters), ["personnel_id"]
            )

    return run_stream(
        db.snapshot, ROLE_CONFLICTS, requests, upsert_conflicts, pace
    ).read(ROLE_CONFLICTS)


def _find_role_conflicts(requesters: DataFrame) -> DataFrame:
    """Find employees with multiple roles, given stored roles and each role's first request time."""
    # Treat a stored role as held since the employee's first request.
    first_request_at = F.least(*ROLE_ID_COLUMNS)
    held_since = (
        F.when(has_role(role), first_request_at).otherwise(F.col(role))
        for role in ROLE_ID_COLUMNS
    )
    return (
        requesters.withColumn(
            "gains", F.sort_array(F.array_compact(F.array(*held_since)))
        )
        .filter(F.size("gains") > 1)
        .select(
            "personnel_id",
            F.size("gains").alias("role_count"),
            "request_count",
            F.get("gains", 1).alias("conflict_at"),
        )
    )

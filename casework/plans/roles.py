"""Grant special roles, enforcing at most one per person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.model.exports import ROLE_ID_COLUMNS
from casework.model.intake import FEED_TARGETS
from casework.operators.grouping import union_all
from casework.plans.inserts import assign_ids, build_relation_rows
from casework.quality.guards import validate_role_requests
from casework.sources.database import Source, open_for_writing
from casework.sources.scratch import checkpoint

ROLE_REQUESTS = "role_requests"


def guard_role_exclusivity(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Grant detective, analyst and administrator roles to people with no special role yet.

    Requests are validated per row, not per batch. Accepted requests get ids and are appended to
    the role tables. Every request is returned with its ``reject_reason`` or its new ``role_id``.
    """
    db = open_for_writing(spark, source, store)
    snapshot = db.snapshot
    requests = (
        db.table("intake_rows")
        .filter(F.col("table_name").isin(*ROLE_ID_COLUMNS))
        .select("row_id", "sent_at", "table_name", "personnel_id", "did")
        .distinct()
    )
    if ROLE_REQUESTS in snapshot:
        requests = requests.join(snapshot.read(ROLE_REQUESTS), "row_id", "left_anti")

    if ROLE_REQUESTS not in snapshot or not requests.isEmpty():
        targets = [FEED_TARGETS[role] for role in ROLE_ID_COLUMNS]
        validated = checkpoint(validate_role_requests(db, requests))
        accepted = assign_ids(
            db, validated.filter(F.isnull("reject_reason")), targets, ["row_id"]
        )
        outcomes = union_all([accepted, validated.filter(F.isnotnull("reject_reason"))])
        with_log = snapshot.stage(
            db.unpublished(ROLE_ID_COLUMNS), append={ROLE_REQUESTS: outcomes}
        )
        granted = with_log.read_appended(ROLE_REQUESTS).filter(
            F.isnull("reject_reason")
        )
        snapshot = with_log.stage(
            append=build_relation_rows(granted, targets)
        ).publish()

    outcomes = snapshot.read(ROLE_REQUESTS).withColumnRenamed("assigned_id", "role_id")
    return outcomes.select(
        "row_id", "table_name", "personnel_id", "reject_reason", "role_id"
    )

"""Incremental updates to the case table from the stream of change requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import derive_status
from casework.functions.requests import CASE_VALUES, REQUEST_ORDER, is_complete_upsert
from casework.operators.grouping import get_latest_rows
from casework.plans.deletes import REMOVED_CASES
from casework.sources.database import open_for_writing
from casework.sources.scratch import ScratchSpace
from casework.sources.snapshots import TOMBSTONE_COLUMN, Snapshot
from casework.streaming.runner import AVAILABLE_NOW, StreamTrigger, run_stream


def stream_case_changes(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Merge case upserts and deletes into ``case_record``, handling out-of-order requests.

    The state holds each case's latest request, including deletes, so a stale upsert that arrives
    late cannot restore a deleted case. No other relation is modified: deleted case ids are recorded
    in ``removed_cases``, and ``cascade_delete_cases`` later deletes their dependent rows.
    """
    db = open_for_writing(spark, source, store)
    is_deletion = (F.col("change_type") == "delete_case") & F.isnotnull("case_id")
    requests = (
        pace.read(spark, source, "change_requests")
        .filter(is_deletion | is_complete_upsert())
        .select(
            "case_id", *REQUEST_ORDER, *CASE_VALUES, is_deletion.alias(TOMBSTONE_COLUMN)
        )
    )
    latest_requests = get_latest_rows(requests, ["case_id"], REQUEST_ORDER)
    changes = latest_requests.select(
        "case_id", *CASE_VALUES, derive_status(), TOMBSTONE_COLUMN
    )

    def merge_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        with ScratchSpace(spark) as scratch:
            case_updates = scratch.table(batch_df)
            removal_updates = case_updates.select(
                "case_id", (~F.col(TOMBSTONE_COLUMN)).alias(TOMBSTONE_COLUMN)
            )
            merged = snapshot.upsert("case_record", case_updates, ["case_id"])
            return merged.upsert(REMOVED_CASES, removal_updates, ["case_id"])

    initial_snapshot = db.snapshot.stage(db.unpublished(["case_record"]))
    return run_stream(
        initial_snapshot, "case_changes", changes, merge_batch, pace
    ).read("case_record")

"""Streaming jobs over the custody transfer log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.custody import (
    TRANSFER_ORDER_COLUMNS,
    derive_chain_status,
    is_lab_transfer,
)
from casework.functions.text import lowercase_column
from casework.operators.grouping import union_all
from casework.sources.snapshots import TOMBSTONE_COLUMN
from casework.streaming.repeats import deduplicate_stream
from casework.streaming.runner import AVAILABLE_NOW, StreamTrigger, upsert_stream


def stream_custody_chain_status(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each item's status, lab flag and latest transfer reason in ``chain_status``."""
    transfers = pace.read(spark, source, "chain_of_custody").filter(
        F.isnotnull("evidence_id")
    )
    chains = (
        deduplicate_stream(
            transfers.select("evidence_id", *TRANSFER_ORDER_COLUMNS, "transfer_reason"),
            "custody_id",
        )
        .groupBy("evidence_id")
        .agg(
            F.count("*").alias("custody_count"),
            F.bool_or(is_lab_transfer()).alias("sent_to_lab"),
            F.max_by("transfer_reason", F.struct(*TRANSFER_ORDER_COLUMNS)).alias(
                "last_reason"
            ),
        )
    )
    statuses = chains.select(
        "evidence_id",
        "custody_count",
        derive_chain_status("custody_count"),
        "sent_to_lab",
        "last_reason",
    )
    return upsert_stream(store, "chain_status", statuses, ["evidence_id"], pace)


def stream_daily_transfers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain total and unlinked transfer counts per day and reason in ``daily_transfers``."""
    transfers = pace.read(spark, source, "chain_of_custody").select(
        "custody_id",
        F.to_date("scanned_at").alias("scan_date"),
        lowercase_column("transfer_reason"),
        F.isnull("evidence_id").alias("is_unlinked"),
    )
    counts = (
        deduplicate_stream(transfers, "custody_id")
        .groupBy("scan_date", "transfer_reason")
        .agg(
            F.count("*").alias("transfers"), F.count_if("is_unlinked").alias("unlinked")
        )
    )
    return upsert_stream(
        store, "daily_transfers", counts, ["scan_date", "transfer_reason"], pace
    )


def stream_unhandled_transfers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the transfers that have no handler in ``unhandled_transfers``.

    Transfers and handler links are unioned and aggregated by ``custody_id``. Unlike a stream-stream
    outer join, this needs no watermark, and it retracts a listed transfer when its link arrives.
    """
    transfers = pace.read(spark, source, "chain_of_custody").select(
        "custody_id",
        F.struct("evidence_id", "transfer_reason", "scanned_at").alias("transfer"),
    )
    handler_links = (
        pace.read(spark, source, "staff_link")
        .filter((F.col("link_type") == "part_of") & F.isnotnull("custody_id"))
        .select("custody_id")
    )
    changes = (
        union_all([transfers, handler_links])
        .groupBy("custody_id")
        .agg(
            F.max("transfer").alias("transfer"),
            F.bool_or(F.isnull("transfer")).alias(TOMBSTONE_COLUMN),
        )
        .filter(F.isnotnull("transfer"))
        .select("custody_id", "transfer.*", TOMBSTONE_COLUMN)
    )
    return upsert_stream(store, "unhandled_transfers", changes, ["custody_id"], pace)

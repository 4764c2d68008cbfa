"""Reports on chains of custody: transfer history, handlers and chain integrity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.custody import (
    TRANSFER_ORDER_COLUMNS,
    derive_chain_status,
    is_lab_transfer,
    seconds_between,
)
from casework.functions.text import lowercase_column, is_in_ignore_case
from casework.model.exports import EXPORT_DATE
from casework.operators.grouping import get_latest_rows
from casework.operators.joins import skewed_left_join, join_aggregate
from casework.operators.ordered import previous_row, with_window_measures
from casework.sources.database import CaseDatabase, Source, open_database
from casework.sources.scratch import materialize


def get_item_transfers(db: CaseDatabase, *columns: str) -> DataFrame:
    """Return deduplicated transfers: ``custody_id``, non-null ``evidence_id`` and ``columns``."""
    return db.transfers("evidence_id", *columns).filter(F.isnotnull("evidence_id"))


def get_annotated_transfers(
    db: CaseDatabase, annotations: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left-join deduplicated item transfers to ``annotations``, an aggregate by ``custody_id``.

    Neither side can have a hot key, so the join and the deduplication share one shuffle.
    """
    return (
        db.table("chain_of_custody")
        .filter(F.isnotnull("evidence_id"))
        .select("custody_id", "evidence_id", *columns)
        .dropDuplicates(["custody_id"])
        .join(annotations, "custody_id", "left")
    )


def custody_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all item transfers, sorted by item and the time of day on the custody form."""
    transfers = get_item_transfers(
        open_database(spark, source), "custody_timestamp", "transfer_reason"
    )
    return transfers.orderBy("evidence_id", "custody_timestamp", "custody_id").drop(
        "custody_id"
    )


def custody_handlers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per employee and evidence item they have had in custody."""
    db = open_database(spark, source)
    handler_item_pairs = (
        db.relation("part_of")
        .join(get_item_transfers(db), "custody_id")
        .select("personnel_id", "evidence_id")
        .distinct()
    )
    return (
        handler_item_pairs.join(db.relation("personnel"), "personnel_id")
        .select("personnel_id", "p_name", "p_role", "evidence_id")
        .orderBy("personnel_id", "evidence_id")
    )


def evidence_custody_outer(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join evidence items to their signed transfers and the handlers of each transfer."""
    db = open_database(spark, source)
    signed_transfers = get_item_transfers(db, "custody_timestamp").join(
        db.relation("part_of"), "custody_id"
    )
    items = db.relation("evidence_items").select("evidence_id", "evidence_type")
    # Materialize the right side: the skewed join reads it twice, the second time only for item IDs.
    return skewed_left_join(items, materialize(signed_transfers), "evidence_id")


def custody_chain_status(
    spark: SparkSession, source: Source, include_missing: bool = False
) -> DataFrame:
    """Return each item's chain status, based on transfer count, and whether it reached the lab.

    Items with no transfers have status MISSING and appear only if ``include_missing`` is true.
    """
    chains = _get_items_with_chain_status(open_database(spark, source), include_missing)
    lab_transfer = F.when(F.col("sent_to_lab"), "Lab Transfer Found").otherwise(
        "No Lab Transfer"
    )
    return chains.select(
        "evidence_id",
        "evidence_type",
        "chain_status",
        "custody_count",
        lab_transfer.alias("lab_transfer"),
    ).orderBy("custody_count", "evidence_id")


def custody_health_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count items by evidence type and chain status, with null keys marking rollup totals.

    ``analysed_without_transfer`` counts items that have lab results but no lab transfer.
    """
    db = open_database(spark, source)
    analysed_items = (
        db.relation("lab_analysis")
        .groupBy("evidence_id")
        .agg(F.lit(True).alias("analysed"))
    )
    is_analysed_without_transfer = F.col("analysed") & ~F.col("sent_to_lab")
    return (
        _get_items_with_chain_status(db, include_missing=True)
        .join(analysed_items, "evidence_id", "left")
        .withColumn("evidence_type", lowercase_column("evidence_type"))
        .rollup("evidence_type", "chain_status")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(is_analysed_without_transfer).alias("analysed_without_transfer"),
        )
    )


def current_custody(
    spark: SparkSession, source: Source, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each item's latest transfer, handlers and idle days at the end of ``as_of``.

    For items with no transfers, idle days are counted from the collection date.
    """
    db = open_database(spark, source)
    cutoff = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    transfers_before_cutoff = (
        db.table("chain_of_custody")
        .filter(F.col("scanned_at") < cutoff)
        .select("evidence_id", *TRANSFER_ORDER_COLUMNS, "transfer_reason")
    )
    handlers = (
        db.relation("part_of")
        .groupBy("custody_id")
        .agg(
            F.count("*").alias("handler_count"),
            F.min("personnel_id").alias("holder_id"),
        )
    )
    latest_transfers = get_latest_rows(
        transfers_before_cutoff, ["evidence_id"], TRANSFER_ORDER_COLUMNS
    ).join(handlers, "custody_id", "left")
    idle_since = F.coalesce(F.to_date("scanned_at"), "collection_date")
    return (
        db.relation("evidence_items")
        .join(latest_transfers, "evidence_id", "left")
        .select(
            "evidence_id",
            "case_id",
            "custody_id",
            "scanned_at",
            "transfer_reason",
            F.coalesce("handler_count", F.lit(0)).alias("handler_count"),
            "holder_id",
            F.datediff(F.lit(as_of), idle_since).alias("idle_days"),
        )
    )


def custody_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find transfers that are unsigned, precede the item's collection or follow its destruction."""
    db = open_database(spark, source)
    sort_key = F.struct(*TRANSFER_ORDER_COLUMNS)
    first_destructions = (
        db.table("chain_of_custody")
        .filter(is_in_ignore_case("transfer_reason", "destroyed"))
        .groupBy("evidence_id")
        .agg(F.min(sort_key).alias("destroyed"))
    )
    items = db.relation("evidence_items").join(
        first_destructions, "evidence_id", "left"
    )
    signed_flags = (
        db.relation("part_of", repeats=True)
        .groupBy("custody_id")
        .agg(F.lit(True).alias("signed"))
    )
    transfers = get_annotated_transfers(db, signed_flags, "scanned_at")
    findings = F.array(
        F.when(F.isnull("signed"), "no_handler"),
        F.when(F.to_date("scanned_at") < F.col("collection_date"), "before_collection"),
        F.when(sort_key > F.col("destroyed"), "after_destruction"),
    )
    return (
        join_aggregate(transfers, items, "evidence_id")
        .select("custody_id", "evidence_id", F.explode(findings).alias("finding"))
        .filter(F.isnotnull("finding"))
    )


def department_handovers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the handover count and average hours between transfers for each department pair.

    Two consecutive transfers of an item count as a handover from each department that signed the
    first to each other department that signed the second.
    """
    db = open_database(spark, source)
    # The collected set is bounded by the number of departments, however many people sign.
    signing_departments = (
        db.relation("part_of")
        .join(db.relation("personnel"), "personnel_id")
        .groupBy("custody_id")
        .agg(F.collect_set("did").alias("dids"))
    )
    transfers = get_annotated_transfers(db, signing_departments, "scanned_at")
    transfers_with_previous = with_window_measures(
        transfers,
        "evidence_id",
        TRANSFER_ORDER_COLUMNS,
        before=previous_row("scanned_at", "dids"),
    )
    total_seconds = F.sum(seconds_between("before.scanned_at", "scanned_at")).cast(
        "double"
    )
    return (
        transfers_with_previous.withColumn("from_did", F.explode("before.dids"))
        .withColumn("to_did", F.explode("dids"))
        .filter(F.col("from_did") != F.col("to_did"))
        .groupBy("from_did", "to_did")
        .agg(
            F.count("*").alias("handovers"),
            (total_seconds / F.count("*") / 3600).alias("avg_hours"),
        )
    )


def _get_items_with_chain_status(db: CaseDatabase, include_missing: bool) -> DataFrame:
    """Return evidence items with ``custody_count``, ``chain_status`` and ``sent_to_lab`` added."""
    chain_stats = (
        db.table("chain_of_custody")
        .select("custody_id", "evidence_id", is_lab_transfer().alias("to_lab"))
        .distinct()
        .groupBy("evidence_id")
        .agg(
            F.count("*").alias("custody_count"),
            F.bool_or("to_lab").alias("sent_to_lab"),
        )
    )
    return (
        db.relation("evidence_items")
        .join(chain_stats, "evidence_id", "left" if include_missing else "inner")
        .fillna({"custody_count": 0, "sent_to_lab": False})
        .withColumn("chain_status", derive_chain_status("custody_count"))
    )

"""Denormalized evidence files: one row per evidence item, stored for point lookups by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.analytics.custody import get_annotated_transfers
from casework.sources.database import (
    CaseDatabase,
    Source,
    open_database,
    open_for_writing,
)
from casework.sources.layout import cluster_for_lookup
from casework.sources.scratch import ScratchSpace

EVIDENCE_FILES = "evidence_files"

_ITEM_KEY = ["evidence_id", "case_id"]


def publish_evidence_files(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Publish one row per item, with its ``transfers``, their ``handlers`` and its ``analyses``.

    Transfers and analyses are joined on both the item id and the case id. Transfers are sorted by
    the time of day on the custody form, and everything else by id. Handlers are included only if
    their person and department exist. Arrays with no entries are empty, never null.

    The table is clustered by ``evidence_id`` for ``evidence_file``. If no row has changed since
    the last run, the store is left unchanged. Each item is a single row and must fit in one task.
    """
    db = open_for_writing(spark, source, store)
    with ScratchSpace(spark) as scratch:
        # Materialize first, since computing the id ranges scans the rows again.
        files = scratch.table(_assemble_evidence_files(db))
        existing = (
            db.snapshot.read(EVIDENCE_FILES) if EVIDENCE_FILES in db.snapshot else None
        )
        if existing is not None and _compute_checksum(existing) == _compute_checksum(
            files
        ):
            return existing
        staged = db.snapshot.stage(
            {EVIDENCE_FILES: cluster_for_lookup(EVIDENCE_FILES, files)}
        )
    return staged.publish().read(EVIDENCE_FILES)


def evidence_file(spark: SparkSession, source: Source, evidence_id: int) -> DataFrame:
    """Read one item's published evidence file from the store. An unknown id returns no rows."""
    snapshot = open_database(spark, source).snapshot
    if snapshot is None:
        raise ValueError(
            "open the source with the store that the files were published to"
        )
    return snapshot.read(EVIDENCE_FILES).filter(F.col("evidence_id") == evidence_id)


def _assemble_evidence_files(db: CaseDatabase) -> DataFrame:
    staff = db.relation("personnel").join(db.relation("department"), "did")
    handlers = db.relation("part_of").join(staff, "personnel_id").groupBy("custody_id")
    handlers = handlers.agg(
        _listed("personnel_id", "p_name", "dname").alias("handlers")
    )

    form_columns = "custody_timestamp", "transfer_reason"
    transfer = F.struct(
        "custody_id", *form_columns, _coalesce_to_empty_array("handlers")
    ).alias("transfer")
    transfers = get_annotated_transfers(db, handlers, "case_id", *form_columns).groupBy(
        *_ITEM_KEY
    )
    transfers = transfers.agg(
        _listed("custody_timestamp", transfer).transfer.alias("transfers")
    )

    analysis_columns = (
        "analysis_id",
        "analysis_date",
        "technique_used",
        "findings",
        "personnel_id",
    )
    analyses = (
        db.relation("lab_analysis")
        .groupBy(*_ITEM_KEY)
        .agg(_listed(*analysis_columns).alias("analyses"))
    )
    return (
        db.relation("evidence_items")
        .join(transfers, _ITEM_KEY, "left")
        .join(analyses, _ITEM_KEY, "left")
        .select(
            *_ITEM_KEY,
            "evidence_type",
            _coalesce_to_empty_array("transfers"),
            _coalesce_to_empty_array("analyses")
        )
    )


def _listed(*fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _coalesce_to_empty_array(name: str) -> Column:
    return F.coalesce(name, F.array()).alias(name)


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes. Hashing JSON makes null positions significant."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())

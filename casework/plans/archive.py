"""Archive long-closed cases into a self-contained case database.

The archive shares a store with the live relations, so one snapshot publishes both atomically. Each
``archive_<name>`` relation combines the directories of two tables: the append-only ``moved_<name>``
and ``copied_<name>``, which holds rows that were still live when the archive last required them.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import cache, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import has_status
from casework.model.relations import RELATIONS, children_of
from casework.model.vocabulary import CLOSED
from casework.operators.cascades import Deletion
from casework.operators.grouping import union_all
from casework.operators.joins import semi_join, anti_join, disable_broadcast_if_large
from casework.plans.request_log import publish_once
from casework.plans.summaries import figure, relation_totals, row_counts, totals
from casework.sources.database import CaseDatabase, Source, open_for_writing
from casework.sources.scratch import ScratchSpace
from casework.sources.snapshots import Snapshot, Table

# Parent relations that archived rows can reference, plus the transfer handlers.
_COPIED_RELATIONS = [*filter(children_of, RELATIONS), "part_of"]


def archive_closed_cases(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Move cases Closed before ``cutoff`` to the archive and return totals per relation.

    Every row that a cascading delete of those cases would remove moves with them. Their transfer
    handlers and all stored rows referenced by archived rows are copied recursively, so neither
    database gains orphans. Child rows of a copied case or person are not copied with it.

    ``rows_moved`` and ``rows_copied`` describe the latest run that had a case to move, and
    ``id_sum`` is a checksum over the key columns of the whole archive. Later runs are incremental:
    their rows replace earlier copies, and moved rows are never modified.
    """

    def get_eligible_cases(db: CaseDatabase) -> DataFrame:
        closed_cases = db.relation("case_record").filter(has_status(CLOSED))
        return closed_cases.filter(F.col("close_date") < cutoff).select("case_id")

    def stage_archive(db: CaseDatabase) -> tuple[CaseDatabase, DataFrame]:
        deletion = Deletion(db, {"case_record": get_eligible_cases(db).distinct()})
        with ScratchSpace(spark) as scratch:
            deletion.mark(scratch)
            db, moved_counts = _stage_deleted_rows(db, deletion)
        db = _build_archive(db, moved_counts)
        return db, _build_archive_report(db, moved_counts)

    db = open_for_writing(spark, source, store)
    return publish_once(
        db, "archiving", lambda db: get_eligible_cases(db).isEmpty(), stage_archive
    )


def open_archive(spark: SparkSession, store: str) -> CaseDatabase:
    """Open a store's archive as a source for any report or check. The archive has no feeds."""
    return _open_archive_snapshot(Snapshot.open(spark, store))


def _open_archive_snapshot(snapshot: Snapshot) -> CaseDatabase:
    def raise_missing_table(name: str) -> DataFrame:
        raise ValueError(f"an archive has no table {name!r}")

    relations = {name: snapshot.read(f"archive_{name}") for name in RELATIONS}
    return CaseDatabase(raise_missing_table).with_changes(relations)


def _stage_deleted_rows(
    db: CaseDatabase, deletion: Deletion
) -> tuple[CaseDatabase, dict[str, int]]:
    """Move deleted rows to the ``moved_*`` tables; return the database and counts per relation."""
    to_move = {
        name: db.relation(name).limit(0)
        for name in RELATIONS
        if name not in _COPIED_RELATIONS
    }
    to_move |= {name: deletion.deleted(name) for name in deletion.reached}
    appended = {
        f"moved_{name}": to_move[name].select(*RELATIONS[name].columns)
        for name in to_move
    }
    db = db.with_snapshot(db.snapshot.stage(append=appended))
    written = {name: db.snapshot.read_appended(f"moved_{name}") for name in to_move}
    moved_counts = dict(row_counts(written, "table_name").collect())
    remaining = {
        name: deletion.remaining(name)
        for name in deletion.reached
        if moved_counts[name]
    }
    return db.with_changes(remaining).written(), moved_counts


def _build_archive(db: CaseDatabase, moved_relations: Iterable[str]) -> CaseDatabase:
    """Stage the archive tables from the newly moved rows and their dependencies, unpublished."""
    added_rows = {
        name: [db.snapshot.read_appended(f"moved_{name}")] for name in moved_relations
    }

    # Process children before parents; relations at the same depth are written concurrently.
    for _, names in groupby(
        sorted(_COPIED_RELATIONS, key=_dependency_depth), _dependency_depth
    ):
        copies = {name: _find_required_rows(db, name, added_rows) for name in names}
        retained_copies = {
            f"copied_{name}": anti_join(
                db.snapshot.read(f"copied_{name}"),
                union_all([rows, *added_rows.get(name, ())]).hint("merge"),
                *RELATIONS[name].key,
            )
            for name, rows in copies.items()
            if f"copied_{name}" in db.snapshot
        }
        new_copies = {f"copied_{name}": rows for name, rows in copies.items()}
        db = db.with_snapshot(db.snapshot.stage(retained_copies, new_copies))
        for name in copies:
            added_rows.setdefault(name, []).append(
                db.snapshot.read_appended(f"copied_{name}")
            )

    def merge_manifests(name: str) -> Table:
        manifests = (
            db.snapshot.tables.get(f"{prefix}_{name}") for prefix in ("moved", "copied")
        )
        return reduce(Table.followed_by, filter(None, manifests))

    archive_tables = {f"archive_{name}": merge_manifests(name) for name in RELATIONS}
    return db.with_snapshot(db.snapshot.with_tables(archive_tables))


@cache
def _dependency_depth(name: str) -> int:
    """Return the length of the longest foreign key chain that leads to a relation."""
    return max(
        (_dependency_depth(child.name) + 1 for child, _ in children_of(name)), default=0
    )


def _find_required_rows(
    live_db: CaseDatabase, name: str, added_rows: Mapping[str, list[DataFrame]]
) -> DataFrame:
    """Return the live rows of a relation that the newly archived ``added_rows`` depend on."""
    if name == "part_of":
        transfers = disable_broadcast_if_large(union_all(added_rows["has"]))
        return semi_join(live_db.relation(name), transfers, "custody_id")
    id_column = RELATIONS[name].serial
    references = (
        rows.select(F.col(key.name).alias(id_column))
        for child, key in children_of(name)
        for rows in added_rows[child.name]
    )
    return semi_join(
        live_db.relation(name),
        disable_broadcast_if_large(union_all(references)),
        id_column,
    )


def _build_archive_report(
    db: CaseDatabase, moved_counts: Mapping[str, int]
) -> DataFrame:
    def build_row_flags(name: str) -> DataFrame:
        live_flags = db.relation(name).selectExpr("0 AS rows_copied", "1 AS rows_live")
        if name not in _COPIED_RELATIONS:
            return live_flags
        return live_flags.union(
            db.snapshot.read_appended(f"copied_{name}").selectExpr("1", "0")
        )

    counts = totals({name: build_row_flags(name) for name in RELATIONS}, "table_name")
    return counts.join(
        relation_totals(_open_archive_snapshot(db.snapshot), RELATIONS), "table_name"
    ).select(
        "table_name",
        figure(moved_counts).alias("rows_moved"),
        "rows_copied",
        "rows_live",
        "id_sum",
    )

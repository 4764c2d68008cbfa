"""DataFrame API for inserts, deletes and id updates on any relation.

Each call is atomic: it publishes in full, or raises ``ChangeRejectedError`` and changes nothing.
Unlike the feed-driven jobs, calls are not logged, so repeating one applies a new change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.model.intake import IntakeTarget
from casework.model.relations import FieldType, Relation, children_of, get_relation
from casework.model.vocabulary import CONSTRAINT_STATE, SIGNAL_STATE, SIGNALS
from casework.operators.cascades import Deletion, Renumbering, blocking_rows
from casework.operators.grouping import union_all
from casework.operators.joins import semi_join
from casework.operators.numbering import number_rows
from casework.plans.inserts import assign_ids, find_insert_faults, build_relation_rows
from casework.sources.database import Source, open_for_writing
from casework.sources.scratch import materialize
from casework.sources.snapshots import Snapshot

_MAX_FAULTS_IN_MESSAGE = 5


class ChangeRejectedError(Exception):
    """Raised when a change would violate a rule. ``faults`` has one row per violation.

    ``sqlstate`` is 45000 if any row violates a guard, regardless of other faults, otherwise 23000.
    """

    def __init__(self, message: str, sqlstate: str, faults: DataFrame) -> None:
        super().__init__(message)
        self.sqlstate = sqlstate
        self.faults = faults


def bulk_insert(
    spark: SparkSession,
    source: Source,
    store: str,
    table: str,
    batch: DataFrame,
    order_by: Sequence[str] = (),
    guards: bool = True,
) -> Snapshot:
    """Insert ``batch``, which has a subset of the relation's columns, typed or as strings.

    Omitted columns get their defaults. Ids are assigned in ``order_by`` order (these columns need
    not belong to the relation), falling back to ordering by all columns. Disable ``guards`` to
    backfill historical data, such as warrants for cases that have since closed.
    """
    target = IntakeTarget(get_relation(table).name)
    db = open_for_writing(spark, source, store)
    rows = _to_intake_rows(batch, target, order_by)
    _raise_on_faults(
        f"insert into {target.name}", find_insert_faults(db, rows, [target], guards)
    )
    new_rows = build_relation_rows(assign_ids(db, rows, [target], ["row_id"]), [target])
    return db.snapshot.stage(db.unpublished(new_rows), new_rows).publish()


def delete_rows(
    spark: SparkSession, source: Source, store: str, table: str, keys: DataFrame
) -> Snapshot:
    """Delete the rows matching ``keys`` from any relation, cascading to dependent rows.

    ``keys`` has the primary key columns in order, or just the id if other relations reference this
    one. Text keys match case-insensitively, and unknown keys are ignored. If a restricting foreign
    key blocks any row, the whole delete is rejected.
    """
    relation = get_relation(table)
    db = open_for_writing(spark, source, store)
    id_columns = [relation.serial] if children_of(relation.name) else relation.key
    join_keys = id_columns if len(keys.columns) == len(id_columns) else relation.key
    if len(keys.columns) != len(join_keys):
        raise ValueError(
            f"a row of {relation.name} is named by {', '.join(relation.key)}"
        )
    lowercased = {
        name: F.lower(name)
        for name in join_keys
        if relation.field(name).kind is FieldType.TEXT
    }
    matched = semi_join(
        db.relation(relation.name),
        keys.toDF(*join_keys).withColumns(lowercased),
        *join_keys,
    )
    keys_to_delete = materialize(matched.select(*id_columns))
    if (blockers := blocking_rows(db, relation.name)) is not None:
        violations = blockers.join(keys_to_delete.toDF("key_id"), "key_id", "left_semi")
        _raise_on_faults(f"delete from {relation.name}", violations)
    return (
        Deletion(db, {relation.name: keys_to_delete})
        .applied()
        .written()
        .snapshot.publish()
    )


def renumber_rows(
    spark: SparkSession, source: Source, store: str, table: str, id_map: DataFrame
) -> Snapshot:
    """Update ids using ``id_map`` (two columns: old, new), cascading to dependent relations.

    All ids are updated at once, so two rows can swap ids. Unknown old ids are ignored. The change
    is rejected unless every row ends up with exactly one unique, non-null id.
    """
    parent = _get_parent_relation(table)
    db = open_for_writing(spark, source, store)
    existing_ids = db.ids(parent.name).toDF("old")
    id_map = id_map.toDF("old", "new").selectExpr(
        "bigint(old) AS old", "bigint(new) AS new"
    )
    id_map = materialize(id_map.distinct().join(existing_ids, "old", "left_semi"))

    def find_id_faults(ids: DataFrame, rule: str) -> DataFrame:
        id_counts = ids.toDF("id").groupBy("id").count()
        return id_counts.filter((F.col("count") > 1) | F.isnull("id")).withColumn(
            "rule", F.lit(rule)
        )

    final_ids = existing_ids.join(id_map, "old", "left_anti").union(
        id_map.select("new")
    )
    conflicts = [
        find_id_faults(id_map.select("old"), "ambiguous"),
        find_id_faults(final_ids, "primary_key"),
    ]
    _raise_on_faults(f"renumbering of {parent.name}", union_all(conflicts))
    return Renumbering(db, {parent.name: id_map}).applied().written().snapshot.publish()


def _get_parent_relation(table: str) -> Relation:
    relation = get_relation(table)
    if not children_of(relation.name):
        raise ValueError(f"{relation.name} has no id that other relations refer to")
    return relation


def _raise_on_faults(operation: str, faults: DataFrame) -> None:
    signals_first = [~F.col("rule").isin(*SIGNALS)] if "rule" in faults.columns else []
    top_faults = faults.orderBy(*signals_first, *faults.columns).take(
        _MAX_FAULTS_IN_MESSAGE
    )
    if examples := [fault.asDict() for fault in top_faults]:
        sqlstate = (
            SIGNAL_STATE if examples[0].get("rule") in SIGNALS else CONSTRAINT_STATE
        )
        raise ChangeRejectedError(f"{operation} refused: {examples}", sqlstate, faults)


def _to_intake_rows(
    batch: DataFrame, target: IntakeTarget, order_by: Sequence[str]
) -> DataFrame:
    """Convert a DataFrame of column values to a single batch of intake rows, numbered from 1."""
    input_columns = {name.lower() for name in batch.columns}
    allowed_columns = {field.name for field in target.inputs} | {
        name.lower() for name in order_by
    }
    if unexpected := sorted(input_columns - allowed_columns):
        raise ValueError(
            f"an insert into {target.name} cannot give {', '.join(unexpected)}"
        )

    entries = (
        F.struct(F.lit(field.name), F.col(field.name).cast("string").alias("value"))
        for field in target.entries
        if field.name in input_columns
    )
    foreign_keys = (
        (F.col(key.name) if key.name in input_columns else F.lit(None))
        .cast("bigint")
        .alias(key.name)
        for key in target.foreign_keys
    )
    rows = batch.withColumn("table_name", F.lit(target.name))
    sort_columns = order_by or batch.columns
    return number_rows(
        rows, "table_name", sort_columns, {target.name: F.lit(0)}, "row_id"
    ).select(
        "row_id",
        F.lit(1).cast("bigint").alias("batch_id"),
        F.localtimestamp().alias("sent_at"),
        "table_name",
        *foreign_keys,
        F.array(*entries)
        .cast("array<struct<name: string, value: string>>")
        .alias("row_fields"),
    )

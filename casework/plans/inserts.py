"""Shared insert steps: validate rows, assign ids, and conform rows to their relation schemas."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.parsing import get_field_value, has_field
from casework.model.exports import ROLE_ID_COLUMNS
from casework.model.intake import IntakeTarget
from casework.model.relations import Field
from casework.operators.grouping import union_all
from casework.operators.joins import anti_join
from casework.operators.numbering import max_id_subquery, number_rows
from casework.quality.duplicates import find_duplicate_faults
from casework.quality.guards import find_granted_role_faults, find_guard_faults
from casework.quality.intake import find_column_faults
from casework.sources.database import CaseDatabase
from casework.sources.scratch import materialize
from casework.sources.shapes import conform_to_schema


def find_insert_faults(
    db: CaseDatabase, rows: DataFrame, targets: Collection[IntakeTarget], guards: bool
) -> DataFrame:
    """Return all validation faults in the intake ``rows``. A batch with no faults can be loaded."""
    fault_dfs = [find_column_faults(db, rows, targets)]
    if guards:
        fault_dfs += find_guard_faults(db, rows, [target.name for target in targets])
    faults = materialize(union_all(fault_dfs))
    if not (keyed_targets := [target for target in targets if target.natural_key]):
        return faults
    valid_rows = anti_join(rows, faults, "batch_id")
    conflicts = find_duplicate_faults(
        db, valid_rows, keyed_targets, exclusive_roles=guards
    )
    if guards and sum(target.name in ROLE_ID_COLUMNS for target in targets) > 1:
        # Role conflicts with earlier batches can only be checked once we know which batches load.
        role_faults = materialize(
            find_granted_role_faults(rows, anti_join(valid_rows, conflicts, "batch_id"))
        )
        conflicts = role_faults.unionByName(
            conflicts.join(role_faults, "row_id", "left_anti")
        )
    return faults.unionByName(conflicts)


def assign_ids(
    db: CaseDatabase,
    rows: DataFrame,
    targets: Collection[IntakeTarget],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``assigned_id``, sequential per target in ``order_by`` order, after its max stored id."""
    max_ids = {
        target.name: max_id_subquery(
            db.relation(target.name, repeats=True), target.serial
        )
        for target in targets
        if target.serial
    }
    if not max_ids:
        return rows.withColumn("assigned_id", F.lit(None).cast("bigint"))
    return number_rows(rows, "table_name", order_by, max_ids, "assigned_id")


def build_typed_rows(numbered_rows: DataFrame, target: IntakeTarget) -> DataFrame:
    """Filter valid, numbered intake rows to one target and add a typed column for each field."""
    columns = {field.name: _typed_value(field) for field in target.entries}
    columns |= {
        name: F.col(source_name) for name, source_name in target.sent_as.items()
    }
    # Custody forms have no date, so transfers are ordered chronologically by submission time.
    columns["scanned_at"] = F.col("sent_at")
    if target.serial:
        columns[target.serial] = F.col("assigned_id")
    return numbered_rows.filter(F.col("table_name") == target.name).withColumns(columns)


def build_relation_rows(
    numbered_rows: DataFrame, targets: Collection[IntakeTarget]
) -> dict[str, DataFrame]:
    """Convert valid, numbered intake rows to the rows to append to each relation of ``targets``."""
    return {
        relation.name: conform_to_schema(
            build_typed_rows(numbered_rows, target), relation
        )
        for target in targets
        for relation in target.relations
    }


def _typed_value(field: Field) -> Column:
    value = get_field_value(field.name).try_cast(field.spark_type)
    if field.default is None:
        return value
    # The default applies only to omitted columns. An explicit null stays null.
    return F.when(has_field(field.name), value).otherwise(field.default)

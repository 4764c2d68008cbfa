"""Validation of incoming rows against the column rules and foreign keys of their target tables.

Validation is metadata-driven: each row is exploded into one cell per target column, carrying that
column's rules, and one short expression evaluates all cells. This validates all targets in a
single pass.
"""

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.parsing import get_field_value, has_field, is_well_formed
from casework.model.intake import FEED_TARGETS, IntakeTarget
from casework.model.relations import Field
from casework.operators.grouping import union_all
from casework.sources.database import CaseDatabase, Source, open_database

ROW_ID_COLUMNS = ("row_id", "batch_id", "table_name")

_RULES_SCHEMA = """map<string, array<struct<
    column_name: string, kind: string, required: boolean, max_length: int,
    allowed: array<string>, minimum: bigint, maximum: bigint, parent_table: string>>>"""


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count incoming rows with a missing or null value, per target and required column."""
    rows = open_database(spark, source).table("intake_rows")
    targets = FEED_TARGETS.values()
    null_cells = (
        union_all(
            [
                _explode_entry_cells(rows, targets),
                _explode_foreign_key_cells(rows, targets),
            ]
        )
        .filter(F.col("rule") == "not_null")
        .select("table_name", "column_name", "row_id", "given")
        .distinct()
    )
    return null_cells.groupBy("table_name", "column_name").agg(
        F.count_if(~F.col("given")).alias("absent_rows"),
        F.count_if("given").alias("null_rows"),
        F.min("row_id").alias("first_row_id"),
    )


def check_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming strings that do not parse as their column's date, time or integer type."""
    rows = open_database(spark, source).table("intake_rows")
    return (
        _explode_entry_cells(rows, FEED_TARGETS.values())
        .filter(F.col("rule") == "type")
        .groupBy("table_name", "column_name", F.col("text").alias("bad_value"))
        .agg(F.count_distinct("row_id").alias("row_count"))
    )


def find_column_faults(
    db: CaseDatabase, rows: DataFrame, targets: Collection[IntakeTarget]
) -> DataFrame:
    """Return ``ROW_ID_COLUMNS``, ``column_name`` and ``rule`` per invalid intake row and column.

    ``rule`` is the first one violated, in the order not_null, type, length, allowed, range and
    foreign_key. A row whose table is not in ``targets`` gets the single fault unknown_table.
    ``rows`` must be distinct.
    """
    unknown_table_rows = rows.filter(
        ~F.col("table_name").isin([target.name for target in targets])
    )
    results = [
        to_faults(unknown_table_rows, F.lit("table_name"), F.lit("unknown_table")),
        _explode_entry_cells(rows, targets),
    ]
    if parents := sorted(
        {key.parent for target in targets for key in target.foreign_keys}
    ):
        parent_ids = union_all(
            db.ids(parent).toDF("id").withColumn("parent_table", F.lit(parent))
            for parent in parents
        )
        # Null ids also pass through the anti join, and keep their existing rule value.
        unmatched = _explode_foreign_key_cells(rows, targets).join(
            parent_ids, ["parent_table", "id"], "left_anti"
        )
        rule = F.when(F.isnotnull("id"), "foreign_key").otherwise(F.col("rule"))
        results.append(unmatched.withColumn("rule", rule))
    faults = union_all(
        cells.select(*ROW_ID_COLUMNS, "column_name", "rule") for cells in results
    )
    return faults.filter(F.isnotnull("rule"))


def to_faults(rows: DataFrame, column_name: Column, rule: Column) -> DataFrame:
    """Convert intake ``rows`` to faults, using the output schema of ``find_column_faults``."""
    return rows.select(
        *ROW_ID_COLUMNS, column_name.alias("column_name"), rule.alias("rule")
    )


def with_faults(rows: DataFrame, faults: DataFrame, how: str) -> DataFrame:
    """Join each intake row to an array of its ``faults``, with one element per column or guard."""
    faults_array = F.sort_array(F.collect_set(F.struct("column_name", "rule"))).alias(
        "faults"
    )
    return rows.join(faults.groupBy("row_id").agg(faults_array), "row_id", how)


def _explode_entry_cells(
    rows: DataFrame, targets: Collection[IntakeTarget]
) -> DataFrame:
    """Return a cell per row and user-entered column: ``text``, ``given`` and any violated rule."""
    column_name = F.col("column_name")
    text = F.col("text")
    numeric_value = text.try_cast("bigint")
    rule = (
        F.when(text.isNull(), F.when(F.col("required"), "not_null"))
        .when(~is_well_formed(text, F.col("kind")), "type")
        .when(F.col("max_length") < F.length(text), "length")
        .when(~F.array_contains("allowed", F.lower(text)), "allowed")
        .when(
            (F.col("minimum") > numeric_value) | (F.col("maximum") < numeric_value),
            "range",
        )
    )
    # With a plain column instead of a generator, filter pushdown would repeat the lookup per rule.
    entry = F.struct(
        get_field_value(column_name).alias("text"),
        has_field(column_name).alias("given"),
    )
    return (
        rows.select(
            "*",
            _explode_column_rules({target.name: target.entries for target in targets}),
        )
        .select("*", F.inline(F.array(entry)))
        .withColumn("rule", rule)
    )


def _explode_foreign_key_cells(
    rows: DataFrame, targets: Collection[IntakeTarget]
) -> DataFrame:
    """Return a cell per row and foreign key, with its ``id`` and the not_null rule if violated."""
    keys_by_target = {target.name: target.foreign_keys for target in targets}
    key_names = sorted(
        {key.name for target_keys in keys_by_target.values() for key in target_keys}
    )
    key_value = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in key_names)
    )
    return (
        rows.select("*", _explode_column_rules(keys_by_target))
        .withColumns({"id": key_value, "given": F.lit(True)})
        .withColumn("rule", F.when(F.col("required") & F.isnull("id"), "not_null"))
    )


def _explode_column_rules(columns_by_target: Mapping[str, Sequence[Field]]) -> Column:
    """Build a generator that emits the rules for each column of a row's target. Null rules pass."""
    rules = {
        target: [
            {
                "column_name": column.name,
                "kind": column.kind,
                "required": column.required,
                "max_length": column.max_length,
                "allowed": [value.lower() for value in column.allowed] or None,
                "minimum": column.minimum,
                "maximum": column.maximum,
                "parent_table": column.parent,
            }
            for column in columns
        ]
        for target, columns in columns_by_target.items()
    }
    return F.inline(
        F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA)[F.col("table_name")]
    )

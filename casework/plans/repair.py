"""Restore referential integrity in data that was exported without foreign key enforcement."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.model.relations import RELATIONS, children_of
from casework.operators.grouping import union_all
from casework.quality.constraints import check_foreign_keys
from casework.session import run_concurrently
from casework.sources.database import CaseDatabase, Source, open_for_writing
from casework.sources.scratch import ScratchSpace
from casework.sources.snapshots import Table

ORPHANS = "orphans"

# Sentinel value for rows with no foreign key violation.
_NO_BROKEN_KEY = "none"


def quarantine_orphans(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Quarantine every row with a missing parent and return counts per foreign key.

    The removal cascades to child rows, so ``check_foreign_keys`` finds no violations afterwards.
    Rows are stored as JSON in the ``orphans`` table, under the first foreign key they violate.
    Missing ids are computed first, so only relations that reference one are rewritten.
    """
    db = open_for_writing(spark, source, store)
    with ScratchSpace(spark) as scratch:
        cleaned, orphans = _split_orphans(
            db, scratch.table(check_foreign_keys(spark, db))
        )
    snapshot = db.snapshot
    if orphans or ORPHANS not in snapshot:
        empty_df = spark.sql(
            "SELECT '' AS table_name, '' AS column_name, '' AS row LIMIT 0"
        )
        quarantined = {ORPHANS: union_all([empty_df, *orphans])}
        snapshot = snapshot.with_tables(cleaned).stage(append=quarantined).publish()
    by_key = snapshot.read(ORPHANS).groupBy("table_name", "column_name")
    return by_key.agg(F.count("*").alias("rows_moved"))


def _split_orphans(
    db: CaseDatabase, violations: DataFrame
) -> tuple[dict[str, Table], list[DataFrame]]:
    """Rewrite affected relations without their orphans; return the new tables and the orphans."""
    missing_ids = {name: defaultdict(list) for name in RELATIONS}
    for name, column in (
        violations.select("table_name", "column_name").distinct().collect()
    ):
        key_filter = (F.col("table_name") == name) & (F.col("column_name") == column)
        missing_ids[name][column].append(
            violations.filter(key_filter).select(F.col("missing_id").alias(column))
        )
    relations_with_orphans = {name for name in RELATIONS if missing_ids[name]}

    def split_relation(name: str) -> dict[str, Table]:
        ids = {column: union_all(dfs) for column, dfs in missing_ids[name].items()}
        matches = (
            db.relation(name).join(ids[column], column, "left_semi") for column in ids
        )
        if name not in relations_with_orphans and all(
            rows.isEmpty() for rows in matches
        ):
            return {}
        flagged = _with_broken_key(db.spread_relation(name), ids)
        return db.snapshot.write_divided(name, flagged, "broken")

    cleaned, orphans = {}, []
    for level in _iter_dependency_levels():
        tasks = {name: partial(split_relation, name) for name in level}
        for name, tables in run_concurrently(db.snapshot.spark, tasks):
            for column in tables.keys() - {_NO_BROKEN_KEY}:
                cleaned[name] = tables.get(
                    _NO_BROKEN_KEY, Table(tables[column].schema, [])
                )
                rows = db.snapshot.rows_of(tables[column])
                json_rows = rows.select(
                    F.lit(name), F.lit(column), F.to_json(F.struct("*"))
                )
                orphans.append(json_rows.toDF("table_name", "column_name", "row"))
                for child, key in children_of(name):
                    ids = rows.select(F.col(RELATIONS[name].serial).alias(key.name))
                    missing_ids[child.name][key.name].append(ids)
    return cleaned, orphans


def _iter_dependency_levels() -> Iterator[tuple[str, ...]]:
    """Yield groups of relations in topological order, parents before children."""
    parents = {
        name: [key.parent for key in RELATIONS[name].foreign_keys] for name in RELATIONS
    }
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def _with_broken_key(
    rows: DataFrame, missing_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``broken``: the name of the first column whose value is in its ``missing_ids``."""
    flagged = rows
    key_columns = [column for column in rows.columns if column in missing_ids]
    for column in key_columns:
        ids = missing_ids[column].withColumn(f"broken_{column}", F.lit(column))
        flagged = flagged.join(ids, column, "left")
    broken_key = F.coalesce(
        *(f"broken_{column}" for column in key_columns), F.lit(_NO_BROKEN_KEY)
    )
    return flagged.select(*rows.columns, broken_key.alias("broken"))

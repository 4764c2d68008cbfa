"""Build the relational database from the exports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from casework.model.relations import RELATIONS
from casework.plans.summaries import row_counts
from casework.sources.database import Source, open_for_writing
from casework.sources.layout import cluster_for_lookup


def build_case_database(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Write the twenty relations, register them as SQL views, and return their row counts.

    Rows are deduplicated and each case's status is stored. Orphans and invalid rows are retained
    for the audits to report. A relation already in the store is kept, including its later changes.
    Relations used to look up an evidence item's history are clustered by their join keys.
    """
    db = open_for_writing(spark, source, store)
    if missing := db.unpublished(RELATIONS):
        tables = {
            name: cluster_for_lookup(name, rows) for name, rows in missing.items()
        }
        db = replace(db, snapshot=db.snapshot.stage(tables).publish())
    db.register_relations()
    return row_counts({name: db.relation(name) for name in RELATIONS}, "table_name")

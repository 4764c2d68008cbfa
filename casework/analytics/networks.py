"""Graph reports on cases linked by shared evidence and employees linked by shared cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.staff import count_roles
from casework.operators.graphs import connected_components, find_nearest_sources
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate
from casework.sources.database import Source, open_database


def linked_case_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of cases linked by shared evidence.

    Two cases share an edge when an analysis or transfer records an item of one under the other.
    ``group_id`` is the lowest case ID in the component. Cases with no edges are excluded.
    """
    db = open_database(spark, source)
    case_references = union_all(
        db.relation(name, repeats=True).select(
            "evidence_id", F.col("case_id").alias("a")
        )
        for name in ("lab_analysis", "has")
    )
    owning_cases = db.relation("evidence_items").select(
        "evidence_id", F.col("case_id").alias("b")
    )
    existing_case_ids = db.relation("case_record").select("case_id")
    edges = (
        case_references.distinct()
        .join(owning_cases, "evidence_id")
        .filter(F.col("a") != F.col("b"))
        .join(existing_case_ids.toDF("a"), "a")
        .join(existing_case_ids.toDF("b"), "b")
    )
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_aggregate(components, component_stats, "component").select(
        F.col("node").alias("case_id"), "group_id", "group_size"
    )


def staff_exposure_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's distance, in shared-case hops, to someone with conflicting roles.

    ``source_id`` is the nearest such person. It and ``hops`` are null if none is reachable.
    """
    db = open_database(spark, source)
    personnel = db.table("personnel")
    assignments = db.relation("handle").join(personnel, "personnel_id", "left_semi")
    distances = find_nearest_sources(
        assignments.select("personnel_id", "case_id").toDF("member", "group"),
        personnel.filter(count_roles() > 1).select("personnel_id").toDF("member"),
    )
    distances = distances.toDF("personnel_id", "hops", "source_id")
    return personnel.select("personnel_id").join(distances, "personnel_id", "left")

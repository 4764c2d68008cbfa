"""Approximate reports that may use compact, mergeable sketches with bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import days_to_close, has_status
from casework.model.vocabulary import CLOSED
from casework.operators.joins import join_aggregate
from casework.sources.database import Source, open_database

_PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_HLL_PRECISION = 14


def approx_closure_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 days to close for Closed cases, per crime type."""
    cases = open_database(spark, source).labelled_cases()
    percentiles = F.percentile_approx(
        "days", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        cases.filter(has_status(CLOSED))
        .select("crime_type", days_to_close().alias("days"))
        .groupBy("crime_type")
        .agg(
            F.count("*").alias("total_cases"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_department_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct items handled by each department, per year and overall (null year).

    One HyperLogLog sketch is built per department and year, then merged for the overall estimate.
    """
    db = open_database(spark, source)
    transfers = (
        db.table("chain_of_custody")
        .filter(F.isnotnull("evidence_id"))
        .select("custody_id", "evidence_id", F.year("scanned_at").alias("scan_year"))
        .distinct()
    )
    return (
        db.relation("part_of")
        .join(db.relation("personnel"), "personnel_id")
        .join(transfers, "custody_id")
        .groupBy("did", "scan_year")
        .agg(F.hll_sketch_agg("evidence_id", _HLL_PRECISION).alias("items"))
        .groupingSets([["did", "scan_year"], ["did"]], "did", "scan_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"))
    )


def approx_heavy_handlers(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Return employees with at least ``min_share`` of a link type's raw ``staff_link`` rows.

    Partial aggregation counts links by type and employee before the shuffle. With far fewer
    employees than links, this is about as cheap as a sketch, and ``approx_rows`` is exact.
    """
    links = (
        open_database(spark, source)
        .table("staff_link")
        .filter(F.isnotnull("link_type"))
    )
    counts = links.groupBy("link_type", "personnel_id").agg(
        F.count("*").alias("approx_rows")
    )
    totals = counts.groupBy("link_type").agg(F.sum("approx_rows").alias("type_rows"))
    return (
        join_aggregate(counts, totals, "link_type")
        .filter(F.col("approx_rows") / F.col("type_rows") >= min_share)
        .select("link_type", "personnel_id", "type_rows", "approx_rows")
    )

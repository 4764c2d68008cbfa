"""Monthly management metrics."""

from calendar import monthrange
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import days_to_close, has_status
from casework.functions.staff import is_active
from casework.model.vocabulary import CLOSED
from casework.operators.grouping import union_all
from casework.sources.database import CaseDatabase, Source, open_database

# Metric column name -> display label, in report order.
METRIC_LABELS = {
    "cases_opened": "Cases Opened",
    "cases_closed": "Cases Closed",
    "evidence_collected": "Evidence Collected",
    "evidence_analyzed": "Evidence Analyzed",
    "active_personnel": "Active Personnel",
    "warrants_issued": "Warrants Issued",
    "avg_case_duration": "Average Case Duration",
}

# Metrics that are plain row counts: metric -> (table, date column).
COUNT_METRIC_SOURCES = {
    "evidence_collected": ("evidence_items", "collection_date"),
    "evidence_analyzed": ("lab_analysis", "analysis_date"),
    "warrants_issued": ("warrant", "issue_date"),
}


def monthly_report(
    spark: SparkSession, source: Source, month: int = 8, year: int = 2024
) -> DataFrame:
    """Return the seven management metrics for one month as rows of ``metric`` and value ``v``.

    Active Personnel is the current headcount, regardless of the month. An invalid month is
    treated as having no activity rather than raising an error.
    """
    db = open_database(spark, source)
    metrics = (
        _build_metric_events(db)
        .filter(_is_in_month(year, month))
        .agg(*_build_metric_aggregations(db))
    )
    metric_structs = (
        F.struct(F.lit(label).alias("metric"), F.col(name).cast("string").alias("v"))
        for name, label in METRIC_LABELS.items()
    )
    return metrics.select(F.inline(F.array(*metric_structs)))


def compute_monthly_metrics(db: CaseDatabase, month: date | None = None) -> DataFrame:
    """Return one row of metrics per month with activity, limited to ``month`` if given."""
    date_filter = (
        F.isnotnull("day") if month is None else _is_in_month(month.year, month.month)
    )
    month_start = F.trunc("day", "month").alias("month_start")
    return (
        _build_metric_events(db)
        .filter(date_filter)
        .groupBy(month_start)
        .agg(*_build_metric_aggregations(db))
    )


def _is_in_month(year: int, month: int) -> Column:
    """Build a range predicate on ``day``, which unlike year() and month() pushes down to Parquet."""
    if not (MINYEAR <= year <= MAXYEAR and 1 <= month <= 12):
        return F.lit(False)
    _, days_in_month = monthrange(year, month)
    return F.col("day").between(date(year, month, 1), date(year, month, days_in_month))


def _build_metric_events(db: CaseDatabase) -> DataFrame:
    """Return one row per event: metric name (``figure``), ``day`` and nullable ``duration``."""

    def select_events(
        metric: str, df: DataFrame, date_column: str, *extra_columns: Column
    ) -> DataFrame:
        return df.select(
            F.lit(metric).alias("figure"),
            F.col(date_column).alias("day"),
            *extra_columns
        )

    cases = db.relation("case_record")
    closed_cases = cases.filter(has_status(CLOSED))
    return union_all(
        [
            select_events("cases_opened", cases, "open_date"),
            select_events(
                "cases_closed",
                closed_cases,
                "close_date",
                days_to_close().alias("duration"),
            ),
            *(
                select_events(name, db.relation(table), date_column)
                for name, (table, date_column) in COUNT_METRIC_SOURCES.items()
            ),
        ]
    )


def _build_metric_aggregations(db: CaseDatabase) -> list[Column]:
    avg_duration = F.try_divide(
        F.sum("duration").cast("decimal(19, 0)"), F.count("duration")
    )
    custom_aggregations = {
        "active_personnel": db.relation("personnel")
        .filter(is_active())
        .groupBy()
        .count()
        .scalar(),
        "avg_case_duration": F.round(avg_duration).cast("int"),
    }
    return [
        custom_aggregations.get(name, F.count_if(F.col("figure") == name)).alias(name)
        for name in METRIC_LABELS
    ]

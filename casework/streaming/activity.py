"""The monthly report's row counts, updated incrementally from three streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.analytics.monthly import METRIC_LABELS, COUNT_METRIC_SOURCES
from casework.operators.grouping import union_all
from casework.streaming.runner import AVAILABLE_NOW, StreamTrigger, upsert_stream


def stream_monthly_activity(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly counts of items, analyses and warrants in ``monthly_activity``."""
    events = union_all(
        pace.read(spark, source, table).select(
            F.trunc(date_column, "month").alias("month_start"),
            F.lit(METRIC_LABELS[metric]).alias("metric"),
        )
        for metric, (table, date_column) in COUNT_METRIC_SOURCES.items()
    )
    counts = events.groupBy("month_start", "metric").agg(F.count("*").alias("total"))
    return upsert_stream(
        store, "monthly_activity", counts, ["month_start", "metric"], pace
    )

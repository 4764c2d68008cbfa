"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

# Joins rely on adaptive query execution (AQE) to split skewed partitions. By default, Spark skips
# this optimization for a join whose partitioning a later step could reuse.
_SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job over twenty relations generates hundreds of classes; cache them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("casework")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    enable_skew_splitting(spark)
    return spark


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply SQL settings without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def enable_skew_splitting(spark: SparkSession) -> None:
    """Enable AQE skew join optimization for every join."""
    set_if_unset(spark, _SKEW_SETTINGS)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> Iterator[tuple[Name, Result]]:
    """Run independent Spark actions concurrently and yield each name and result on completion.

    A failure does not cancel the other actions. The first exception is raised after all successful
    results have been yielded.
    """
    failures = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        future_to_name = {
            pool.submit(inheritable_thread_target(spark)(action)): name
            for name, action in actions.items()
        }
        for future in as_completed(future_to_name):
            if future.exception() is None:
                yield future_to_name[future], future.result()
            else:
                failures.append(future.exception())
    if failures:
        raise failures[0]

"""Per-group operators that use partial aggregation to combine hot keys before the shuffle."""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.casework.taskRows"

_DEFAULT_TASK_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Union as a balanced tree, because Spark re-analyses both inputs of every union.
    left = union_all(dfs[: len(dfs) // 2])
    right = union_all(dfs[len(dfs) // 2 :])
    return left.unionByName(right, allowMissingColumns=True)


def repartition_if_large(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition before a high-cardinality aggregation to bound each task's hash table size.

    Counts the rows eagerly. If there are too many for the session's parallelism, they are
    repartitioned by ``key_cols`` into as many partitions as needed, and an aggregation grouped by
    at least those columns needs no further shuffle. Duplicate rows then go to the same task, where
    they share one hash table entry.
    """
    return copartition_if_large([df], *key_cols)[0]


def copartition_if_large(dfs: Sequence[DataFrame], *key_cols: str) -> list[DataFrame]:
    """Like ``repartition_if_large``, but co-partition ``dfs`` for a join on ``key_cols``."""
    spark = dfs[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    num_tasks = ceil(max(df.count() for df in dfs) / rows_per_task)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return list(dfs)
    return [df.repartition(num_tasks, *key_cols) for df in dfs]


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = F.max(F.struct(*order_cols, *other_cols)).alias("last")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "last.*")
        .select(*df.columns)
    )


def relational_divide(
    candidates: DataFrame, pairs: DataFrame, required: DataFrame, on: str
) -> DataFrame:
    """Return the ``candidates`` linked to every ``required`` value through ``pairs``.

    ``required`` has a single column. ``pairs`` has that column and ``on``, and must contain only
    required values. Duplicates are ignored, and all candidates match if ``required`` is empty.
    """
    (value_col,) = required.columns
    required_count = required.agg(F.count_distinct(value_col)).scalar()
    match_counts = pairs.groupBy(on).agg(F.count_distinct(value_col).alias("covered"))
    return (
        candidates.join(match_counts, on, "left")
        .filter(F.coalesce("covered", F.lit(0)) == required_count)
        .drop("covered")
    )

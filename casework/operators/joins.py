"""Join helpers that let adaptive query execution (AQE) split skewed partitions across tasks.

Spark splits a skewed join partition only if both sides come directly from a shuffle, and never on
the nullable side of an outer join. These helpers build plans that meet those conditions. None
forces a broadcast: Spark chooses one when runtime statistics show that a side is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

BROADCAST_KEYS_SETTING = "spark.casework.broadcastKeys"

# About 25 MB as a hash table, and each concurrent action builds its own copy.
_DEFAULT_MAX_BROADCAST_KEYS = 400_000

_PARTITION_COUNT_UPPER_BOUND = 10_000_000


def disable_broadcast_if_large(keys_df: DataFrame) -> DataFrame:
    """Eagerly count the materialized ``keys_df`` and prevent its broadcast if it is too large.

    Spark estimates table size from file size. Ids compress so well that millions of them fit under
    the broadcast threshold, even though each takes over fifty bytes in a hash table.
    """
    max_keys = int(
        keys_df.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(_DEFAULT_MAX_BROADCAST_KEYS)
        )
    )
    return keys_df.hint("shuffle_hash") if keys_df.count() > max_keys else keys_df


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Return the same rows with their output partitioning hidden from the planner.

    The ``coalesce`` merges no partitions and moves no data, but a downstream join gets its own
    shuffle.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to an aggregate with one row per key.

    In a plain join, the final aggregation would run in the same stage as the join, forcing all
    rows of a hot key into one task.
    """
    return df.join(
        clear_partitioning(agg_df), [on] if isinstance(on, str) else list(on), how
    )


def semi_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Return rows of ``left`` whose join key is in ``right``. Either side may be skewed."""
    return join_aggregate(left, right.select(*on).distinct(), on, "left_semi").select(
        *left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Return rows of ``left`` whose key is null or not in ``right``. Either side may be skewed."""
    return join_aggregate(left, right.select(*on).distinct(), on, "left_anti").select(
        *left.columns
    )


def skewed_left_join(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left outer join ``parents`` to ``children``, which may be skewed on the join key."""
    unmatched_parents = anti_join(parents, children, on)
    return parents.join(children, on).unionByName(
        unmatched_parents, allowMissingColumns=True
    )

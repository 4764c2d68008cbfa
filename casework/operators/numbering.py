"""Consecutive row numbering without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.ordered import SLICE_COLUMN, sort_into_slices
from casework.sources.scratch import checkpoint


def number_rows(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    start_after: Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers per ``group_col``, sorted by ``order_cols``.

    ``start_after`` maps each group to the number to continue from; rows in any other group get
    null. The rows are range-partitioned, sorted and checkpointed, so that losing an executor cannot
    change the numbering. A row's number is derived from its position within its partition plus its
    group's row count in earlier partitions.
    """
    sliced_df = sort_into_slices(df, [group_col, *order_cols])
    indexed_df = checkpoint(
        sliced_df.withColumn("_place", F.monotonically_increasing_id())
    )
    start = F.map_from_arrays(F.lit(list(start_after)), F.array(*start_after.values()))[
        F.col(group_col)
    ]
    running_count = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy(SLICE_COLUMN)
    )
    # Safe to broadcast: at most one row per partition and group, regardless of data size.
    offsets_df = (
        indexed_df.filter(F.col(group_col).isin(list(start_after)))
        .groupBy(group_col, SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            group_col,
            SLICE_COLUMN,
            (start + running_count - F.col("_last")).alias("_shift"),
        )
    )
    joined_df = indexed_df.join(
        F.broadcast(offsets_df), [group_col, SLICE_COLUMN], "left"
    )
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def max_id_subquery(df: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the maximum of ``id_col``, defaulting to 0."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()

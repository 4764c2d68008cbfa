"""Skew-tolerant running aggregates and lag/lead values for groups of any size.

A window function processes each group in a single task. When a group is too large for that,
``with_window_measures`` range-partitions the sorted rows into slices, applies the window per slice,
and propagates a one-row summary of each slice across slice boundaries. The result is identical to
that of the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casework.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"

# Groups with fewer rows than this threshold are never worth slicing.
LARGE_GROUP_SETTING = "spark.casework.largeGroupRows"
_DEFAULT_LARGE_GROUP_ROWS = 20_000

# Expected number of sampled rows for a group at the threshold, when estimating group sizes.
_MIN_SAMPLE_HITS = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's rows up to and including the current one."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order: Column) -> Column:
        return self.aggregate(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class AdjacentRowValue:
    """The lag (``step`` -1) or lead (``step`` +1) of a non-nullable ``value``."""

    value: Column
    step: int

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value, self.step).over(window)

    def summary(self, order: Column) -> Column:
        return (F.max_by if self.step < 0 else F.min_by)(self.value, order)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lead(summary, self.step).over(slice_window)

    def merge(self, local_value: Column, carry_value: Column) -> Column:
        return F.coalesce(local_value, carry_value)


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum measure, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum measure, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest)


def previous_row(*columns: str) -> AdjacentRowValue:
    """Build a lag measure: a struct of the previous row's ``columns``, null in the first row."""
    return AdjacentRowValue(F.struct(*columns), -1)


def next_row(*columns: str) -> AdjacentRowValue:
    """Build a lead measure: a struct of the next row's ``columns``, null in the last row."""
    return AdjacentRowValue(F.struct(*columns), 1)


def sort_into_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, adding the partition id as ``SLICE_COLUMN``.

    Spark picks the range boundaries by sampling, so checkpoint the result before reading it twice.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(SLICE_COLUMN, F.spark_partition_id())


def with_window_measures(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    **measures: RunningAggregate | AdjacentRowValue,
) -> DataFrame:
    """Add a column for each of ``measures``, computed per ``group`` in ascending ``order``.

    ``group`` must not be null, and ``order`` must end with a tiebreaker that is unique within each
    group, such as an id. Triggers a Spark job over those two columns to detect skew.
    """
    if _has_large_group(df, group, order):
        return with_sliced_window_measures(df, group, order, **measures)
    return _apply_window_measures(
        df, Window.partitionBy(group).orderBy(*order), measures
    )


def with_sliced_window_measures(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    **measures: RunningAggregate | AdjacentRowValue,
) -> DataFrame:
    """Like ``with_window_measures``, but always slice. Use when large groups are expected."""
    sliced_df = checkpoint(sort_into_slices(df, [group, *order]))
    # Only a slice's first and last group can cross a boundary, so both broadcasts here have at most
    # two rows per partition.
    boundary_groups = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.explode(F.array(F.min(group), F.max(group))).alias(group)
    )
    slice_window = Window.partitionBy(group).orderBy(SLICE_COLUMN)
    carry_cols = (
        measure.carried(F.col(name), slice_window).alias(name)
        for name, measure in measures.items()
    )
    carry_df = (
        sliced_df.join(F.broadcast(boundary_groups), [group, SLICE_COLUMN], "left_semi")
        .groupBy(group, SLICE_COLUMN)
        .agg(
            *(
                measure.summary(F.struct(*order)).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(group, SLICE_COLUMN, F.struct(*carry_cols).alias("_carry"))
    )
    merged_cols = {
        name: measure.merge(F.col(name), F.col("_carry")[name])
        for name, measure in measures.items()
    }
    return (
        _apply_window_measures(
            sliced_df, Window.partitionBy(group, SLICE_COLUMN).orderBy(*order), measures
        )
        .join(F.broadcast(carry_df), [group, SLICE_COLUMN], "left")
        .withColumns(merged_cols)
        .select(*df.columns, *measures)
    )


def _apply_window_measures(
    df: DataFrame,
    window: WindowSpec,
    measures: Mapping[str, RunningAggregate | AdjacentRowValue],
) -> DataFrame:
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _has_large_group(df: DataFrame, group: str, order: Sequence[str]) -> bool:
    """Estimate whether any group reaches both the row threshold and the mean partition size.

    The estimate only selects the execution strategy and does not affect the result.
    """
    conf = df.sparkSession.conf
    row_threshold = int(conf.get(LARGE_GROUP_SETTING, str(_DEFAULT_LARGE_GROUP_ROWS)))
    sample_modulus = ceil(row_threshold / _MIN_SAMPLE_HITS)
    # Unlike sample(), a filter on a hash is pushed down below any upstream shuffles.
    sample_df = df.filter(F.pmod(F.xxhash64(order[-1]), F.lit(sample_modulus)) == 0)
    group_sizes = sample_df.groupBy(group).agg(
        (F.count("*") * sample_modulus).alias("size")
    )
    max_size, total_rows = (
        group_sizes.agg(F.max("size"), F.sum("size")).fillna(0).first()
    )
    return max_size >= max(
        row_threshold, total_rows / int(conf.get("spark.sql.shuffle.partitions"))
    )

"""Test helpers for comparing results, checking query plans and configuring Spark."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casework.model.exports import EXPORT_SCHEMAS
from casework.operators.ordered import LARGE_GROUP_SETTING
from casework.sources.snapshots import Snapshot
from casework.statements import load_statement

# Force small inputs through the code paths used for large data: shuffle joins, multiple
# partitions and splitting of large groups.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    LARGE_GROUP_SETTING: "2",
}


def make_df(spark: SparkSession, schema: str, records: Iterable[Iterable]) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers to read it."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def to_sorted_tuples(records: Iterable[Iterable]) -> list[tuple]:
    """Convert records to tuples and sort them, nulls first."""
    return sorted(
        map(tuple, records), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return to_sorted_tuples(df.select(*columns or df.columns).collect())


def values(df: DataFrame, column: str) -> list:
    """Collect one column of a small DataFrame, preserving row order."""
    return [row[column] for row in df.collect()]


def query_duckdb(export_dir: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an export directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table in EXPORT_SCHEMAS:
            path = Path(export_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(query)
        return result.columns, to_sorted_tuples(map(_to_spark_value, result.fetchall()))


def _to_spark_value(value: object) -> object:
    """Recursively convert DuckDB structs to tuples so that they compare equal to Spark Rows."""
    if isinstance(value, dict):
        return _to_spark_value(tuple(value.values()))
    return (
        type(value)(map(_to_spark_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, export_dir: str | Path
) -> None:
    columns, expected = query_duckdb(export_dir, load_statement(statement_name))
    assert result_df.columns == columns
    assert rows(result_df) == [
        tuple(
            pytest.approx(cell, rel=1e-12) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in expected
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` itself was collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable(plan: str) -> None:
    """Assert the plan has no cross join, row-at-a-time UDF, or single-partition sort or Python step."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert not re.search(
        r"MapInArrow .*\n.*(TakeOrdered|Exchange SinglePartition)", plan
    )


@contextmanager
def scalable_writes() -> Iterator[list[str]]:
    """Run ``assert_scalable`` on every Parquet write in the block, including temporary tables.

    Yields the list in which the physical plans of those writes are captured.
    """
    original_write = DataFrameWriter.parquet
    plans = []

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan := get_physical_plan(writer._df))
        assert_scalable(plan)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield plans


def count_column_scans(column: str, plans: Iterable[str]) -> int:
    """Count the Parquet scans in the physical ``plans`` that read a column named ``column``."""
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", "".join(plans)))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at_publish(after: int = 0, once_visible: bool = False) -> Iterator[None]:
    """Inject a publish failure after ``after`` successful publishes and expect the block to raise it."""
    original_publish = Snapshot.publish
    allowed_calls = iter(range(after))

    def failing_publish(snapshot: Snapshot) -> Snapshot:
        if next(allowed_calls, None) is not None:
            return original_publish(snapshot)
        if once_visible:
            original_publish(snapshot)
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Snapshot, "publish", failing_publish)
        yield

"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from casework.sources.files import TemporaryFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint folder.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted on application exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir()).path
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that every executor can access and that is deleted on application exit."""
    return TemporaryFolder(spark, f"{get_checkpoint_folder(spark)}/casework-scratch")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table that is deleted on application exit.

    Prefer this to ``checkpoint`` for join inputs. A table gives Spark accurate size statistics,
    whereas a checkpoint inherits the size estimate of its plan, and in iterative self-joins those
    estimates multiply until query planning stalls.
    """
    return _write_scratch_table(
        create_scratch_folder(df.sparkSession), df, df.sparkSession
    )


class ScratchSpace:
    """A context manager that creates tables like ``materialize`` and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def table(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df``, then release ``replacing``, such as a previous iteration's table."""
        folder = create_scratch_folder(self._spark)
        table = _write_scratch_table(folder, df, self._spark)
        self._folders[table] = folder
        if replacing is not None:
            self.release(replacing)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete scratch tables early. DataFrames not created by this instance are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)


def _write_scratch_table(
    folder: TemporaryFolder, df: DataFrame, spark: SparkSession
) -> DataFrame:
    df.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder.path}/rows")

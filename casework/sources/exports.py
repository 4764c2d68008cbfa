"""Readers for an export folder, which contains one NAME.parquet file or directory per table.

Schemas are always explicit, never inferred.
"""

from pyspark.sql import DataFrame, SparkSession

from casework.model.exports import EXPORT_SCHEMAS
from casework.sources.files import Folder


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table or feed."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_export(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an exported table or feed as a stream, picking up new files as they arrive."""
    if f"{name}.parquet" not in Folder(spark, folder).names():
        raise FileNotFoundError(f"{folder}/{name}.parquet")
    reader = spark.readStream.schema(EXPORT_SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")

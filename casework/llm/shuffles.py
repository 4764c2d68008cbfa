"""Shuffle helpers for vectorized operators.

A Spark row costs far more than a record of a few numbers, and some operators produce one such
record per word in the corpus. To cut that overhead they emit *bundles*: single rows that pack all
records from one text block for one ``bucket``. Spark groups and compresses bundles like any other
rows. Fields are stored as binary columns because Spark converts arrays element by element and
shuffles 40% more data for them.

Larger corpora have more buckets and therefore smaller bundles, at worst one row per record.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casework.llm.kernels.arrays import lengths_to_offsets, run_bounds

# Bytes of text that a task buffers before emitting bundles.
BLOCK_BYTES = 4 << 20

_MAX_TASKS = 1 << 17

Batches = Iterator[pa.RecordBatch]

# Records in columnar form, with one array per field.
Records = dict[str, np.ndarray]


def bundle_schema(*fields: str) -> str:
    """Return the DDL schema for bundles whose records have the given fields."""
    return ", ".join(["bucket int", "size int", *(f"{name} binary" for name in fields)])


def bundle_records(buckets: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack signed integer fields into one bundle per bucket, preserving record order."""
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    bounds = run_bounds(downcast_buckets[order])

    def encode_field(values: np.ndarray) -> pa.Array:
        # Split values into byte planes (all first bytes, then all second bytes, and so on) so
        # that the unused high bytes compress well.
        planes = values[order].view(np.uint8).reshape(-1, values.itemsize).T
        return pa.array(
            (planes[:, start:end].tobytes() for start, end in pairwise(bounds)),
            pa.binary(),
        )

    header = {"bucket": downcast_buckets[order[bounds[:-1]]], "size": np.diff(bounds)}
    header = {name: values.astype(np.int32) for name, values in header.items()}
    return pa.record_batch(
        header | {name: encode_field(values) for name, values in fields.items()}
    )


def unbundle_records(bundles: pa.RecordBatch | pa.Table) -> Records:
    """Unpack bundles into records with int64 fields. Null fields are decoded as zeros."""
    bounds = lengths_to_offsets(bundles["size"].to_numpy()).tolist()

    def decode_field(column: pa.Array) -> np.ndarray:
        values = np.zeros(bounds[-1], np.int64)
        for (start, end), planes in zip(
            pairwise(bounds), column.to_pylist(), strict=True
        ):
            if planes:
                planes = np.frombuffer(planes, np.uint8).reshape(-1, end - start)
                values[start:end] = np.stack(planes, axis=1).view(f"i{len(planes)}")[
                    :, 0
                ]
        return values

    fields = bundles.drop_columns(["bucket", "size"])
    return dict(
        zip(fields.column_names, map(decode_field, fields.columns), strict=True)
    )


def iter_buckets(bundles: Batches) -> Iterator[tuple[int, Iterator[Records]]]:
    """Yield each bucket with an iterator of its record batches. Input must be sorted by bucket."""
    runs = (
        (batch["bucket"][start].as_py(), batch[start:end])
        for batch in bundles
        for start, end in pairwise(run_bounds(batch["bucket"].to_numpy()))
    )
    for bucket, bucket_runs in groupby(runs, itemgetter(0)):
        yield bucket, (unbundle_records(batch_slice) for _, batch_slice in bucket_runs)


def repartition_by_bucket(bundles: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition and sort bundles for ``iter_buckets``, keeping each bucket in one partition.

    Buckets are assigned round-robin. Hash partitioning would cause skew, giving some tasks
    several times the work.
    """
    partitioned = bundles.repartitionById(min(n_buckets, _MAX_TASKS), "bucket")
    return partitioned.sortWithinPartitions("bucket")


def rebalance_bundles(bundles: DataFrame) -> DataFrame:
    """Partition and sort bundles like ``repartition_by_bucket``, but split skewed buckets.

    Use this only when any task can process any bundle.
    """
    return bundles.hint("rebalance", "bucket").sortWithinPartitions("bucket")


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Group by the long column ``key`` and apply ``func`` to batches of complete groups.

    Unlike ``applyInArrow``, this avoids one call per group. The caller must bound the group sizes,
    and pass sort columns as ``order`` if the result of ``func`` depends on row order within a group.
    """

    def map_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(batch[key].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield func(batch[:last_group_start])
        yield from map(func, pending)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(map_partition, schema)
    )

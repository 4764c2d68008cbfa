"""First-come, first-served conflict resolution for batches that claim their keys atomically."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.graphs import connected_components
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate, anti_join
from casework.sources.scratch import ScratchSpace, materialize

_MAX_HEAD_CLAIMS = 1_000_000
_REJECTED_CLAIMS_PER_BATCH = 10_000


def find_rejected_claims(
    claims: DataFrame, head_claims: int = _MAX_HEAD_CLAIMS
) -> DataFrame:
    """Resolve the distinct ``claims(batch_id, key)`` as if batches were processed sequentially.

    A batch is accepted unless an accepted batch with a lower id claims one of its keys, so a
    rejected batch never blocks another. For every rejected batch, the result contains at least one
    claim that conflicts with an accepted batch.

    Each iteration accepts all batches that have the lowest id for every key they claim, and rejects
    those that conflict with them. This resolves isolated conflicts and hot keys immediately, but
    advances only one step along a chain of overlapping batches. If an iteration fails to halve the
    conflicts, the next one splits them into connected components and scans those in parallel. Each
    scan tracks at most ``head_claims`` accepted claims that later batches still contend for, and
    defers the rest of its component to the next iteration once it reaches that limit.
    """
    rejected_dfs = [claims.limit(0)]
    conflicts = None
    previous_count = None
    with ScratchSpace(claims.sparkSession) as scratch:
        while True:
            conflicts = scratch.table(
                _find_conflicting_claims(claims), replacing=conflicts
            )
            conflict_count = conflicts.count()
            if conflict_count == 0:
                return union_all(rejected_dfs)

            if previous_count is not None and 2 * conflict_count > previous_count:
                rejected, previous_count = (
                    _lost_in_tangles(conflicts, head_claims),
                    None,
                )
            else:
                blocked_claims = conflicts.filter(
                    F.col("batch_id") != F.col("first_in_line")
                )
                blocked_batches = blocked_claims.select(
                    F.col("batch_id").alias("first_in_line")
                )
                rejected = anti_join(blocked_claims, blocked_batches, "first_in_line")
                previous_count = conflict_count
            rejected_dfs.append(materialize(rejected.select("batch_id", "key")))
            claims = anti_join(conflicts, rejected_dfs[-1], "batch_id").select(
                "batch_id", "key"
            )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return claims on keys shared by multiple batches, with each key's min and max batch id."""
    contended_keys = (
        claims.groupBy("key")
        .agg(
            F.min("batch_id").alias("first_in_line"),
            F.max("batch_id").alias("last_in_line"),
        )
        .filter(F.col("first_in_line") < F.col("last_in_line"))
    )
    return join_aggregate(claims, contended_keys, "key")


def _lost_in_tangles(disputed: DataFrame, head_claims: int) -> DataFrame:
    """Find rejected claims by scanning each connected component of conflicts in batch id order."""

    # Nested so they are pickled by value and executors do not need this package installed.
    def resolve_component(component: Iterable[dict]) -> Iterator[dict]:
        held_keys = set()
        for batch_id, batch_claims in groupby(component, itemgetter("batch_id")):
            last_batch_by_key = {
                claim["key"]: claim["last_in_line"] for claim in batch_claims
            }
            if conflicting_keys := held_keys.intersection(last_batch_by_key):
                yield from (
                    {"batch_id": batch_id, "key": key} for key in conflicting_keys
                )
            elif len(held_keys) < head_claims:
                held_keys.update(last_batch_by_key)
            else:
                return
            held_keys.difference_update(
                key for key, last in last_batch_by_key.items() if last == batch_id
            )

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        claims = (
            claim
            for record_batch in record_batches
            for claim in record_batch.to_pylist()
        )
        components = groupby(claims, itemgetter("tangle"))
        rejected = (
            claim
            for _, component in components
            for claim in resolve_component(component)
        )
        while chunk := list(islice(rejected, _REJECTED_CLAIMS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    edges = disputed.select(
        F.col("batch_id").alias("a"), F.col("first_in_line").alias("b")
    )
    return (
        disputed.join(
            connected_components(edges).toDF("batch_id", "tangle"), "batch_id"
        )
        .repartition("tangle")
        .sortWithinPartitions("tangle", "batch_id")
        .mapInArrow(resolve_partition, disputed.select("batch_id", "key").schema)
    )

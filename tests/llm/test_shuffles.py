from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casework.llm.shuffles import (
    rebalance_bundles,
    bundle_schema,
    bundle_records,
    iter_buckets,
    repartition_by_bucket,
    map_groups,
    unbundle_records,
)
from tests.support import make_df, get_physical_plan, settings, values

VALUE_BUNDLE_SCHEMA = bundle_schema("value")


@pytest.mark.parametrize("buckets", [1, 5, 300])
def test_single_shuffle_routes_each_record_to_its_bucket_exactly_once(spark, buckets):
    def assign_bucket(ids):
        """Assign skewed buckets, with more than a third of the IDs in bucket 0."""
        return ids % buckets * (ids % 3 > 0)

    def bundle_batches(batches):
        for batch in batches:
            yield bundle_records(
                assign_bucket(batch["id"].to_numpy()), value=batch["id"].to_numpy()
            )

    bundles_df = spark.range(3000, numPartitions=3).mapInArrow(
        bundle_batches, VALUE_BUNDLE_SCHEMA
    )
    for shuffled_df in repartition_by_bucket(bundles_df, buckets), rebalance_bundles(
        bundles_df
    ):
        assert get_physical_plan(shuffled_df).count("Exchange") == 1
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
            batches = shuffled_df.toArrow().to_batches()
        actual = [
            (record_id, bucket)
            for bucket, chunks in iter_buckets(batches)
            for chunk in chunks
            for record_id in chunk["value"].tolist()
        ]
        assert sorted(actual) == [
            (record_id, assign_bucket(record_id)) for record_id in range(3000)
        ]


def test_each_bucket_maps_to_a_separate_partition(spark):
    bundles_df = make_df(
        spark, VALUE_BUNDLE_SCHEMA, [(bucket % 20, 0, None) for bucket in range(60)]
    )
    partition_ids_df = repartition_by_bucket(bundles_df, 20).select(
        F.spark_partition_id().alias("task")
    )
    assert Counter(values(partition_ids_df, "task")) == dict.fromkeys(range(20), 3)


def test_preserves_record_order_within_bundle():
    bundles = bundle_records(
        np.array([70_000, 2, 70_000, 2]), value=np.int16([4, -300, 2, 1])
    )
    assert bundles["bucket"].to_pylist() == [2, 70_000]
    assert unbundle_records(bundles)["value"].tolist() == [-300, 1, 4, 2]
    assert unbundle_records(bundles[1:])["value"].tolist() == [4, 2]
    assert len(bundle_records(np.zeros(0, int), value=np.zeros(0, int))) == 0


def test_map_groups_sorts_rows_within_group(spark):
    def collect_members(group):
        return pa.record_batch({"members": [group["member"].to_pylist()]})

    members_df = make_df(spark, "key long, member long", [(1, 3), (1, 1), (1, 2)])
    groups_df = map_groups(
        members_df, "key", collect_members, "members array<long>", order=["member"]
    )
    assert values(groups_df, "members") == [[1, 2, 3]]

"""Physical plan tests: pushdown to the scans, skew handling and shuffle partition counts."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casework import CaseDatabase
from casework.catalog import JOBS
from casework.model.exports import TABLE_SCHEMAS
from casework.operators.grouping import TASK_ROWS_SETTING
from casework.operators.joins import (
    skewed_left_join,
    join_aggregate,
    semi_join,
    anti_join,
)
from tests.records import link, transfer
from tests.support import (
    assert_matches_statement,
    assert_scalable,
    get_physical_plan,
    scalable_writes,
    settings,
)

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "store" not in inspect.signature(job).parameters
]

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
SMALL_TASK_SETTINGS = {TASK_ROWS_SETTING: "20", "spark.sql.shuffle.partitions": "2"}


@pytest.fixture
def plan(spark, data_dir):
    """Yield a function that returns a job's physical plan with auto-broadcast disabled."""
    with settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda name: get_physical_plan(
            JOBS[name](spark, str(data_dir / "sf0.001"))
        )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_product_row_udf_or_unpartitioned_window(plan, name):
    assert_scalable(plan(name))


def test_foreign_key_check_scans_each_table_once_without_joins(plan):
    physical_plan = plan("check_foreign_keys")
    assert sorted(re.findall(r"(\w+)\.parquet\]", physical_plan)) == sorted(
        TABLE_SCHEMAS
    )
    assert physical_plan.count("Exchange") == 3 and "Join" not in physical_plan


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("monthly_report", "GreaterThanOrEqual(analysis_date,2024-08-01)", "findings"),
        ("open_cases_by_crime", "IsNull(close_date)", "investigation_tid"),
        ("custody_handlers", "EqualTo(link_type,part_of)", "transfer_reason"),
        ("guard_warrant_case_open", "EqualTo(table_name,warrant)", "row_fields"),
        (
            "current_custody",
            "LessThan(scanned_at,2025-07-01T00:00)",
            "custody_timestamp",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan, name, pushed, unread):
    physical_plan = plan(name)
    assert pushed in physical_plan
    assert unread not in physical_plan


def test_rankings_apply_window_group_limit_before_shuffle(plan):
    keys = re.findall(
        r"WindowGroupLimit \[(\w+).*Partial", plan("recommend_case_handlers")
    )
    assert set(keys) == {"case_id", "basis"}


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: join_aggregate(df, df.groupBy("key").count(), "key"),
        lambda df, keys_df: join_aggregate(
            df, df.groupBy("key").count(), "key", "left"
        ).distinct(),
        lambda df, keys_df: semi_join(df, keys_df, "key"),
        lambda df, keys_df: anti_join(df, keys_df.filter("key > 9"), "key"),
        lambda df, keys_df: skewed_left_join(keys_df, df, "key"),
    ],
)
def test_join_splits_skewed_partition(spark, join):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    with settings(spark, SMALL_SKEW_SETTINGS):
        joined_df = join(df, spark.range(30_000).toDF("key"))
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)


def test_open_case_handlers_splits_skewed_partition(spark):
    cases_df = spark.range(150_000).selectExpr(
        "id AS case_id",
        "DATE '2024-08-01' AS open_date",
        "date(NULL) AS close_date",
        "1 AS investigation_tid",
    )
    links_df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS personnel_id",
        "'handle' AS link_type",
        "if(id % 3 = 0, 0, id) AS case_id",
    )
    db = CaseDatabase({"case_record": cases_df, "staff_link": links_df}.get)
    with settings(spark, SMALL_SKEW_SETTINGS):
        handlers_df = JOBS["open_case_handlers"](spark, db)
        assert len(handlers_df.collect()) == 150_000
        assert "skew=true" in get_physical_plan(handlers_df)


def test_evidence_custody_outer_joins_handlers_once_and_splits_skewed_partition(spark):
    ids_df = spark.range(0, 150_000, numPartitions=8)
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    overrides = {
        "evidence_items": {"evidence_id": F.col("id")},
        "chain_of_custody": {"custody_id": F.xxhash64("id"), "evidence_id": skewed_id},
        "staff_link": {"custody_id": F.xxhash64("id"), "link_type": F.lit("part_of")},
    }

    def make_table(name):
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        cols = (
            overrides[name].get(f.name, F.lit(None)).cast(f.dataType) for f in schema
        )
        return ids_df.select(*cols).toDF(*schema.names)

    with settings(spark, SMALL_SKEW_SETTINGS), scalable_writes() as plans:
        result_df = JOBS["evidence_custody_outer"](spark, CaseDatabase(make_table))
        assert len(result_df.collect()) == 150_000 + 49_999
        plans.append(get_physical_plan(result_df))
    assert len(re.findall(r"Join\S* \[custody_id", "".join(plans))) == 1
    assert "skew=true" in plans[-1]


def get_shuffle_partition_counts(spark, exports, job_name, num_rows):
    """Run a job with every input row duplicated and return its (shuffle keys, partition count)s."""
    source = exports(
        chain_of_custody=[transfer(n, n % 7, 1) for n in range(num_rows)] * 2,
        staff_link=[link("part_of", n % 3, custody_id=n + 5) for n in range(num_rows)]
        * 2,
    )
    with settings(spark, SMALL_TASK_SETTINGS), scalable_writes() as plans:
        result_df = JOBS[job_name](spark, source)
        plans.append(get_physical_plan(result_df))
        assert_matches_statement(result_df, job_name, source)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", "".join(plans))
    return {(re.sub(r"#\w+", "", keys), int(count)) for keys, count in shuffles}


@pytest.mark.parametrize("transfers", [50, 150])
def test_foreign_key_check_scales_partitions_with_input_size(spark, exports, transfers):
    shuffles = get_shuffle_partition_counts(
        spark, exports, "check_foreign_keys", transfers
    )
    assert sorted(count for _, count in shuffles) == [
        2,
        transfers // 10,
        transfers // 10,
    ]


def test_quarantine_rewrites_large_tables_in_bounded_partitions(spark, exports):
    shuffles = get_shuffle_partition_counts(spark, exports, "quarantine_orphans", 50)
    assert {
        ("personnel_id, custody_id", 5),
        ("custody_id, case_id, evidence_id", 5),
    } <= shuffles


def test_integrity_audit_counts_primary_keys_in_bounded_partitions(spark, exports):
    shuffles = get_shuffle_partition_counts(spark, exports, "integrity_audit", 50)
    assert ("table, first_id, second_id, third_id, entry", 15) in shuffles

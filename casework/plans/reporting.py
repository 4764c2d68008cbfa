"""Publish the basic and advanced report sets, and backfill the monthly metrics."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.analytics import cases, custody, evidence, staffing, warrants
from casework.analytics.monthly import compute_monthly_metrics
from casework.model.exports import EXPORT_DATE
from casework.plans.summaries import row_counts
from casework.plans.updates import budget_raise
from casework.session import run_concurrently
from casework.sources.database import CaseDatabase, Source, open_for_writing
from casework.sources.snapshots import Snapshot, Table

Report = Callable[[SparkSession, CaseDatabase], DataFrame]

MONTHLY_FIGURES = "monthly_figures"

BASIC_REPORTS = (
    cases.open_cases_by_crime,
    staffing.open_case_handlers,
    staffing.active_analysts,
    staffing.multi_case_handlers,
    evidence.same_type_evidence_pairs,
    custody.custody_handlers,
    warrants.search_arrest_warrants,
    custody.custody_log,
    cases.case_activity_timeline,
    cases.long_cases_with_transfers,
    staffing.former_staff_without_events,
    warrants.warrant_participants,
    cases.closure_time_by_crime,
    cases.frequent_open_crimes,
    cases.long_running_cases,
)

ADVANCED_REPORTS = (
    evidence.cases_fully_analyzed,
    warrants.evidence_after_warrant,
    evidence.bio_evidence_cases,
    cases.cases_without_evidence,
    staffing.high_achievers_by_department,
    staffing.handled_all_evidence_types,
    warrants.above_average_warrant_cases,
    cases.closed_case_resources,
    custody.evidence_custody_outer,
    custody.custody_chain_status,
)


def run_basic_reports(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Publish the fifteen basic reports for ``as_of``, and return the row count of each."""
    reports = {report.__name__: report for report in BASIC_REPORTS}
    reports["long_running_cases"] = partial(cases.long_running_cases, as_of=as_of)
    return publish_reports(
        open_for_writing(spark, source, store), "basic", str(as_of), reports
    )


def run_advanced_reports(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Publish the budget raise for ``as_of`` and the ten advanced reports; return row counts."""
    store = open_for_writing(spark, source, store).snapshot.store
    budget_raise(spark, source, store, as_of)
    reports = {report.__name__: report for report in ADVANCED_REPORTS}
    reports["budget_raise"] = lambda _, db: db.relation("department")
    return publish_reports(
        open_for_writing(spark, source, store), "advanced", str(as_of), reports
    )


def publish_reports(
    db: CaseDatabase, set_name: str, edition: str, reports: Mapping[str, Report]
) -> DataFrame:
    """Publish each report as a separate table as soon as it is written; return the row counts.

    A rerun for the same ``edition`` writes only the missing reports. It reads the snapshot version
    pinned by the first run, so all reports in an edition are based on the same data.
    """
    snapshot, spark, progress_key = (
        db.snapshot,
        db.snapshot.spark,
        f"{set_name} reports",
    )
    progress = snapshot.marks.get(progress_key)
    if progress is None or progress["edition"] != edition:
        progress = {"edition": edition, "version": snapshot.version, "done": []}
    pinned_db = replace(
        db, snapshot=Snapshot.open(spark, snapshot.store, progress["version"])
    )

    def write_report(name: str) -> Table:
        return db.snapshot.write(name, reports[name](spark, pinned_db))

    pending = {
        name: partial(write_report, name)
        for name in reports
        if name not in progress["done"]
    }
    for name, table in run_concurrently(spark, pending):
        progress = {**progress, "done": [*progress["done"], name]}
        snapshot = (
            snapshot.with_tables({name: table})
            .with_mark(progress_key, progress)
            .publish()
        )
    return row_counts({name: snapshot.read(name) for name in reports}, "report")


def monthly_report_backfill(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write the monthly metrics to a table partitioned by month, and return that table.

    By default, all months are computed in one pass. If ``month`` is set (to any day of the month),
    only that partition is recomputed and overwritten; the others are left unchanged.
    """
    db = open_for_writing(spark, source, store)
    metrics = compute_monthly_metrics(db, month).withColumn(
        "month", F.col("month_start")
    )
    partition_value = None if month is None else str(month.replace(day=1))
    staged = db.snapshot.replace_partitions(
        MONTHLY_FIGURES, metrics, "month", partition_value
    )
    return staged.publish().read(MONTHLY_FIGURES)

"""Tests for publishing report sets and backfilling monthly metrics."""

from datetime import date

import pytest

from casework import Snapshot, open_database
from casework.plans import reporting
from casework.plans.direct import delete_rows
from tests.records import add_file, case, day, department, item, link, person
from tests.support import (
    assert_matches_statement,
    make_df,
    rows,
    stopped_at_publish,
    values,
)


def test_restart_writes_only_missing_reports(spark, data_dir, store):
    source = str(data_dir / "sf0.001")
    with stopped_at_publish(after=4):
        reporting.run_basic_reports(spark, source, store)
    completed_tables = Snapshot.open(spark, store).tables
    assert len(completed_tables) == 4

    reporting.run_basic_reports(spark, source, store)
    snapshot = Snapshot.open(spark, store)
    assert snapshot.version == len(snapshot.tables) == 15
    assert all(
        snapshot.tables[name] == table for name, table in completed_tables.items()
    )
    for name in snapshot.tables:
        assert_matches_statement(snapshot.read(name), name, source)


def test_edition_reads_same_snapshot_version_after_restart(spark, exports, store):
    source = exports(case_record=[case(1), case(2)])

    def get_all_cases(_, db):
        return db.relation("case_record")

    def publish(edition, second_report):
        reports = {"first": get_all_cases, "second": second_report}
        db = open_database(spark, source, store)
        return rows(reporting.publish_reports(db, "daily", edition, reports))

    with pytest.raises(ValueError, match="unknown relation"):
        publish("monday", lambda _, db: db.relation("missing"))
    delete_rows(spark, source, store, "case_record", make_df(spark, "id int", [(1,)]))
    assert publish("monday", get_all_cases) == [("first", 2), ("second", 2)]
    assert publish("tuesday", get_all_cases) == [("first", 1), ("second", 1)]


def test_advanced_reports_use_store_of_source_database(spark, exports, store):
    source = exports(
        case_record=[case(1), case(2), case(3)], evidence_items=[item(1, 3)]
    )
    delete_rows(
        spark, source, store, "case_record", make_df(spark, "id int", [(1,), (3,)])
    )
    db = open_database(spark, source, store)
    counts = dict(rows(reporting.run_advanced_reports(spark, db)))
    assert (counts["cases_without_evidence"], counts["evidence_custody_outer"]) == (
        1,
        0,
    )
    published = Snapshot.open(spark, store)
    for report in reporting.ADVANCED_REPORTS:
        assert rows(published.read(report.__name__)) == rows(report(spark, db))


def test_backfill_overwrites_only_requested_month(spark, exports, store):
    july, august, september = (date(2024, month, 1) for month in (7, 8, 9))

    def make_items(first_id):
        return [
            item(first_id + n, 1, collection_date=dt)
            for n, dt in enumerate((july, august))
        ]

    def backfill(month=None):
        metrics_df = reporting.monthly_report_backfill(spark, source, store, month)
        return rows(metrics_df, "month_start", "evidence_collected")

    def get_partition_dirs():
        return Snapshot.open(spark, store).tables[reporting.MONTHLY_FIGURES].parts

    source = exports(evidence_items=make_items(1))
    assert backfill() == [(july, 1), (august, 1)]
    july_dir, _ = get_partition_dirs()
    add_file(source, "evidence_items", make_items(3))
    assert backfill(day(14)) == [(july, 1), (august, 2)]
    assert july_dir in get_partition_dirs()
    assert backfill(september) == [(july, 1), (august, 2)]
    assert backfill() == [(july, 2), (august, 2)]

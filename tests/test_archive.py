"""Tests for archiving closed cases to a separate database alongside the live one."""

import re

from casework import CaseDatabase, Snapshot, open_database
from casework.model.exports import LINK_RELATIONS
from casework.plans.archive import archive_closed_cases
from casework.quality.constraints import check_foreign_keys
from tests.records import (
    analysis,
    case,
    day,
    department,
    item,
    link,
    person,
    transfer,
    warrant,
)
from tests.support import rows, scalable_writes, count_column_scans, stopped_at_publish


def test_failed_run_publishes_neither_database(spark, exports, store):
    with stopped_at_publish():
        archive_closed_cases(
            spark, exports(case_record=[case(1, close_date=day(-400))]), store
        )
    assert Snapshot.open(spark, store).tables == {}


def test_splits_archived_and_live_links_in_one_scan_per_relation(spark, exports, store):
    ids = {"case_event_id": 1, "custody_id": 1, "warrant_id": 1, "judge_id": 1}
    source = exports(
        case_record=[case(1, close_date=day(-400)), case(2)],
        warrant=[warrant(1, 1)],
        staff_link=[
            link(name, 1, case_id=n, **ids)
            for name in LINK_RELATIONS
            for n in (1, 1, 2)
        ],
    )
    with scalable_writes() as plans:
        report_df = archive_closed_cases(spark, source, store).filter("rows_moved > 0")
    assert rows(report_df, "table_name", "rows_moved", "rows_live") == [
        ("case_record", 1, 1),
        ("handle", 1, 1),
        ("handled_by", 1, 0),
        ("participate", 1, 1),
        ("warrant", 1, 0),
    ]
    # part_of loses no rows, so it is scanned twice: once for the archive copies, once to count live rows.
    assert count_column_scans("link_type", plans) == len(LINK_RELATIONS) + 1


def test_duplicate_ids_and_null_keys_do_not_fan_out_or_drop_rows(spark, exports, store):
    source = exports(
        case_record=[case(1, close_date=day(-400))] * 2 + [case(2)],
        evidence_items=[item(10, 1), item(10, 1), item(20, None)],
        lab_analysis=[analysis(100, 10, 2), analysis(200, 20, None)],
        chain_of_custody=[transfer(7, 10, None)] * 2 + [transfer(8, None, 2)],
        staff_link=[link("handle", 1, case_id=n) for n in (1, 1, 9, None)],
    )
    report_rows = rows(archive_closed_cases(spark, source, store))
    assert [row for row in report_rows if any(row[1:])] == [
        ("case_record", 2, 1, 1, 4),
        ("chain_of_custody", 0, 1, 2, 7),
        ("evidence_items", 2, 0, 1, 22),
        ("handle", 1, 0, 2, 2),
        ("has", 1, 0, 1, 17),
        ("lab_analysis", 1, 0, 1, 113),
    ]


def test_large_id_set_is_not_broadcast_despite_small_file_size(spark, exports, store):
    num_cases = 450_000
    base_db = open_database(
        spark, exports(evidence_items=[item(10, 1), item(20, num_cases)])
    )
    cases_df = spark.range(num_cases).selectExpr(
        "id AS case_id",
        "DATE '2022-01-01' AS open_date",
        "DATE '2022-02-01' AS close_date",
        "1L AS investigation_tid",
        "array('arson') AS crime_types",
    )
    db = CaseDatabase(
        lambda name: cases_df if name == "case_record" else base_db.table(name)
    )
    with scalable_writes() as plans:
        report_df = archive_closed_cases(spark, db, store).filter("rows_moved > 0")
    assert rows(report_df, "table_name", "rows_moved", "rows_live") == [
        ("case_record", num_cases, 0),
        ("crime_type", num_cases, 0),
        ("evidence_items", 1, 1),
    ]
    assert not re.search(r"BroadcastHashJoin \[\w+#\w+\], \[case_id", "".join(plans))

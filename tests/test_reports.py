"""Tests for report parameters, edge cases and non-obvious semantics."""

from datetime import date
from decimal import Decimal

import pytest

from casework.analytics import (
    cases,
    custody,
    evidence,
    history,
    monthly,
    staffing,
    warrants,
)
from casework.catalog import JOBS
from tests.records import (
    analysis,
    case,
    day,
    department,
    hour,
    item,
    link,
    person,
    change_request,
    transfer,
    warrant,
)
from tests.support import rows, values


def test_status_depends_only_on_which_dates_are_set(spark, exports):
    dates = [(None, None), (day(0), None), (day(5), day(0)), (None, day(0))]
    records = [
        case(n, open_date=start, close_date=end) for n, (start, end) in enumerate(dates)
    ]
    result_df = cases.case_status(spark, exports(case_record=records)).orderBy(
        "case_id"
    )
    assert values(result_df, "case_status") == ["Pending", "Open", "Closed", None]


def test_mean_closure_time_deduplicates_labels_and_rounds_half_away_from_zero(
    spark, exports
):
    labels = ["Arson", "ARSON", None]
    records = [
        case(n, close_date=day(-1 if n == 0 else 0), crime_types=labels)
        for n in range(32)
    ]
    result_df = cases.closure_time_by_crime(spark, exports(case_record=records))
    assert rows(result_df) == [("arson", 32, Decimal("-0.0313"))]


def test_case_reports_accept_filter_and_threshold_parameters(spark, exports):
    source = exports(
        case_record=[case(1, crime_types=["Arson"]), case(2, close_date=day(9))],
        warrant=[warrant(7, 1, warrant_type="Wiretap"), warrant(8, 1)],
    )
    assert rows(cases.open_cases_by_crime(spark, source, ["ARSON"])) == [
        (1, "Open", "arson")
    ]
    assert rows(cases.frequent_open_crimes(spark, source, more_than=0)) == [
        ("arson", 1)
    ]
    assert rows(cases.long_running_cases(spark, source, day(10), 10)) == [
        (1, "Open", 10)
    ]
    assert values(
        warrants.search_arrest_warrants(spark, source, ["wire%"]), "warrant_id"
    ) == [7]


def test_same_type_evidence_pairs_counts_ordered_pairs(spark, exports):
    types = ["weapon", "Weapon", "WEAPON", "weapon "]
    source = exports(
        evidence_items=[item(n, 1, evidence_type=t) for n, t in enumerate(types)]
    )
    assert rows(evidence.same_type_evidence_pairs(spark, source)) == [(1, "weapon", 6)]


def test_cases_fully_analyzed(spark, exports):
    source = exports(
        case_record=[case(n) for n in range(1, 6)],
        personnel=[person(1, clearance_lvl=None), person(2, clearance_lvl=2)],
        evidence_items=[item(n, n) for n in range(1, 5)],
        lab_analysis=[
            analysis(1, 1, 1),
            analysis(2, 2, 2, personnel_id=2),
            analysis(3, 3, 1),
            analysis(4, 4, 4, personnel_id=99),
        ],
    )
    assert rows(evidence.cases_fully_analyzed(spark, source)) == [(1,), (4,), (5,)]
    assert (2,) in rows(evidence.cases_fully_analyzed(spark, source, max_clearance=2))


@pytest.mark.parametrize(
    ("other_technique", "samples"), [(None, 1), ("Fingerprint comparison", 2)]
)
def test_all_samples_match_if_any_fingerprint_comparison_exists(
    spark, exports, other_technique, samples
):
    source = exports(
        evidence_items=[item(n, 7, evidence_type="Biological Sample") for n in (1, 2)],
        lab_analysis=[
            analysis(1, 1, 7, technique_used="blood typing"),
            analysis(2, 1, 8, technique_used="Blood typing"),
            analysis(3, 99, 9, technique_used=other_technique),
        ],
    )
    assert rows(evidence.bio_evidence_cases(spark, source)) == [(7,)] * samples
    assert rows(evidence.bio_evidence_tested(spark, source)) == [(1, 7)]


def test_items_without_custody_chain_require_include_missing(spark, exports):
    events = [transfer(n, 1, 1) for n in (1, 2)] + [
        transfer(3, 1, 9, transfer_reason="Sent To Lab")
    ]
    source = exports(
        evidence_items=[item(1, 1), item(2, 1)], chain_of_custody=events * 2
    )
    good_row = (1, "weapon", "GOOD", 3, "Lab Transfer Found")
    missing_row = (2, "weapon", "MISSING", 0, "No Lab Transfer")
    assert rows(custody.custody_chain_status(spark, source)) == [good_row]
    all_items_df = custody.custody_chain_status(spark, source, include_missing=True)
    assert rows(all_items_df) == [good_row, missing_row]


def test_current_custody_ignores_transfers_after_as_of_date(spark, exports):
    source = exports(
        evidence_items=[item(1, 1)],
        chain_of_custody=[transfer(n, 1, 1, scanned_at=hour(n)) for n in (1, 47, 48)],
        staff_link=[
            link("part_of", person_id, custody_id=47) for person_id in (5, 3, 3)
        ],
    )
    df = custody.current_custody(spark, source, as_of=day(1))
    assert rows(df, "custody_id", "handler_count", "holder_id", "idle_days") == [
        (47, 2, 3, 0)
    ]


def test_warrant_coverage_includes_boundary_dates(spark, exports):
    source = exports(
        evidence_items=[item(n, 1, collection_date=day(n)) for n in (-1, 0, 30, 31)],
        warrant=[warrant(1, 1), warrant(2, 1, issue_date=day(30), exp_date=day(0))],
    )
    expected = [(-1, 1, 0, None), (0, 1, 1, 1), (30, 1, 1, 2), (31, 1, 0, 2)]
    assert rows(warrants.evidence_warrant_coverage(spark, source)) == expected


def test_handled_all_evidence_types_returns_all_personnel_when_no_evidence(
    spark, exports
):
    result_df = staffing.handled_all_evidence_types(
        spark, exports(personnel=[person(1)])
    )
    assert values(result_df, "personnel_id") == [1]


def test_open_caseload_excludes_case_closed_on_last_day_of_month(spark, exports):
    source = exports(
        department=[department(1)],
        personnel=[person(1), person(2)],
        case_record=[
            case(1, close_date=date(2024, 9, 30)),
            case(2, open_date=date(2024, 8, 2)),
        ],
        staff_link=[
            link("handle", person_id, case_id=n) for person_id in (1, 2) for n in (1, 2)
        ],
    )
    result_df = staffing.department_open_caseload(
        spark, source, last_month=date(2024, 9, 1)
    )
    assert rows(result_df) == [
        (1, date(2024, 8, 31), 2, 1),
        (1, date(2024, 9, 30), 1, 1),
    ]


def test_status_history_tracks_reopened_case(spark, exports):
    def make_upsert(change_id, **dates):
        return change_request(change_id, "upsert_case", **case(1, **dates))

    changes = [
        make_upsert(1),
        make_upsert(2, close_date=day(3)),
        make_upsert(3, close_date=day(4)),
        make_upsert(4),
    ]
    result_df = history.case_status_history(
        spark, exports(case_record=[case(1)], change_requests=changes[::-1] * 2)
    )
    assert rows(result_df) == [
        (1, 1, "Open", None, hour(2)),
        (1, 2, "Closed", hour(2), hour(4)),
        (1, 3, "Open", hour(4), None),
    ]


@pytest.mark.parametrize(
    ("month", "year", "expected"),
    [
        (8, 2024, ["2", "2", "1", "0", "1", "0", "3"]),
        (9, 2024, ["0", "0", "1", "0", "1", "0", None]),
        (13, 2024, ["0", "0", "0", "0", "1", "0", None]),
        (1, 0, ["0", "0", "0", "0", "1", "0", None]),
    ],
)
def test_monthly_report(spark, exports, month, year, expected):
    source = exports(
        personnel=[person(1), person(2, end_date=day(400))],
        case_record=[
            case(1, close_date=day(2)),
            case(2, close_date=day(3)),
            case(3, open_date=None, close_date=day(3)),
        ],
        evidence_items=[item(n, 1, collection_date=day(n)) for n in (-1, 30, 31)],
    )
    report = monthly.monthly_report(spark, source, month, year).collect()
    assert [tuple(row) for row in report] == list(
        zip(monthly.METRIC_LABELS.values(), expected)
    )


@pytest.mark.parametrize(
    ("name", "sort_key"),
    {
        "open_cases_by_crime": lambda row: (row.case_id, row.crime_type),
        "closure_time_by_crime": lambda row: -row.avg_days_to_close,
        "case_activity_timeline": lambda row: row.case_id,
        "search_arrest_warrants": lambda row: row.issue_date,
        "evidence_after_warrant": lambda row: row.case_id,
        "custody_log": lambda row: (row.evidence_id, row.custody_timestamp),
        "custody_handlers": lambda row: (row.personnel_id, row.evidence_id),
        "custody_chain_status": lambda row: row.custody_count,
        "former_staff_without_events": lambda row: row.dname.lower(),
    }.items(),
)
def test_report_sort_order(spark, data_dir, name, sort_key):
    keys = [
        sort_key(row) for row in JOBS[name](spark, str(data_dir / "sf0.01")).collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys)

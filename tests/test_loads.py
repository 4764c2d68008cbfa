"""Tests for load outputs, including interrupted, repeated and incremental runs.

The malformed values in this module are synthetic test data.
"""

import json
from datetime import date

import pytest

from casework import Snapshot, open_database
from casework.analytics.custody import current_custody
from casework.model.intake import FEED_TARGETS
from casework.model.vocabulary import (
    CASE_NOT_OPEN,
    OTHER_ROLE_HELD,
    SAME_ROLE_HELD,
    UNKNOWN_PERSON,
)
from casework.plans import loads, roles, screening
from casework.quality import constraints
from tests.records import (
    add_file,
    analysis,
    case,
    department,
    intake,
    item,
    person,
    transfer,
)
from tests.support import rows, stopped_at_publish, values
from tests.tangle import generate_fuzz_records


def case_intake_row(row_id, batch_id, team="7"):
    return intake(row_id, batch_id, "case_record", investigation_tid=team)


def test_validation_reports_only_first_failed_rule_per_column(spark, exports, store):
    valid = {"p_name": "Ann", "start_date": "2024-02-29", "did": 1}
    examples = [
        ("p_name", "", None),
        ("p_name", "🔎" * 20, None),
        ("p_name", "🔎" * 21, "length"),
        ("p_name", None, "not_null"),
        ("start_date", "1000-01-01", None),
        ("start_date", "0999-12-31", "type"),
        ("start_date", "2023-02-29", "type"),
        ("start_date", "2024-02-29\n", "type"),
        ("end_date", "", "type"),
        ("clearance_lvl", "004", None),
        ("clearance_lvl", "5", "range"),
        ("clearance_lvl", "2147483648", "type"),
        ("clearance_lvl", "３", "type"),
        ("did", None, "not_null"),
        ("did", 2, "foreign_key"),
        ("case_id", 2, None),
    ]
    feed = [
        intake(n, 1, "personnel", **valid | {c: v})
        for n, (c, v, _) in enumerate(examples)
    ]
    source = exports(department=[department(1)], intake_rows=feed * 2)

    violations_df = screening.validate_intake(spark, source, store)
    expected = [
        (n, column, rule) for n, (column, _, rule) in enumerate(examples) if rule
    ]
    assert rows(violations_df, "row_id", "column_name", "rule") == expected

    intake_df = open_database(spark, source).table("intake_rows")
    quarantined_df = (
        Snapshot.open(spark, store)
        .read(screening.QUARANTINE)
        .select(*intake_df.columns)
    )
    assert quarantined_df.count() == len(expected)
    assert quarantined_df.exceptAll(intake_df).isEmpty()


def test_audit_records_violations_without_modifying_relations(spark, exports, store):
    source = exports(department=[department(1, budget=0)])
    assert rows(screening.integrity_audit(spark, source, store)) == [
        ("check_ranges", "department", 1)
    ]
    snapshot = Snapshot.open(spark, store)
    assert list(snapshot.tables) == [screening.VIOLATIONS, screening.SCORECARD]
    (detail,) = values(snapshot.read(screening.VIOLATIONS), "detail")
    assert json.loads(detail).items() >= {"key_id": 1, "bad_value": 0}.items()


def test_invalid_row_rejects_its_batch_without_consuming_ids(spark, exports, store):
    feed = [
        case_intake_row(9, 1),
        case_intake_row(2, 2),
        case_intake_row(3, 2, team="seven"),
        case_intake_row(1, 3),
    ]
    source = exports(case_record=[case(2**33)], intake_rows=feed * 2)
    loaded_df = loads.load_cases(spark, source, store)
    assert rows(loaded_df, "row_id", "case_id") == [(1, 2**33 + 2), (9, 2**33 + 1)]

    snapshot = Snapshot.open(spark, store)
    cases_df = snapshot.read("case_record").orderBy("case_id")
    assert values(cases_df, "case_status") == ["Open", "Pending", "Pending"]
    assert rows(snapshot.read(loads.REFUSED), "row_id", "outcome", "faults") == [
        (2, "invalid", None),
        (3, "invalid", [("investigation_tid", "type")]),
    ]


def test_default_clearance_applies_only_when_column_is_missing(spark, exports):
    fields = {"p_name": "Ann", "start_date": "1582-10-10", "did": 1}
    feed = [
        intake(1, 1, "personnel", **fields),
        intake(2, 1, "personnel", **fields, clearance_lvl=None),
    ]
    loaded_df = loads.load_personnel(
        spark, exports(department=[department(1)], intake_rows=feed)
    )
    assert rows(loaded_df, "personnel_id", "clearance_lvl") == [(1, 4), (2, None)]
    assert values(loaded_df, "start_date") == [date(1582, 10, 10)] * 2


def test_interrupted_load_publishes_nothing_and_rerun_is_idempotent(
    spark, exports, store
):
    custody_fields = {"custody_timestamp": "23:59:59", "transfer_reason": "Archived"}
    source = exports(
        case_record=[case(1)],
        evidence_items=[item(1, 1)],
        chain_of_custody=[transfer(5, None, None)],
        intake_rows=[
            intake(1, 1, "chain_of_custody", case_id=1, evidence_id=1, **custody_fields)
        ],
    )
    with stopped_at_publish():
        loads.load_custody_transfers(spark, source, store)
    assert Snapshot.open(spark, store).tables == {}

    first_result = rows(loads.load_custody_transfers(spark, source, store))
    assert rows(loads.load_custody_transfers(spark, source, store)) == first_result
    db = open_database(spark, source, store)
    assert db.snapshot.version == 1
    assert rows(db.relation("chain_of_custody"), "custody_id") == [(5,), (6,)]
    assert rows(db.relation("has")) == [(6, 1, 1)]
    assert values(current_custody(spark, db), "transfer_reason") == ["Archived"]


def test_incremental_load_adds_new_batches_and_rejects_late_rows(spark, exports, store):
    source = exports(
        intake_rows=[case_intake_row(1, 5), case_intake_row(2, 6, team=None)]
    )
    loads.load_cases(spark, source, store)
    add_file(
        source,
        "intake_rows",
        [case_intake_row(1, 5), case_intake_row(3, 6), case_intake_row(4, 2)],
    )
    assert rows(loads.load_cases(spark, source, store), "row_id", "case_id") == [
        (1, 1),
        (4, 2),
    ]
    rejected_df = Snapshot.open(spark, store).read(loads.REFUSED)
    assert rows(rejected_df, "row_id", "outcome") == [(2, "invalid"), (3, "late")]


def test_successive_loads_share_state_without_duplicating_rows(spark, exports, store):
    crime_type_row = intake(2, 2, "crime_type", case_id=1, crime_type="Arson")
    source = exports(intake_rows=[case_intake_row(1, 1), crime_type_row])
    loads.load_cases(spark, source, store)
    batches_df = loads.load_all_batches(spark, source, store)
    assert rows(batches_df) == [(1, 1, "loaded"), (2, 1, "loaded")]
    cases_df = open_database(spark, source, store).table("case_record")
    assert rows(cases_df, "case_id", "crime_types") == [(1, ["arson"])]


def test_late_rows_do_not_change_batch_outcome(spark, exports, store):
    source = exports(
        intake_rows=[case_intake_row(1, 1, team=None), case_intake_row(2, 2)]
    )
    loads.load_all_batches(spark, source, store)
    add_file(
        source,
        "intake_rows",
        [intake(3, 1, "department", dname="Harbour"), case_intake_row(4, 2)],
    )
    assert rows(loads.load_all_batches(spark, source, store)) == [
        (1, 2, "invalid"),
        (2, 2, "loaded"),
    ]
    snapshot = Snapshot.open(spark, store)
    assert snapshot.read("department").isEmpty()
    assert values(snapshot.read(loads.LOADED), "row_id") == [2]
    rejected_df = snapshot.read(loads.REFUSED)
    assert rows(rejected_df, "row_id", "outcome") == [
        (1, "invalid"),
        (3, "late"),
        (4, "late"),
    ]


def test_full_load_completes_or_rejects_partially_processed_batches(
    spark, exports, store
):
    departments = [intake(10 + n, n, "department", dname=f"Unit {n}") for n in (1, 2)]
    source = exports(
        intake_rows=[
            case_intake_row(1, 1),
            case_intake_row(2, 2, team=None),
            *departments,
        ]
    )
    loads.load_cases(spark, source, store)
    assert rows(loads.load_all_batches(spark, source, store)) == [
        (1, 2, "loaded"),
        (2, 2, "invalid"),
    ]
    assert values(Snapshot.open(spark, store).read("department"), "dname") == ["Unit 1"]


def test_rejected_analysis_batch_does_not_block_later_batches(spark, exports):
    items_by_batch = {1: [1, 2], 2: [2, 3], 3: [3, 4], 4: [4], 5: [5, 5], 6: [5]}
    fields = {"analysis_date": "2024-08-02", "personnel_id": 1, "case_id": 1}
    source = exports(
        personnel=[person(1)],
        case_record=[case(1)],
        evidence_items=[item(n, 1) for n in range(1, 6)],
        lab_analysis=[analysis(10, 1, 1)],
        intake_rows=[
            intake(
                10 * batch + n, batch, "lab_analysis", evidence_id=evidence_id, **fields
            )
            for batch, items in items_by_batch.items()
            for n, evidence_id in enumerate(items)
        ],
    )
    loaded_df = loads.load_lab_analyses(spark, source)
    expected = [(2, 2, 11), (2, 3, 12), (4, 4, 13), (6, 5, 14)]
    assert rows(loaded_df, "batch_id", "evidence_id", "analysis_id") == expected


@pytest.mark.parametrize(
    ("guards", "outcomes", "rules"),
    [
        (False, ["loaded"] * 4, []),
        (
            True,
            ["signalled", "signalled", "loaded", "signalled"],
            [CASE_NOT_OPEN, OTHER_ROLE_HELD, OTHER_ROLE_HELD],
        ),
    ],
)
def test_full_load_applies_guards_when_enabled(
    spark, exports, store, guards, outcomes, rules
):
    dates = {"issue_date": "2024-08-01", "exp_date": "2024-08-31"}
    source = exports(
        personnel=[person(1, analyst_id=1), person(2)],
        case_record=[case(1, open_date=None)],
        intake_rows=[
            intake(1, 1, "warrant", case_id=1, warrant_type="arrest", **dates),
            intake(2, 2, "detectives", personnel_id=1),
            intake(3, 3, "detectives", personnel_id=2),
            intake(4, 4, "forensic_analyst", personnel_id=2),
        ],
    )
    summary_df = loads.load_all_batches(spark, source, store, guards).orderBy(
        "batch_id"
    )
    assert values(summary_df, "outcome") == outcomes
    rejected_df = Snapshot.open(spark, store).read(loads.REFUSED).orderBy("row_id")
    assert [
        fault.rule for faults in values(rejected_df, "faults") for fault in faults
    ] == rules


def test_guard_signal_takes_precedence_and_only_loaded_batches_grant_roles(
    spark, exports, store
):
    detective = "detectives"
    analyst = "forensic_analyst"
    batches = [
        ([(detective, 1), ("no_such_table", 1)], "invalid", None),
        ([(analyst, 1)], "loaded", None),
        (
            [("no_such_table", 1), (analyst, 2), (detective, 1), ("warrant", 1)],
            "signalled",
            2,
        ),
        ([(detective, 2)], "loaded", None),
        ([(analyst, 3), (analyst, 1)], "duplicate", None),
        ([(detective, 3), (detective, 3), (analyst, 3)], "signalled", 2),
        ([(detective, 99), (analyst, 99)], "signalled", 1),
        ([(detective, None), (analyst, None)], "invalid", None),
        ([("warrant", 3), (analyst, 2)], "signalled", 0),
        ([(detective, 3)], "loaded", None),
    ]
    feed, expected = [], []
    for batch_id, (batch_rows, outcome, signal_index) in enumerate(batches):
        # Later batches have lower row ids, which must not affect the result.
        first_row_id = 1000 - 10 * batch_id
        for row_id, (target, personnel_id) in enumerate(batch_rows, first_row_id):
            feed.append(intake(row_id, batch_id, target, personnel_id=personnel_id))
        signal = (None,) * 3
        if signal_index is not None:
            message = (
                CASE_NOT_OPEN
                if batch_rows[signal_index][0] == "warrant"
                else OTHER_ROLE_HELD
            )
            signal = "45000", first_row_id + signal_index, message
        expected.append((batch_id, len(batch_rows), outcome, *signal))
    source = exports(personnel=[person(n) for n in (1, 2, 3)], intake_rows=feed * 2)
    with stopped_at_publish(once_visible=True):
        loads.load_guarded_batches(spark, source, store)
    assert rows(loads.load_guarded_batches(spark, source, store)) == expected
    snapshot = Snapshot.open(spark, store)
    assert snapshot.version == 1
    assert rows(snapshot.read(detective)) == [(2, 1), (3, 2)]
    assert rows(snapshot.read(analyst)) == [(1, 1)]


def test_full_load_appends_to_every_target_without_new_violations(
    spark, exports, store
):
    source = exports(**generate_fuzz_records(seed=4))
    loads.load_all_batches(spark, source, store)
    before = open_database(spark, source)
    after = open_database(spark, source, store)
    loaded_counts = dict(
        rows(after.snapshot.read(loads.LOADED).groupBy("table_name").count())
    )
    for target in FEED_TARGETS.values():
        for relation in target.relations:
            old, new = (set(rows(db.relation(relation.name))) for db in (before, after))
            assert old < new and len(new - old) == loaded_counts[target.name]
    for check in (constraints.check_unique, constraints.check_allowed_values):
        assert rows(check(spark, after)) == rows(check(spark, before))


def test_role_requests_are_processed_in_order_and_written_once(spark, exports, store):
    examples = [
        ("detectives", 1, OTHER_ROLE_HELD, None),
        ("administrative_staff", 2, None, 8),
        ("administrative_staff", 2, SAME_ROLE_HELD, None),
        ("forensic_analyst", 2, OTHER_ROLE_HELD, None),
        ("detectives", 3, None, 1),
        ("detectives", None, UNKNOWN_PERSON, None),
    ]
    feed = [
        intake(n, -n, role, personnel_id=pid, did=4)
        for n, (role, pid, *_) in enumerate(examples)
    ]
    people = [person(1, staff_id=7), person(2), person(3)]
    source = exports(personnel=people, intake_rows=feed[::-1])
    for _ in range(2):
        result_df = roles.guard_role_exclusivity(spark, source, store)
        assert rows(result_df) == [(n, *example) for n, example in enumerate(examples)]
    snapshot = Snapshot.open(spark, store)
    assert rows(snapshot.read("administrative_staff")) == [(1, 7, None), (2, 8, 4)]
    assert rows(snapshot.read("detectives")) == [(3, 1)]
    assert rows(snapshot.read("forensic_analyst")) == []

"""Tests for the jobs that process a whole feed, against a row-by-row reference database."""

from collections import Counter
from collections.abc import Mapping
from operator import itemgetter

import pytest

from casework import Snapshot, open_database
from casework.model.exports import LINK_RELATIONS
from casework.model.relations import RELATIONS
from casework.plans import loads
from casework.plans.row_deletions import cascade_delete_rows
from casework.quality.constraints import check_foreign_keys
from casework.sources import database
from tests.plain import ReferenceDatabase, get_primary_key, get_feed_key
from tests.records import (
    Record,
    analysis,
    case,
    day,
    department,
    hour,
    intake,
    item,
    link,
    person,
    change_request,
    transfer,
)
from tests.support import (
    rows,
    scalable_writes,
    count_column_scans,
    stopped_at_publish,
    values,
)

Tables = Mapping[str, list[Record]]


def expected_after_change_feed(db: ReferenceDatabase, tables: Tables) -> list[tuple]:
    feed = sorted(
        tables["change_requests"], key=itemgetter("requested_at", "change_id")
    )

    def get_requests(change_type: str) -> list[Record]:
        return [row for row in feed if row["change_type"] == change_type]

    upserts = [
        row
        for row in get_requests("upsert_case")
        if row["investigation_tid"] is not None
    ]
    new_ids = {row["case_id"] for row in upserts} - db.ids("case_record") - {None}
    db.rows["case_record"] += [{"case_id": case_id} for case_id in new_ids]
    for change_type, name, key in (
        ("delete_case", "case_record", "case_id"),
        ("delete_evidence", "evidence_items", "evidence_id"),
        ("delete_person", "personnel", "personnel_id"),
        ("delete_department", "department", "did"),
    ):
        db.delete_ids(name, key, {row[key] for row in get_requests(change_type)})
    db.renumber("case_record", get_requests("renumber_case"))
    db.renumber("personnel", get_requests("renumber_person"))
    return [(name, db.before[name], *db.totals(name)) for name in RELATIONS]


def expected_after_row_deletions(db: ReferenceDatabase, tables: Tables) -> list[tuple]:
    def get_matched_keys(name: str) -> set[tuple]:
        keys = (
            get_feed_key(row)
            for row in tables["row_deletions"]
            if row["table_name"] == name
        )
        return {key for key in keys if None not in key} & db.keys(name)

    matched_keys = {name: get_matched_keys(name) for name in RELATIONS}
    for name in [
        *RELATIONS.keys() - {"personnel", "department"},
        "personnel",
        "department",
    ]:
        db.delete(
            name,
            lambda row, name=name: get_primary_key(name, row) in matched_keys[name],
        )
    return [
        (name, len(keys), len(keys & db.keys(name)), *db.totals(name))
        for name, keys in matched_keys.items()
    ]


def expected_after_key_changes(db: ReferenceDatabase, tables: Tables) -> list[tuple]:
    feed = sorted(tables["key_changes"], key=itemgetter("requested_at", "request_id"))
    parents = (
        "department",
        "judge",
        "warrant",
        "case_event",
        "evidence_items",
        "chain_of_custody",
    )
    changes = (
        db.renumber(parent, [row for row in feed if row["table_name"] == parent])
        for parent in parents
    )
    return [(*change, count) for counts in changes for change, count in counts.items()]


def expected_after_link_inserts(db: ReferenceDatabase, tables: Tables) -> list[tuple]:
    return db.load_links(tables["link_inserts"])


@pytest.mark.parametrize("job", [loads.load_all_relations])
def test_empty_database_reports_only_zeros(spark, exports, job):
    report = rows(job(spark, exports()))
    assert len(report) in (0, len(RELATIONS))
    assert not any(any(metrics) for _, *metrics in report)


def row_deletion(request_id: int, table_name: str, **key: int | str | None) -> Record:
    return {
        "request_id": request_id,
        "requested_at": hour(0),
        "table_name": table_name,
    } | key


def test_row_deletions_scan_link_log_once_per_relation(spark, exports, store):
    ids = {
        "case_id": 1,
        "case_event_id": 1,
        "custody_id": 1,
        "warrant_id": 1,
        "judge_id": 1,
    }
    source = exports(
        personnel=[person(1), person(2)],
        case_record=[case(1)],
        staff_link=[link(name, n, **ids) for name in LINK_RELATIONS for n in (1, 1, 2)],
        row_deletions=[
            row_deletion(1, "personnel", personnel_id=1),
            row_deletion(2, "case_record", case_id=1),
        ],
    )
    with scalable_writes() as plans:
        report = cascade_delete_rows(spark, source, store).filter("rows_deleted > 0")
    assert rows(report, "table_name", "rows_deleted", "rows_left") == [
        ("case_record", 1, 0),
        ("handle", 2, 0),
        ("handled_by", 1, 1),
        ("part_of", 1, 1),
        ("participate", 2, 0),
        ("personnel", 1, 1),
    ]
    assert count_column_scans("link_type", plans) == len(LINK_RELATIONS)


def test_row_deletions_with_duplicate_ids_null_keys_and_orphans(spark, exports, store):
    """Deleting case 1 cascades to item 10, then to its analysis recorded under case 2."""
    source = exports(
        case_record=[case(1), case(1), case(2, crime_types=["Arson", None, "fraud"])],
        evidence_items=[item(10, 1), item(10, 1), item(20, 2)],
        lab_analysis=[analysis(100, 10, 2)] + [analysis(200, 20, 2)] * 2,
        chain_of_custody=[
            transfer(7, 10, None),
            transfer(7, 10, None),
            transfer(8, None, 2),
        ],
        staff_link=[link("handle", 1, case_id=n) for n in (1, 9, None)],
        row_deletions=[
            row_deletion(1, "case_record", case_id=1),
            row_deletion(2, "case_record", case_id=9),
            row_deletion(3, "handle", personnel_id=1, case_id=1),
            row_deletion(4, "handle", personnel_id=1, case_id=1),
            row_deletion(5, "handle", personnel_id=1, case_id=None),
            row_deletion(6, "handle", personnel_id=2, case_id=1),
            row_deletion(7, "crime_type", case_id=2, label="ARSON"),
            row_deletion(8, "lab_analysis", analysis_id=200),
        ],
    )
    report = rows(cascade_delete_rows(spark, source, store))
    assert [row for row in report if any(row[1:])] == [
        ("case_record", 1, 0, 1, 1, 2),
        ("chain_of_custody", 0, 0, 0, 2, 15),
        ("crime_type", 1, 0, 1, 1, 2),
        ("evidence_items", 0, 0, 2, 1, 22),
        ("handle", 1, 0, 1, 2, 11),
        ("has", 0, 0, 1, 1, 10),
        ("lab_analysis", 1, 0, 3, 0, 0),
    ]
    snapshot = Snapshot.open(spark, store)
    assert rows(
        snapshot.read("row_deletion_log").filter("outcome != 'applied'"), "request_id"
    ) == [
        (2,),
        (5,),
        (6,),
    ]
    assert "chain_of_custody" not in snapshot and "part_of" not in snapshot


def test_every_row_deletion_is_logged_with_its_outcome(spark, exports, store):
    examples = [
        ({"table_name": "crime_type", "case_id": 1, "label": "ARSON"}, "applied"),
        ({"table_name": "crime_type", "case_id": 1, "label": "arson "}, "unknown_id"),
        ({"table_name": "evidence_items", "evidence_id": 1}, "incomplete"),
        (
            {"table_name": "evidence_items", "evidence_id": 1, "case_id": 2},
            "unknown_id",
        ),
        ({"table_name": "Personnel", "personnel_id": 1}, "unknown_table"),
        ({"table_name": "personnel", "personnel_id": 1}, "restricted"),
        ({"table_name": "department", "did": 2}, "applied"),
        ({"table_name": "personnel", "personnel_id": 2}, "applied"),
        ({"table_name": "lab_analysis", "analysis_id": 2}, "applied"),
    ]
    source = exports(
        department=[department(1), department(2)],
        personnel=[person(1), person(2, did=2)],
        case_record=[case(1, crime_types=["Arson"])],
        evidence_items=[item(1, 1)],
        lab_analysis=[analysis(n, 1, 1, personnel_id=n) for n in (1, 2)],
        row_deletions=[
            {"request_id": n, "requested_at": hour(0)} | row
            for n, (row, _) in enumerate(examples)
        ],
    )
    cascade_delete_rows(spark, source, store)
    log_df = Snapshot.open(spark, store).read("row_deletion_log").orderBy("request_id")
    assert values(log_df, "outcome") == [outcome for _, outcome in examples]


def link_insert(row_id: int, table_name: str, **ids: int | str | None) -> Record:
    metadata = {"row_id": row_id, "batch_id": row_id, "sent_at": hour(0)}
    return metadata | {"table_name": table_name} | ids


def test_load_extracts_each_link_relation_once(spark, exports, store, monkeypatch):
    call_counts = Counter()
    split_out = database.split_out

    def split_out_spy(table, relation, repeats):
        call_counts[relation.name] += 1
        return split_out(table, relation, repeats)

    monkeypatch.setattr(database, "split_out", split_out_spy)
    loads.load_all_relations(spark, exports(), store)
    assert [call_counts[name] for name in LINK_RELATIONS] == [1] * len(LINK_RELATIONS)


def test_load_handles_duplicate_links_and_null_keys(spark, exports, store):
    source = exports(
        personnel=[person(1), person(2)],
        case_record=[case(5)],
        chain_of_custody=[transfer(7, None, None)] * 2,
        staff_link=[link("handle", 1, case_id=n) for n in (5, 5, None)]
        + [link("part_of", n, custody_id=7 if n == 1 else None) for n in (1, 1, 2)],
        intake_rows=[
            intake(n, n, "handle", personnel_id=n, case_id=5) for n in (1, 2, 2)
        ],
        link_inserts=[
            link_insert(n, "part_of", personnel_id=n, custody_id=7) for n in (1, 2, 2)
        ]
        + [link_insert(3, "part_of", personnel_id=2, custody_id=None)],
    )
    report = loads.load_all_relations(spark, source, store).filter("rows_loaded > 0")
    assert rows(report) == [("handle", 2, 1, 14), ("part_of", 2, 1, 19)]
    snapshot = Snapshot.open(spark, store)
    assert rows(snapshot.read(loads.REFUSED), "row_id", "outcome") == [(1, "duplicate")]
    rejected_links = rows(snapshot.read(loads.REFUSED_LINKS), "row_id", "outcome")
    assert rejected_links == [(1, "duplicate"), (3, "invalid")]


def test_links_can_reference_ids_generated_by_the_same_load(spark, exports, store):
    custody_fields = {"custody_timestamp": "10:00:00", "transfer_reason": "stored"}
    source = exports(
        department=[department(1)],
        personnel=[person(10)],
        case_record=[case(100)],
        evidence_items=[item(1000, 100)],
        chain_of_custody=[transfer(20, None, None)] * 2,
        intake_rows=[
            intake(1, 1, "personnel", p_name="Ann", start_date="never", did=1),
            intake(2, 2, "personnel", p_name="Bo", start_date="2024-08-01", did=1),
            intake(
                3,
                2,
                "chain_of_custody",
                case_id=100,
                evidence_id=1000,
                **custody_fields
            ),
            intake(4, 3, "administrative_staff", personnel_id=10, did=1),
        ],
        link_inserts=[
            link_insert(1, "part_of", personnel_id=11, custody_id=21),
            link_insert(2, "contact_info", personnel_id=11, contact="EXT. 1"),
            link_insert(3, "part_of", personnel_id=12, custody_id=21),
        ],
    )
    with stopped_at_publish():
        loads.load_all_relations(spark, source, store)
    assert Snapshot.open(spark, store).version == 0

    for _ in range(2):
        report = rows(loads.load_all_relations(spark, source, store))
        assert [row for row in report if any(row[1:])] == [
            ("administrative_staff", 0, 1, 11),
            ("case_record", 1, 0, 100),
            ("chain_of_custody", 1, 1, 41),
            ("contact_info", 0, 1, 11),
            ("department", 1, 0, 1),
            ("evidence_items", 1, 0, 1100),
            ("has", 0, 1, 1121),
            ("part_of", 0, 1, 32),
            ("personnel", 1, 1, 23),
        ]
    db = open_database(spark, source, store)
    assert (len(report), db.snapshot.version) == (20, 1)
    assert check_foreign_keys(spark, db).isEmpty()
    rejected_df = db.snapshot.read(loads.REFUSED_LINKS)
    assert rows(rejected_df, "row_id", "faults") == [
        (3, [("personnel_id", "foreign_key")])
    ]

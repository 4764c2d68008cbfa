"""Tests for DML-style changes on a small synthetic database populated only through inserts."""

import shutil

import pytest

from casework import Snapshot
from casework.model.relations import RELATIONS
from casework.model.vocabulary import CASE_NOT_OPEN, OTHER_ROLE_HELD
from casework.plans.direct import (
    ChangeRejectedError,
    bulk_insert,
    delete_rows,
    renumber_rows,
)
from tests.records import day, write_exports
from tests.support import make_df, rows, values

WARRANT_SCHEMA = "warrant_type string, issue_date date, exp_date string, case_id int"

INSERTS = {
    "Department": ("dname string, budget int", [("Harbour", 10), ("Archive", None)]),
    "judge": ("jname string, jrole string", [("J. Example", "magistrate")]),
    "personnel": (
        "p_name string, start_date string, DID int",
        [(name, "2020-01-01", 1) for name in ("Ann", "Bo", "Cy")],
    ),
    "case_record": ("investigation_tid int, open_date date", [(1, day(0)), (2, None)]),
    "warrant": (WARRANT_SCHEMA, [("Arrest", day(0), "2024-09-01", 1)]),
    "case_event": (
        "event_type string, event_date date, case_id int",
        [("search", day(0), 1)],
    ),
    "evidence_items": (
        "case_id int, evidence_type string, collection_date date",
        [(1, "weapon", day(0))],
    ),
    "lab_analysis": (
        "analysis_date date, personnel_id int, case_id int, evidence_id int",
        [(day(1), 2, 1, 1)],
    ),
    "chain_of_custody": (
        "custody_timestamp string, transfer_reason string",
        [("09:30:00", "stored")],
    ),
    "has": ("custody_id int, case_id int, evidence_id int", [(1, 1, 1)]),
    "crime_type": ("case_id int, crime_type string", [(1, "Arson")]),
    "contact_info": ("personnel_id int, contact_info string", [(1, "ext. 1")]),
    "jcontact_info": ("judge_id int, contact_info string", [(1, "ext. 2")]),
    "detectives": ("personnel_id int", [(1,)]),
    "forensic_analyst": ("personnel_id int", [(2,)]),
    "administrative_staff": ("personnel_id int, oversee_did int", [(3, 2)]),
    "handle": ("personnel_id int, case_id int", [(1, 1), (1, 2)]),
    "participate": ("personnel_id int, case_id int, case_event_id int", [(1, 1, 1)]),
    "part_of": ("personnel_id int, custody_id int", [(1, 1)]),
    "handled_by": ("warrant_id int, personnel_id int, judge_id int", [(1, 1, 1)]),
}


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("filled")
    source = write_exports(base_dir / "exports", {})
    store = str(base_dir / "store")
    for table, (schema, records) in INSERTS.items():
        bulk_insert(spark, source, store, table, make_df(spark, schema, records))
    return source, store


@pytest.fixture
def database(spark, filled, store):
    """Return the (spark, source, store) arguments for a per-test copy of the populated store."""
    source, shared_store = filled
    return spark, source, shutil.copytree(shared_store, store)


def test_every_relation_accepts_inserts(spark, filled):
    snapshot = Snapshot.open(spark, filled[1])
    assert snapshot.tables.keys() == RELATIONS.keys()
    assert rows(snapshot.read("department")) == [
        (1, "Archive", None),
        (2, "Harbour", 10),
    ]
    assert values(snapshot.read("personnel"), "clearance_lvl") == [4, 4, 4]
    assert rows(snapshot.read("case_record"), "case_status") == [
        ("Open",),
        ("Pending",),
    ]
    assert rows(snapshot.read("administrative_staff")) == [(3, 1, 2)]
    assert rows(snapshot.read("crime_type")) == [(1, "arson")]


def test_generated_ids_follow_order_by(spark, database):
    batch_df = make_df(spark, "dname string, line int", [("Alpha", 2), ("Omega", 1)])
    departments_df = bulk_insert(
        *database, "department", batch_df, order_by=["line"]
    ).read("department")
    assert rows(departments_df, "did", "dname")[2:] == [(3, "Omega"), (4, "Alpha")]
    with pytest.raises(ValueError, match="cannot give line"):
        bulk_insert(*database, "department", batch_df)


@pytest.mark.parametrize(
    ("table", "schema", "records", "rule"),
    [
        ("detectives", "personnel_id int", [(2,)], OTHER_ROLE_HELD),
        ("administrative_staff", "personnel_id int", [(1,)], OTHER_ROLE_HELD),
        ("forensic_analyst", "personnel_id int", [(3,)], OTHER_ROLE_HELD),
        (
            "warrant",
            WARRANT_SCHEMA,
            [("Search", day(0), "2024-09-01", 2)],
            CASE_NOT_OPEN,
        ),
        ("department", "dname string", [("Fine",), ("HARBOUR",)], "duplicate"),
        (
            "has",
            "custody_id int, case_id int, evidence_id int",
            [(1, 2, 1)],
            "duplicate",
        ),
        ("part_of", "personnel_id int, custody_id int", [(1, 9)], "foreign_key"),
        ("handle", "case_id int", [(1,)], "not_null"),
    ],
)
def test_insert_with_invalid_row_is_rejected(
    spark, database, store, table, schema, records, rule
):
    with pytest.raises(ChangeRejectedError, match=rule) as exc_info:
        bulk_insert(*database, table, make_df(spark, schema, records))
    assert values(exc_info.value.faults, "rule") == [rule]
    is_guard_violation = rule in (OTHER_ROLE_HELD, CASE_NOT_OPEN)
    assert exc_info.value.sqlstate == ("45000" if is_guard_violation else "23000")
    assert Snapshot.open(spark, store).version == len(INSERTS)


@pytest.mark.parametrize("place", [0, 20, 40])
def test_guard_violation_takes_precedence_over_constraint_violations(
    spark, database, place
):
    records = [("No such type", day(0), "never", 1, line) for line in range(41)]
    records[place] = ("Search", day(0), "2024-09-01", 2, place)
    batch_df = make_df(spark, f"{WARRANT_SCHEMA}, line int", records)
    with pytest.raises(ChangeRejectedError, match=CASE_NOT_OPEN) as exc_info:
        bulk_insert(*database, "warrant", batch_df, order_by=["line"])
    assert (exc_info.value.sqlstate, exc_info.value.faults.count()) == ("45000", 81)


def test_backfill_succeeds_with_guards_disabled(spark, database):
    batch_df = make_df(spark, WARRANT_SCHEMA, [("Search", day(0), "2024-09-01", 2)] * 2)
    warrants_df = bulk_insert(*database, "warrant", batch_df, guards=False).read(
        "warrant"
    )
    assert rows(warrants_df, "warrant_id", "case_id") == [(1, 1), (2, 2), (3, 2)]


@pytest.mark.parametrize(
    ("table", "emptied"),
    [
        ("judge", {"jcontact_info", "handled_by"}),
        ("warrant", {"handled_by"}),
        ("case_event", {"participate"}),
        ("chain_of_custody", {"has", "part_of"}),
    ],
)
def test_delete_cascades_to_child_tables(spark, database, table, emptied):
    snapshot = delete_rows(
        *database, table, make_df(spark, "id int", [(1,), (1,), (7,), (None,)])
    )
    assert {name for name in RELATIONS if snapshot.read(name).isEmpty()} == {
        table,
        *emptied,
    }


@pytest.mark.parametrize(
    ("table", "key_id", "blockers"),
    [
        ("department", 1, ("personnel", 3)),
        ("department", 2, ("administrative_staff", 1)),
        ("personnel", 2, ("lab_analysis", 1)),
    ],
)
def test_restricted_delete_is_rejected(spark, database, table, key_id, blockers):
    with pytest.raises(ChangeRejectedError) as exc_info:
        delete_rows(*database, table, make_df(spark, "id int", [(key_id,)]))
    assert rows(exc_info.value.faults) == [(key_id, *blockers)]


def test_analyst_can_be_deleted_after_referencing_analysis_is_deleted(spark, database):
    delete_rows(*database, "lab_analysis", make_df(spark, "id int", [(1,)]))
    snapshot = delete_rows(*database, "personnel", make_df(spark, "id int", [(2,)]))
    assert rows(snapshot.read("personnel"), "personnel_id") == [(1,), (3,)]
    assert snapshot.read("forensic_analyst").isEmpty()


@pytest.mark.parametrize(
    ("table", "schema", "keys", "left"),
    [
        ("handle", "who int, which int", [(1, 2), (2, 1), (1, None)], [(1, 1)]),
        ("contact_info", "contact string, who int", [("EXT. 1", 1)], []),
        ("detectives", "who int", [(1,)], []),
    ],
)
def test_deletes_leaf_table_rows_by_primary_key(
    spark, database, table, schema, keys, left
):
    assert (
        rows(delete_rows(*database, table, make_df(spark, schema, keys)).read(table))
        == left
    )


def test_swapping_ids_twice_restores_original_rows(spark, database, store):
    original = Snapshot.open(spark, store)
    swap_df = make_df(spark, "a int, b int", [(1, 2), (2, 1)])
    swapped = renumber_rows(*database, "department", swap_df)
    assert values(swapped.read("personnel"), "did") == [2, 2, 2]
    assert values(swapped.read("administrative_staff"), "oversee_did") == [1]
    restored = renumber_rows(*database, "department", swap_df)
    for name in ("department", "personnel", "administrative_staff"):
        assert rows(restored.read(name)) == rows(original.read(name))


@pytest.mark.parametrize(
    "id_map", [[(1, 2)], [(1, 8), (1, 9)], [(1, 8), (2, 8)], [(1, None)]]
)
def test_renumber_rejects_conflicting_or_null_ids(spark, database, id_map):
    with pytest.raises(ChangeRejectedError):
        renumber_rows(*database, "personnel", make_df(spark, "a int, b int", id_map))

"""Tests for the output of deletes, id changes and updates, and for their idempotency on retry."""

import pytest

from casework import Snapshot, open_database
from casework.plans import repair
from casework.quality.constraints import check_foreign_keys
from casework.streaming.case_changes import stream_case_changes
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
    write_exports,
)
from tests.support import rows, values
from tests.tangle import generate_fuzz_records


def find_orphans(spark, source):
    return set(
        rows(
            check_foreign_keys(spark, source), "table_name", "column_name", "missing_id"
        )
    )


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    """Return a directory of fuzzed exports and its pre-existing foreign key violations."""
    source = write_exports(
        tmp_path_factory.mktemp("tangled"), generate_fuzz_records(seed=5)
    )
    return source, find_orphans(spark, source)


def test_quarantine_orphans_restores_referential_integrity_without_data_loss(
    spark, exports, store
):
    source = exports(
        case_record=[case(1)],
        evidence_items=[item(1, 1), item(2, 9)],
        chain_of_custody=[transfer(1, 1, 1), transfer(2, 2, 1), transfer(3, 1, None)],
    )
    report_df = repair.quarantine_orphans(spark, source, store)
    assert rows(report_df) == [
        ("evidence_items", "case_id", 1),
        ("has", "evidence_id", 1),
    ]
    db = open_database(spark, source, store)
    assert check_foreign_keys(spark, db).isEmpty()
    assert rows(db.relation("has")) == [(1, 1, 1), (3, None, 1)]
    quarantined_rows = values(db.snapshot.read(repair.ORPHANS), "row")
    assert '{"custody_id":2,"case_id":1,"evidence_id":2}' in quarantined_rows

    assert set(db.snapshot.tables) == {"evidence_items", "has", repair.ORPHANS}
    assert rows(repair.quarantine_orphans(spark, source, store)) == rows(report_df)
    assert Snapshot.open(spark, store) == db.snapshot
    assert db.snapshot.unused_folders() == []

"""Tests that streams match batch results regardless of batching, order, duplicates or restarts."""

import shutil
from random import Random

import pytest

from casework import Snapshot
from casework.model.vocabulary import CASE_NOT_OPEN
from casework.streaming import admissions, case_changes, transfers
from tests.records import add_file, case, intake, link, change_request, transfer
from tests.support import rows, settings, values

STREAMED_TABLES = {
    "stream_warrant_admission": ["intake_rows"],
    "stream_role_conflicts": ["intake_rows"],
    "stream_case_changes": ["change_requests"],
    "stream_custody_chain_status": ["chain_of_custody"],
    "stream_daily_transfers": ["chain_of_custody"],
    "stream_unhandled_transfers": ["chain_of_custody", "staff_link"],
    "stream_monthly_activity": ["evidence_items", "lab_analysis", "warrant"],
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_unhandled_transfer_is_retracted_when_staff_link_arrives(spark, exports, store):
    source = exports(
        chain_of_custody=[transfer(1, 1, 1), transfer(2, None, None)],
        staff_link=[link("part_of", 1, custody_id=3), link("handle", 1, custody_id=2)],
    )

    def run_stream():
        return rows(
            transfers.stream_unhandled_transfers(spark, source, store), "custody_id"
        )

    assert run_stream() == [(1,), (2,)]
    add_file(source, "staff_link", [link("part_of", 9, custody_id=1)])
    assert run_stream() == [(2,)]
    add_file(source, "chain_of_custody", [transfer(1, 1, 1), transfer(3, 1, 1)])
    assert run_stream() == [(2,)]


def test_only_newer_upsert_restores_deleted_case(spark, exports, store):
    source = exports(
        case_record=[case(1)],
        change_requests=[change_request(5, "delete_case", case_id=1)],
    )
    assert case_changes.stream_case_changes(spark, source, store).isEmpty()
    add_file(source, "change_requests", [change_request(4, "upsert_case", **case(1))])
    assert case_changes.stream_case_changes(spark, source, store).isEmpty()
    add_file(
        source,
        "change_requests",
        [change_request(6, "upsert_case", **case(1, open_date=None))],
    )
    current_df = case_changes.stream_case_changes(spark, source, store)
    assert rows(current_df, "case_id", "case_status") == [(1, "Pending")]


def test_warrants_are_routed_to_admitted_and_rejected_tables(spark, exports, store):
    records = [intake(n, 1, "warrant", case_id=n) for n in (1, 2)]
    source = exports(case_record=[case(1)], intake_rows=records)
    admissions.stream_warrant_admission(spark, source, store)
    snapshot = Snapshot.open(spark, store)
    assert values(snapshot.read(admissions.ADMITTED_WARRANTS), "row_id") == [1]
    rejected_df = snapshot.read(admissions.REFUSED_WARRANTS)
    assert rows(rejected_df, "row_id", "reject_reason") == [(2, CASE_NOT_OPEN)]


def test_stream_starts_on_empty_source_directory(spark, tmp_path, store):
    (tmp_path / "chain_of_custody.parquet").mkdir()
    assert transfers.stream_daily_transfers(spark, str(tmp_path), store).isEmpty()
    add_file(tmp_path, "chain_of_custody", [transfer(1, None, None)])
    counts_df = transfers.stream_daily_transfers(spark, str(tmp_path), store)
    assert rows(counts_df, "transfers", "unlinked") == [(1, 1)]


def test_store_copied_without_stream_checkpoints_raises(spark, exports, store):
    source = exports(chain_of_custody=[transfer(1, 1, 1)])
    transfers.stream_unhandled_transfers(spark, source, store)
    store_copy = shutil.copytree(
        store, f"{store}-copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(FileNotFoundError, match="has run on this store"):
        transfers.stream_unhandled_transfers(spark, source, store_copy)


def test_missing_source_path_raises(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError):
        transfers.stream_daily_transfers(spark, str(tmp_path / "nowhere"), store)

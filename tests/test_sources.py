"""Tests for snapshots, scratch space, and the database's wide and normalized representations."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from casework import CaseDatabase, Snapshot, open_database
from casework.catalog import JOBS
from casework.model.relations import RELATIONS
from casework.plans.build import build_case_database
from casework.quality.constraints import check_foreign_keys
from casework.session import run_concurrently
from casework.sources import snapshots
from casework.sources.scratch import ScratchSpace, materialize, get_checkpoint_folder
from tests.records import case, write_exports
from tests.support import assert_matches_statement, make_df, get_physical_plan, rows
from tests.tangle import generate_fuzz_records


def make_key_value_df(spark, *records):
    return make_df(spark, "key int, value string", records)


def changes(spark, *records):
    return make_df(
        spark, f"key int, value string, {snapshots.TOMBSTONE_COLUMN} boolean", records
    )


def test_staged_tables_become_visible_atomically_on_publish(spark, store):
    staged = Snapshot.open(spark, store).stage(
        {"a": make_key_value_df(spark, (1, "x")), "b": make_key_value_df(spark)}
    )
    assert Snapshot.open(spark, store).tables == {}
    staged.with_mark("note", [1]).publish()
    published = Snapshot.open(spark, store)
    assert (rows(published.read("a")), rows(published.read("b"))) == ([(1, "x")], [])
    assert (published.version, published.marks) == (1, {"note": [1]})


def test_earlier_versions_stay_readable(spark, store):
    first = (
        Snapshot.open(spark, store)
        .stage({"a": make_key_value_df(spark, (1, "x"))})
        .publish()
    )
    second = first.stage(append={"a": make_key_value_df(spark, (2, "y"))}).publish()
    second.stage({"a": second.read("a").filter("key = 2")}).publish()
    history = [
        rows(Snapshot.open(spark, store, version).read("a"), "key")
        for version in (1, 2, 3)
    ]
    assert history == [[(1,)], [(1,), (2,)], [(2,)]]


def test_unused_folders_lists_replaced_and_unpublished_tables(spark, store):
    first = (
        Snapshot.open(spark, store)
        .stage({"a": make_key_value_df(spark), "b": make_key_value_df(spark)})
        .publish()
    )
    unpublished = first.stage({"c": make_key_value_df(spark)})
    current = first.stage({"a": make_key_value_df(spark)}).upsert(
        "b", changes(spark), ["key"]
    )
    current = current.replace_partitions(
        "d", make_key_value_df(spark, (1, "x")), "key"
    ).publish()
    unused_parts = [*first.tables["a"].parts, *unpublished.tables["c"].parts]
    assert current.unused_folders() == [f"{store}/{part}" for part in unused_parts]


def test_publish_from_stale_snapshot_raises(spark, store):
    writer = Snapshot.open(spark, store)
    stale_writer = Snapshot.open(spark, store)
    writer.with_mark("by", "one").publish()
    with pytest.raises(FileExistsError):
        stale_writer.with_mark("by", "other").publish()
    assert Snapshot.open(spark, store).marks == {"by": "one"}


def test_upserts_read_the_same_before_and_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "_MAX_FOLDERS", 3)
    snapshot = Snapshot.open(spark, store)
    expected = {}
    for batch in (
        [(1, "a", False), (2, "b", False), (3, None, True)],
        [(1, None, False), (2, None, True)],
        [(2, "back", False), (4, "d", False)],
        [(4, None, True)],
        [(1, "last", False)],
    ):
        snapshot = snapshot.upsert("t", changes(spark, *batch), ["key"]).publish()
        expected |= {
            key: None if is_deleted else (key, value)
            for key, value, is_deleted in batch
        }
        current_df = Snapshot.open(spark, store).read("t")
        assert rows(current_df) == sorted(filter(None, expected.values()))
    assert len(snapshot.tables["t"].patches) == 1


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "_MAX_FOLDERS", 3)
    snapshot = Snapshot.open(spark, store)
    for key in range(4):
        snapshot = snapshot.stage(append={"t": make_key_value_df(spark, (key, "x"))})
    assert len(snapshot.tables["t"].parts) == 2
    assert rows(snapshot.read("t"), "key") == [(0,), (1,), (2,), (3,)]
    assert rows(snapshot.read_appended("t"), "key") == [(3,)]


def test_deleted_key_can_be_appended_again(spark, store):
    snapshot = Snapshot.open(spark, store).stage(
        {"t": make_key_value_df(spark, (1, "old"))}
    )
    snapshot = snapshot.upsert("t", changes(spark, (1, None, True)), ["key"])
    assert rows(
        snapshot.stage(append={"t": make_key_value_df(spark, (1, "new"))}).read("t")
    ) == [(1, "new")]


def test_scratch_tables_and_default_stores_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(make_key_value_df(spark, (1, "x"))).inputFiles()
    )
    assert Path(Snapshot.open(spark, None).store).is_relative_to(checkpoint_dir)


def test_scratch_tables_are_deleted_on_replace_and_context_exit(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    with ScratchSpace(spark) as scratch:
        first_df = scratch.table(make_key_value_df(spark, (1, "x")))
        assert get_input_paths(first_df) and all(
            map(Path.exists, get_input_paths(first_df))
        )
        second_df = scratch.table(first_df.union(first_df), replacing=first_df)
        assert not any(map(Path.exists, get_input_paths(first_df)))
        assert rows(second_df) == [(1, "x"), (1, "x")]
    assert not any(map(Path.exists, get_input_paths(second_df)))


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


def test_run_concurrently_yields_successful_results_before_raising(spark):
    results = {}
    with pytest.raises(ZeroDivisionError):
        results.update(
            run_concurrently(
                spark, {"bad": lambda: 1 / 0, "good": spark.range(3).count}
            )
        )
    assert results == {"good": 3}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Return the path to fuzzed exports and the database built from them.

    The database is opened with a nonexistent source path, so it can only read from the store.
    """
    base_dir = tmp_path_factory.mktemp("built")
    source = write_exports(base_dir / "exports", generate_fuzz_records(seed=2))
    store = str(base_dir / "store")
    build_case_database(spark, source, store)
    return source, open_database(spark, str(base_dir / "nowhere"), store)


def test_build_is_idempotent_and_registers_case_insensitive_views(spark, built):
    source, db = built
    counts = dict(rows(build_case_database(spark, source, db.snapshot.store)))
    assert Snapshot.open(spark, db.snapshot.store).version == 1
    assert spark.sql("SELECT count(*) FROM Part_Of").first()[0] == counts["part_of"]
    assert "case_status" in spark.table("CASE_RECORD").columns


def test_relations_round_trip_through_wide_tables(spark, built):
    _, db = built
    round_trip_db = CaseDatabase(db.table)
    for name in RELATIONS:
        assert rows(round_trip_db.relation(name)) == rows(db.relation(name)), name


@pytest.mark.parametrize(
    "name",
    [
        "audit_role_exclusivity",
        "case_dossier",
        "check_foreign_keys",
        "check_lengths",
        "closure_time_by_crime",
        "evidence_after_warrant",
    ],
)
def test_reports_on_store_match_reference_results(spark, built, name):
    source, db = built
    assert_matches_statement(JOBS[name](spark, db), name, source)


def test_nested_relations_are_checked_for_orphans_when_stored_separately(
    spark, exports, store
):
    source = exports(case_record=[case(1, crime_types=["arson", "fraud"])])
    empty_cases_df = open_database(spark, source).relation("case_record").limit(0)
    Snapshot.open(spark, store).stage({"case_record": empty_cases_df}).publish()
    orphans_df = check_foreign_keys(spark, open_database(spark, source, store))
    assert rows(orphans_df) == [("crime_type", "case_id", "case_record", 1, 2)]


def test_wide_table_on_store_prunes_unused_joins(built):
    _, db = built
    assert "Join" not in get_physical_plan(
        db.table("personnel").select("personnel_id", "p_name")
    )

"""Tests for the command-line interface."""

import pytest

from casework.catalog import JOBS
from casework.cli import main
from tests.records import case, intake, transfer
from tests.support import rows


def test_every_job_has_a_command_with_help(capsys):
    for args in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == 0
    assert "--as-of YYYY-MM-DD" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, exports, tmp_path):
    source = exports(case_record=[case(1)])
    output = str(tmp_path / "result")
    options = ["--as-of", "2024-08-04", "--min-days", "3", "--output", output]
    main(["long_running_cases", "--source", source, *options])
    assert rows(spark.read.parquet(output)) == [(1, "Open", 3)]


def test_reports_and_sql_read_published_tables(exports, store, capsys):
    source = exports(
        chain_of_custody=[transfer(1, 1, 1)],
        intake_rows=[intake(1, 1, "case_record", investigation_tid="4711")],
    )
    path_args = ["--source", source, "--store", store]
    main(["load_cases", *path_args])
    main(["stream_custody_chain_status", *path_args, "--files-per-batch", "1"])
    capsys.readouterr()

    main(["case_status", *path_args])
    assert "4711" in capsys.readouterr().out
    query = "SELECT case_status FROM case_summary UNION SELECT chain_status FROM chain_status"
    main(["sql", query, *path_args])
    stdout = capsys.readouterr().out
    assert "Pending" in stdout and "INCOMPLETE" in stdout

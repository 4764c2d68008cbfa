"""Command-line interface: a subcommand per job, with its parameters as options, and two queries."""

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from casework.analytics.views import register_views
from casework.catalog import JOBS
from casework.plans.evidence_files import evidence_file
from casework.session import build_session
from casework.sources.database import Source, open_database
from casework.streaming.runner import StreamTrigger

_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    bool: {"action": BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its first rows or write the full result to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("casework").setLevel(logging.INFO)

    output_path = options.pop("output")
    num_rows = options.pop("show")
    result_df = _run_job(build_session(options.pop("master")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query against the relations, views and snapshot tables."""
    db = open_database(spark, source)
    for table_name in db.snapshot.tables if db.snapshot else ():
        db.snapshot.read(table_name).createOrReplaceTempView(table_name)
    register_views(spark, db)
    return spark.sql(query)


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    source: str,
    store: str | None,
    **given: Any,
) -> DataFrame:
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        given["pace"] = StreamTrigger(
            given.pop("files_per_batch"), given.pop("interval")
        )
    if "store" in parameters:
        return job(spark, source, store, **given)
    return job(spark, open_database(spark, source, store), **given)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="casework", description="Jobs over investigative case records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**JOBS, "evidence_file": evidence_file, "sql": sql}.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--source", required=True, help="folder of exported tables and feeds"
    )
    parser.add_argument(
        "--store", required="store" in parameters, help="folder of published snapshots"
    )
    parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    for name, parameter in parameters.items():
        if name in ("spark", "source", "store"):
            continue
        if parameter.annotation is StreamTrigger:
            parser.add_argument(
                "--files-per-batch", type=int, default=StreamTrigger.files_per_batch
            )
            parser.add_argument(
                "--interval", help="keep running and poll, e.g. '1 minute'"
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **_OPTIONS_BY_TYPE[parameter.annotation])
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=SUPPRESS,
                help=f"default: {parameter.default}".replace("%", "%%"),
                **_OPTIONS_BY_TYPE[parameter.annotation],
            )

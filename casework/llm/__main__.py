"""Command-line interface for corpus reports: ``python -m casework.llm REPORT --source FOLDER``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from casework.llm.queries import REPORTS
from casework.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and either show its first rows or write the full result to Parquet."""
    parser = ArgumentParser(
        prog="casework.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        doc = inspect.getdoc(report).replace("``", "")
        subparser = subparsers.add_parser(
            report.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    options = parser.parse_args(argv)

    result_df = options.report(build_session(options.master), options.source)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()

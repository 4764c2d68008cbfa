"""Runs all corpus jobs in a session of its own, whose Python workers lack this repository."""

import os
from functools import partial
from importlib.util import find_spec

import corpus_pipeline
from casework.llm.queries import REPORTS
from casework.session import build_session, run_concurrently


def main(folder: str) -> None:
    os.environ.pop("PYTHONPATH", None)
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings | {"spark.driver.memory": "3g"})
    spark.sparkContext.setLogLevel("ERROR")
    assert spark.sparkContext.parallelize(["casework"], 1).map(find_spec).collect() == [
        None
    ]

    def rows_of(job) -> list:
        return job(spark.newSession(), folder).collect()

    jobs = {
        job.__name__: partial(rows_of, job) for job in (corpus_pipeline.run, *REPORTS)
    }
    assert [name for name, rows in run_concurrently(spark, jobs) if not rows] == []

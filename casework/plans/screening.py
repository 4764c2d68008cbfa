"""Jobs that check data and keep what they find, without changing any relation."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.model.intake import FEED_TARGETS
from casework.quality import constraints
from casework.quality.intake import ROW_ID_COLUMNS, find_column_faults, with_faults
from casework.session import run_concurrently
from casework.sources.database import Source, open_for_writing
from casework.sources.snapshots import Table

QUARANTINE = "quarantine"
VIOLATIONS = "violations"
SCORECARD = "audit_scorecard"

_CHECKS = (
    constraints.check_primary_key,
    constraints.check_unique,
    constraints.check_allowed_values,
    constraints.check_ranges,
    constraints.check_lengths,
    constraints.check_foreign_keys,
    constraints.audit_role_exclusivity,
)


def validate_intake(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """List every fault of every incoming row: its column and the first rule that it breaks.

    The faulty rows are published unchanged, with their ``faults``, as the table ``quarantine``.
    """
    db = open_for_writing(spark, source, store)
    rows = db.table("intake_rows").distinct()
    faulty = with_faults(
        rows, find_column_faults(db, rows, FEED_TARGETS.values()), "inner"
    )
    published = db.snapshot.stage({QUARANTINE: faulty}).publish()
    return published.read(QUARANTINE).select(*ROW_ID_COLUMNS, F.inline("faults"))


def integrity_audit(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Audit the stored data against every declared rule; count violations per check and table.

    The counts are published as ``audit_scorecard``, and each violation behind them in the table
    ``violations``, with the check's own row as JSON.
    """
    db = open_for_writing(spark, source, store)

    def run(check: Callable[[SparkSession, Source], DataFrame]) -> Table:
        found = check(spark, db)
        table = (
            F.col("table_name") if "table_name" in found.columns else F.lit("personnel")
        )
        violations = found.select(
            F.lit(check.__name__).alias("check_name"),
            table.alias("table_name"),
            F.to_json(F.struct(*found.columns)).alias("detail"),
        )
        return db.snapshot.write(VIOLATIONS, violations)

    written = dict(
        run_concurrently(spark, {check: partial(run, check) for check in _CHECKS})
    )
    staged = db.snapshot.with_tables(
        {VIOLATIONS: reduce(Table.followed_by, written.values())}
    )
    by_table = staged.read(VIOLATIONS).groupBy("check_name", "table_name")
    scorecard = by_table.agg(F.count("*").alias("violations"))
    return staged.stage({SCORECARD: scorecard}).publish().read(SCORECARD)

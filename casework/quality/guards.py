"""Admission guards: rules that validate a new row against the state of other tables.

Guards apply to new rows only. For example, a warrant is retained if its case closes later.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import has_status
from casework.functions.staff import get_roles
from casework.model.exports import ROLE_ID_COLUMNS
from casework.model.vocabulary import (
    CASE_NOT_OPEN,
    OPEN,
    OTHER_ROLE_HELD,
    SAME_ROLE_HELD,
    UNKNOWN_PERSON,
)
from casework.operators.joins import join_aggregate
from casework.quality.intake import ROW_ID_COLUMNS, to_faults
from casework.sources.database import CaseDatabase, Source, open_database


def guard_warrant_case_open(spark: SparkSession, source: Source) -> DataFrame:
    """Return each incoming warrant with its ``reject_reason``, null only if its case is Open."""
    db = open_database(spark, source)
    warrants = db.table("intake_rows").filter(F.col("table_name") == "warrant")
    return validate_warrants(
        db, warrants.select("row_id", "batch_id", "case_id").distinct()
    )


def validate_warrants(db: CaseDatabase, warrants: DataFrame) -> DataFrame:
    """Add ``reject_reason`` based on ``case_id``. Null and unknown cases count as not Open."""
    open_cases = db.relation("case_record").filter(has_status(OPEN))
    open_cases = open_cases.select("case_id", F.lit(True).alias("is_open"))
    return warrants.join(open_cases, "case_id", "left").select(
        *warrants.columns,
        F.when(F.isnull("is_open"), CASE_NOT_OPEN).alias("reject_reason")
    )


def validate_role_requests(db: CaseDatabase, requests: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to requests for special roles, as if processed in ``row_id`` order.

    No iteration is needed: only a person without a role can be granted one, and it is always the
    first role they requested.
    """
    first_requests = requests.groupBy("personnel_id").agg(
        F.min(F.struct("row_id", "table_name")).alias("first")
    )
    requesters = _get_roles_by_person(db).join(first_requests, "personnel_id")
    has_earlier_grant = (F.size("roles") == 0) & (
        F.col("row_id") > F.col("first.row_id")
    )
    effective_roles = F.when(has_earlier_grant, F.array("first.table_name")).otherwise(
        F.col("roles")
    )
    reject_reason = (
        F.when(F.isnull("roles"), UNKNOWN_PERSON)
        .when(_has_other_role(effective_roles), OTHER_ROLE_HELD)
        .when(F.size(effective_roles) > 0, SAME_ROLE_HELD)
    )
    requests_with_roles = join_aggregate(requests, requesters, "personnel_id", "left")
    return requests_with_roles.select(
        *requests.columns, reject_reason.alias("reject_reason")
    )


def find_guard_faults(
    db: CaseDatabase, rows: DataFrame, targets: Collection[str]
) -> list[DataFrame]:
    """Return the faults from each guard on ``targets``, regardless of other batches' outcomes.

    Guards check against the stored data and earlier rows of the same batch. The reject reason is
    reported as the fault's ``rule``.
    """
    faults = []
    if "warrant" in targets:
        warrants = validate_warrants(db, rows.filter(F.col("table_name") == "warrant"))
        rejected_warrants = warrants.filter(F.isnotnull("reject_reason"))
        faults.append(
            to_faults(rejected_warrants, F.lit("case_id"), F.col("reject_reason"))
        )
    if ROLE_ID_COLUMNS.keys() & targets:
        requests = _select_role_requests(rows)
        requests_with_roles = requests.join(_get_roles_by_person(db), "personnel_id")
        faults.append(
            _to_role_faults(requests_with_roles.filter(_has_other_role(F.col("roles"))))
        )
        faults.append(
            _to_role_faults(
                _find_later_conflicting_requests(
                    requests, requests, ["batch_id"], "row_id"
                )
            )
        )
    return faults


def find_granted_role_faults(rows: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Return faults for role requests that conflict with an earlier batch in ``accepted_rows``."""
    return _to_role_faults(
        _find_later_conflicting_requests(
            _select_role_requests(rows),
            _select_role_requests(accepted_rows),
            [],
            "batch_id",
        )
    )


def _select_role_requests(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("table_name").isin(*ROLE_ID_COLUMNS)).select(
        *ROW_ID_COLUMNS, "personnel_id"
    )


def _to_role_faults(requests: DataFrame) -> DataFrame:
    return to_faults(requests, F.lit("personnel_id"), F.lit(OTHER_ROLE_HELD))


def _find_later_conflicting_requests(
    requests: DataFrame,
    other_requests: DataFrame,
    partition_by: list[str],
    order_by: str,
) -> DataFrame:
    """Return requests that follow one in ``other_requests`` for the same person and another role."""
    join_keys = [*partition_by, "personnel_id"]
    role = F.col("table_name")
    first_per_role = (
        F.min(F.when(role == name, F.col(order_by))).alias(name)
        for name in ROLE_ID_COLUMNS
    )
    first_conflict = F.least(
        *(F.when(role != name, F.col(name)) for name in ROLE_ID_COLUMNS)
    )
    joined = join_aggregate(
        requests, other_requests.groupBy(*join_keys).agg(*first_per_role), join_keys
    )
    return joined.filter(first_conflict < F.col(order_by))


def _get_roles_by_person(db: CaseDatabase) -> DataFrame:
    return db.table("personnel").select("personnel_id", get_roles().alias("roles"))


def _has_other_role(roles: Column) -> Column:
    """Return whether ``roles`` contains a role other than the requested ``table_name``."""
    return F.size(F.array_remove(roles, F.col("table_name"))) > 0

"""Column expressions for employee records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.model.exports import ROLE_ID_COLUMNS


def is_active() -> Column:
    """Check whether the person is still employed."""
    return F.isnull("end_date")


def has_role(role: str) -> Column:
    """Check whether the person has a special role, ignoring the free-text job title ``p_role``."""
    return F.isnotnull(ROLE_ID_COLUMNS[role])


def get_roles() -> Column:
    """Return the names of the person's special roles as an array."""
    return F.array_compact(
        F.array(*(F.when(has_role(role), role) for role in ROLE_ID_COLUMNS))
    )


def count_roles() -> Column:
    """Count the person's special roles. Having more than one is a constraint violation."""
    return F.expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in ROLE_ID_COLUMNS.values())
    )

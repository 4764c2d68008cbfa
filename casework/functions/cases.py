"""Expressions over the columns of a case.

The status tests look at the two dates rather than at a derived status, so that they reach the
Parquet scan as filters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.functions.text import lowercase_elements
from casework.model.vocabulary import CLOSED, OPEN, PENDING

_STATUS_CONDITIONS = {
    PENDING: "open_date IS NULL AND close_date IS NULL",
    OPEN: "open_date IS NOT NULL AND close_date IS NULL",
    CLOSED: "open_date IS NOT NULL AND close_date IS NOT NULL",
}


def has_status(status: str) -> Column:
    """Whether the case is Pending, Open or Closed; ``status`` may be in any letter case."""
    if status.capitalize() not in _STATUS_CONDITIONS:
        raise ValueError(
            f"unknown status {status!r}; expected one of {list(_STATUS_CONDITIONS)}"
        )
    return F.expr(_STATUS_CONDITIONS[status.capitalize()])


def derive_status() -> Column:
    """``case_status``. A case with a close date but no open date has none."""
    statuses = (F.when(has_status(status), status) for status in _STATUS_CONDITIONS)
    return F.coalesce(*statuses).alias("case_status")


def days_to_close() -> Column:
    """Days from opening to closing; null unless the case is Closed, and possibly negative."""
    return F.datediff("close_date", "open_date")


def crime_labels() -> Column:
    """The case's distinct crime labels, lower-cased."""
    return F.array_distinct(lowercase_elements("crime_types"))

"""Column expressions for custody transfers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chronological sort key. custody_timestamp has no date part, so it cannot be used for ordering.
TRANSFER_ORDER_COLUMNS = ("scanned_at", "custody_id")

# Chain-of-custody status for 0, 1, 2 and 3+ transfers, respectively.
CHAIN_STATUSES = ("MISSING", "INCOMPLETE", "MINIMAL", "GOOD")


def derive_chain_status(transfer_count_col: str) -> Column:
    """Derive ``chain_status``, which rates a chain's documentation by its transfer count."""
    status_index = F.least(
        F.col(transfer_count_col), F.lit(len(CHAIN_STATUSES) - 1)
    ).cast("int")
    return F.get(F.lit(list(CHAIN_STATUSES)), status_index).alias("chain_status")


def is_lab_transfer() -> Column:
    """Check whether the transfer sends the item to the lab."""
    return F.lower("transfer_reason") == "sent to lab"


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact seconds between two NTZ timestamps, regardless of the session time zone."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(20, 6)")

"""String comparison for case records: case-insensitive, with no other normalization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.model.relations import Field, FieldType


def lowercase_column(col_name: str) -> Column:
    """Lowercase a column, preserving its name."""
    return F.lower(col_name).alias(col_name)


def is_in_ignore_case(col_name: str, *values: str) -> Column:
    """Check whether the column equals one of ``values``, ignoring case. Null for null input."""
    return F.lower(col_name).isin([value.lower() for value in values])


def lowercase_elements(col_name: str) -> Column:
    """Lowercase the elements of an array, dropping nulls and keeping duplicates."""
    return F.transform(F.array_compact(col_name), lambda element: F.lower(element))


def build_key_string(fields: Iterable[Field]) -> Column:
    """Build a lowercase, pipe-delimited key for comparisons, with nulls as empty strings."""
    field_exprs = (
        (
            f"lower({field.name})"
            if field.kind is FieldType.TEXT
            else f"string({field.name})"
        )
        for field in fields
    )
    return F.concat_ws("|", *(F.expr(f"coalesce({expr}, '')") for expr in field_exprs))

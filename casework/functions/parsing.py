"""Strict parsing of manually entered text.

Spark's casts are lenient: they trim whitespace and accept '2024-1' or '+7'. Here a value is valid
only if the entire string matches the expected format. A cast then checks that the date exists or
the number is in range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.model.relations import FieldType

# Patterns for yyyy-MM-dd (year 1000 onwards), HH:mm:ss and integers. They are anchored with \z
# because $ would allow a trailing newline.
_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def is_well_formed(text: Column, field_type: Column) -> Column:
    """Check whether non-null ``text`` is valid for the ``FieldType`` given by ``field_type``."""

    def is_parsable(pattern: str, spark_type: str) -> Column:
        return text.rlike(pattern) & text.try_cast(spark_type).isNotNull()

    return (
        F.when(field_type == FieldType.DATE.value, is_parsable(_DATE_PATTERN, "date"))
        .when(field_type == FieldType.TIME.value, text.rlike(_TIME_PATTERN))
        .when(field_type == FieldType.INT.value, is_parsable(_INTEGER_PATTERN, "int"))
        .when(
            field_type == FieldType.BIGINT.value,
            is_parsable(_INTEGER_PATTERN, "bigint"),
        )
        .otherwise(True)
    )


def _get_field_position(field_name: Column | str) -> Column:
    return F.array_position("row_fields.name", field_name)


def has_field(field_name: Column | str) -> Column:
    """Check whether an intake row's ``row_fields`` contains the field, even with a null value."""
    return F.coalesce(_get_field_position(field_name) > 0, F.lit(False))


def get_field_value(field_name: Column | str) -> Column:
    """Return the value of the first ``row_fields`` entry with this name, or null if absent."""
    return F.get("row_fields.value", (_get_field_position(field_name) - 1).cast("int"))

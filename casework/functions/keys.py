"""Map primary keys to a common schema so that all relations can share a single shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.model.relations import FieldType, Relation

_ID_SLOTS = ("first_id", "second_id", "third_id")
_TEXT_SLOT = "entry"
KEY_SLOTS = (*_ID_SLOTS, _TEXT_SLOT)


def _get_slot_mapping(relation: Relation) -> dict[str, str]:
    """Map each used slot to its key column, in primary key order."""
    free_id_slots = iter(_ID_SLOTS)
    return {
        (
            _TEXT_SLOT
            if relation.field(name).kind is FieldType.TEXT
            else next(free_id_slots)
        ): name
        for name in relation.key
    }


def to_key_slots(relation: Relation) -> list[Column]:
    """Project the primary key onto ``KEY_SLOTS``. Unused slots get a constant to always match."""
    slot_exprs = (
        dict.fromkeys(_ID_SLOTS, "0L")
        | {_TEXT_SLOT: "''"}
        | _get_slot_mapping(relation)
    )
    return [F.expr(f"{expr} AS {slot}") for slot, expr in slot_exprs.items()]


def from_key_slots(relation: Relation) -> list[Column]:
    """Restore the primary key columns from their slots, with their original names and order."""
    return [
        F.col(slot).alias(name) for slot, name in _get_slot_mapping(relation).items()
    ]


def slots_text(relation: Relation) -> Column:
    """Format the key as a human-readable, pipe-delimited string, with nulls as empty strings."""
    key_exprs = (
        f"coalesce(string({slot}), '')" for slot in _get_slot_mapping(relation)
    )
    return F.expr(f"concat_ws('|', {', '.join(key_exprs)})")

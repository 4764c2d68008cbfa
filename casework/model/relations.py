"""The twenty relations of the case database, with their keys and constraints.

Audits, loads and cascades are all driven by these definitions, so a new column or constraint
only needs to be declared here.
"""

from dataclasses import dataclass
from enum import StrEnum

from casework.model import vocabulary


class FieldType(StrEnum):
    """The supported column data types."""

    BIGINT = "bigint"
    INT = "int"
    TEXT = "string"
    DATE = "date"
    TIME = "time"
    TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``kind`` is the type accepted on insert, and ``stored_as`` overrides the Spark storage type.
    Setting ``parent`` makes the column a foreign key with ON DELETE CASCADE, or ON DELETE RESTRICT
    if ``restrict`` is set. A ``generated`` column is never supplied by the sender.
    """

    name: str
    kind: FieldType
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    minimum: int | None = None
    maximum: int | None = None
    default: int | None = None
    parent: str | None = None
    restrict: bool = False
    generated: bool = False
    stored_as: str | None = None

    @property
    def spark_type(self) -> str:
        return self.stored_as or self.kind.value


@dataclass(frozen=True)
class Relation:
    """A table with its primary ``key`` and at most one alternate key, ``unique``."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def id_columns(self) -> list[str]:
        """The distinct id columns in the primary key and foreign keys."""
        id_fields = (field for field in self.fields if field.kind is FieldType.BIGINT)
        return [
            field.name for field in id_fields if field.parent or field.name in self.key
        ]

    @property
    def serial(self) -> str | None:
        """The surrogate key column generated on load and referenced by foreign keys, if any."""
        names = (
            field.name
            for field in self.fields
            if field.generated and field.kind is FieldType.BIGINT
        )
        return next(names, None)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _serial_field(name: str) -> Field:
    return Field(name, FieldType.BIGINT, required=True, generated=True)


def _foreign_key_field(
    name: str, parent: str, required: bool = True, restrict: bool = False
) -> Field:
    return Field(
        name, FieldType.BIGINT, required=required, parent=parent, restrict=restrict
    )


def _text_field(
    name: str, max_length: int, required: bool = True, allowed: tuple[str, ...] = ()
) -> Field:
    return Field(
        name, FieldType.TEXT, required=required, max_length=max_length, allowed=allowed
    )


def _date_field(name: str, required: bool = True) -> Field:
    return Field(name, FieldType.DATE, required=required)


_CASE_FK = _foreign_key_field("case_id", "case_record")
_EVIDENCE_FK = _foreign_key_field("evidence_id", "evidence_items")
_JUDGE_FK = _foreign_key_field("judge_id", "judge")
_PERSONNEL_FK = _foreign_key_field("personnel_id", "personnel")
_CUSTODY_FK = _foreign_key_field("custody_id", "chain_of_custody")

# Listed in topological order (parents before children), which cascades rely on.
_RELATION_DEFINITIONS = (
    Relation(
        "department",
        (
            _serial_field("did"),
            _text_field("dname", 30),
            # Stored as bigint because budget increases can overflow a 32-bit int.
            Field("budget", FieldType.INT, minimum=1, stored_as="bigint"),
        ),
        key=("did",),
        unique=("dname",),
    ),
    Relation(
        "judge",
        (
            _serial_field("judge_id"),
            _text_field("jname", 15),
            _text_field("jrole", 15, allowed=vocabulary.JUDGE_ROLES),
        ),
        key=("judge_id",),
    ),
    Relation(
        "personnel",
        (
            _serial_field("personnel_id"),
            _text_field("p_name", 20),
            _text_field("p_role", 20, required=False),
            _date_field("start_date"),
            _date_field("end_date", required=False),
            Field("clearance_lvl", FieldType.INT, minimum=1, maximum=4, default=4),
            _foreign_key_field("did", "department", restrict=True),
        ),
        key=("personnel_id",),
    ),
    Relation(
        "case_record",
        (
            _serial_field("case_id"),
            _date_field("open_date", required=False),
            _date_field("close_date", required=False),
            Field("investigation_tid", FieldType.BIGINT, required=True),
            Field("case_status", FieldType.TEXT, generated=True),
        ),
        key=("case_id",),
    ),
    Relation(
        "warrant",
        (
            _serial_field("warrant_id"),
            _text_field("warrant_type", 15, allowed=vocabulary.WARRANT_TYPES),
            _date_field("issue_date"),
            _date_field("exp_date"),
            _CASE_FK,
        ),
        key=("warrant_id",),
    ),
    Relation(
        "case_event",
        (
            _serial_field("case_event_id"),
            _text_field("event_type", 25, allowed=vocabulary.EVENT_TYPES),
            _date_field("event_date"),
            _text_field("notes", 100, required=False),
            _CASE_FK,
        ),
        key=("case_event_id", "case_id"),
    ),
    Relation(
        "evidence_items",
        (
            _serial_field("evidence_id"),
            _CASE_FK,
            _text_field("storage_loct", 50, required=False),
            _text_field("evidence_type", 20, allowed=vocabulary.EVIDENCE_TYPES),
            _date_field("collection_date"),
        ),
        key=("evidence_id", "case_id"),
    ),
    Relation(
        "lab_analysis",
        (
            _serial_field("analysis_id"),
            _text_field("findings", 100, required=False),
            _text_field(
                "technique_used", 30, required=False, allowed=vocabulary.TECHNIQUES
            ),
            _date_field("analysis_date"),
            _foreign_key_field("personnel_id", "personnel", restrict=True),
            _CASE_FK,
            _EVIDENCE_FK,
        ),
        key=("analysis_id",),
        unique=("personnel_id", "evidence_id", "case_id"),
    ),
    Relation(
        "chain_of_custody",
        (
            _serial_field("custody_id"),
            # Time of day from the paper form (HH:mm:ss). Use scanned_at for chronological order.
            Field(
                "custody_timestamp", FieldType.TIME, required=True, stored_as="string"
            ),
            _text_field("transfer_reason", 35, allowed=vocabulary.TRANSFER_REASONS),
            Field("scanned_at", FieldType.TIMESTAMP, required=True, generated=True),
        ),
        key=("custody_id",),
    ),
    Relation(
        "has",
        (_CUSTODY_FK, _CASE_FK, _EVIDENCE_FK),
        key=("custody_id", "case_id", "evidence_id"),
        unique=("custody_id",),
    ),
    Relation(
        "crime_type",
        (_CASE_FK, _text_field("crime_type", 20)),
        key=("case_id", "crime_type"),
    ),
    Relation(
        "contact_info",
        (_PERSONNEL_FK, _text_field("contact_info", 100)),
        key=("contact_info", "personnel_id"),
    ),
    Relation(
        "jcontact_info",
        (_JUDGE_FK, _text_field("contact_info", 100)),
        key=("judge_id", "contact_info"),
    ),
    Relation(
        "detectives",
        (_PERSONNEL_FK, _serial_field("handler_id")),
        key=("personnel_id",),
        unique=("handler_id",),
    ),
    Relation(
        "forensic_analyst",
        (_PERSONNEL_FK, _serial_field("analyst_id")),
        key=("personnel_id",),
        unique=("analyst_id",),
    ),
    Relation(
        "administrative_staff",
        (
            _PERSONNEL_FK,
            _serial_field("staff_id"),
            _foreign_key_field(
                "oversee_did", "department", required=False, restrict=True
            ),
        ),
        key=("personnel_id",),
        unique=("staff_id",),
    ),
    Relation("handle", (_PERSONNEL_FK, _CASE_FK), key=("personnel_id", "case_id")),
    Relation(
        "participate",
        (_PERSONNEL_FK, _CASE_FK, _foreign_key_field("case_event_id", "case_event")),
        key=("personnel_id", "case_id", "case_event_id"),
    ),
    Relation(
        "part_of", (_PERSONNEL_FK, _CUSTODY_FK), key=("personnel_id", "custody_id")
    ),
    Relation(
        "handled_by",
        (_foreign_key_field("warrant_id", "warrant"), _PERSONNEL_FK, _JUDGE_FK),
        key=("warrant_id", "personnel_id", "judge_id"),
    ),
)

RELATIONS = {relation.name: relation for relation in _RELATION_DEFINITIONS}


def get_relation(name: str) -> Relation:
    """Look up a relation definition by name, case-insensitively."""
    if name.lower() not in RELATIONS:
        raise ValueError(
            f"unknown relation {name!r}; expected one of {', '.join(RELATIONS)}"
        )
    return RELATIONS[name.lower()]


def children_of(parent: str) -> list[tuple[Relation, Field]]:
    """Return a (relation, foreign key) pair for every reference to ``parent``."""
    return [
        (relation, field)
        for relation in _RELATION_DEFINITIONS
        for field in relation.foreign_keys
        if field.parent == parent
    ]


def get_id_columns(parent: str) -> dict[str, str]:
    """Map ``parent``, then each relation that references it, to the column holding its ids."""
    child_columns = {
        child.name: foreign_key.name for child, foreign_key in children_of(parent)
    }
    return {parent: RELATIONS[parent].serial} | child_columns

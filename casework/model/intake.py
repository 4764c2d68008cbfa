"""Insert targets: the input columns each one accepts and the relations it populates."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from casework.model.relations import RELATIONS, Field, Relation


@dataclass(frozen=True)
class IntakeTarget:
    """The destination of an intake row.

    ``name`` is the target relation. If ``companion`` is set, that relation also gets a row with
    the same generated id. ``sent_as`` maps column names to their feed names where they differ.
    """

    name: str
    companion: str | None = None
    sent_as: Mapping[str, str] = field(default_factory=dict)

    @property
    def relations(self) -> list[Relation]:
        return [RELATIONS[name] for name in (self.name, self.companion) if name]

    @property
    def serial(self) -> str | None:
        """The surrogate key column generated on load, if the target has one."""
        return RELATIONS[self.name].serial

    @property
    def inputs(self) -> list[Field]:
        """The columns supplied by the sender, renamed to match the feed."""
        return [
            replace(column, name=self.sent_as.get(column.name, column.name))
            for relation in self.relations
            for column in relation.fields
            if not column.generated and column.name != self.serial
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        """The inputs that arrive as id columns of the feed."""
        return [column for column in self.inputs if column.parent]

    @property
    def entries(self) -> list[Field]:
        """The inputs that arrive as strings in ``row_fields``."""
        return [column for column in self.inputs if not column.parent]

    @property
    def natural_key(self) -> list[Field]:
        """The inputs that form a unique key; empty if every key includes the surrogate key."""
        relation = RELATIONS[self.name]
        keys = (
            key
            for key in (relation.unique, relation.key)
            if key and self.serial not in key
        )
        return [relation.field(name) for name in next(keys, ())]


# The fourteen targets of the intake feed.
FEED_TARGETS = {
    target.name: target
    for target in (
        IntakeTarget("department"),
        IntakeTarget("judge"),
        IntakeTarget("personnel"),
        IntakeTarget("case_record"),
        IntakeTarget("warrant"),
        IntakeTarget("case_event"),
        IntakeTarget("evidence_items"),
        IntakeTarget("lab_analysis"),
        IntakeTarget("chain_of_custody", companion="has"),
        IntakeTarget("crime_type"),
        IntakeTarget("handle"),
        IntakeTarget("detectives"),
        IntakeTarget("forensic_analyst"),
        IntakeTarget("administrative_staff", sent_as={"oversee_did": "did"}),
    )
}

# The five targets of the link and contact feed.
LINK_TARGETS = {
    name: IntakeTarget(name)
    for name in (
        "participate",
        "part_of",
        "handled_by",
        "contact_info",
        "jcontact_info",
    )
}

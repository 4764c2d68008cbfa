"""Tests for the relation and feed definitions that the rest of the package depends on."""

import pytest

from casework.model.intake import FEED_TARGETS
from casework.model.relations import RELATIONS, get_relation


def test_relation_and_constraint_counts():
    keys = [key for relation in RELATIONS.values() for key in relation.foreign_keys]
    assert (len(RELATIONS), len(keys), sum(key.restrict for key in keys)) == (20, 27, 3)
    assert sum(relation.serial is not None for relation in RELATIONS.values()) == 12
    assert sum(bool(relation.unique) for relation in RELATIONS.values()) == 6


def test_parents_are_declared_before_their_children():
    seen = set()
    for name, relation in RELATIONS.items():
        assert {key.parent for key in relation.foreign_keys} <= seen
        seen.add(name)


def test_feed_target_natural_keys():
    keys = {
        name: [field.name for field in t.natural_key]
        for name, t in FEED_TARGETS.items()
    }
    assert {name: key for name, key in keys.items() if key} == {
        "department": ["dname"],
        "lab_analysis": ["personnel_id", "evidence_id", "case_id"],
        "crime_type": ["case_id", "crime_type"],
        "handle": ["personnel_id", "case_id"],
        "detectives": ["personnel_id"],
        "forensic_analyst": ["personnel_id"],
        "administrative_staff": ["personnel_id"],
    }


def test_relation_lookup_is_case_insensitive():
    assert get_relation("Chain_Of_Custody") is RELATIONS["chain_of_custody"]
    with pytest.raises(ValueError, match="unknown relation"):
        get_relation("vehicle")

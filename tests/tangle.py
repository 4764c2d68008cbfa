"""Fuzz data generator. Ids and values come from very small pools so that edge cases overlap.

The exports include ties, nulls, orphans, duplicates, skewed keys, batches with multiple target
tables and ids beyond 32 bits. All data, including the deliberately malformed text, is synthetic.
"""

from datetime import date
from random import Random

from casework.model import vocabulary
from casework.model.exports import LINK_RELATIONS
from casework.model.intake import FEED_TARGETS, LINK_TARGETS
from casework.model.relations import RELATIONS, Field, FieldType
from casework.sources.shapes import get_export_table
from tests import records as r

_IDS = [1, 10, 0, -3, 2**33, *range(11, 70)]
_DAYS = [
    *map(r.day, (-1, 0, 0, 1, 29, 30, 31, 60, 152, 153, 304, 333, 334)),
    date(2021, 12, 31),
]
_LABELS = [
    "robbery",
    "Robbery",
    "ASSAULT",
    "assault ",
    "Éclair theft",
    "éclair theft",
    "",
    None,
]
_CONTACTS = ["ext. 1", "EXT. 1", "a|b", "", None, "x" * 101]

_VALID_VALUES = {
    FieldType.DATE: ["2024-02-29", "1000-01-01", "1582-10-10", "9999-12-31"],
    FieldType.TIME: ["00:00:00", "23:59:59"],
    FieldType.INT: ["1", "4", "0003", "0" * 30 + "2"],
    FieldType.BIGINT: ["-0", "2147483648", "-9223372036854775808"],
    FieldType.TEXT: ["Robbery", "fraud", "FRAUD", "unit 1", "", "🔎" * 15],
}
_INVALID_VALUES = {
    FieldType.DATE: [
        "2023-02-29",
        "0999-12-31",
        "2024-1-01",
        "2024-01-01\n",
        " 2024-01-01",
        "2024",
    ],
    FieldType.TIME: ["24:00:00", "9:00:00", "09:60:00", "09:00:00\n", "09:00"],
    FieldType.INT: ["0", "5", "-1", "+1", "2147483648", "1.0", "３", "1\n", "-", ""],
    FieldType.BIGINT: ["9223372036854775808", "1e3", " 1"],
    FieldType.TEXT: ["x" * 101, "🔎" * 21, "stored "],
}


class _RandomGenerator(Random):
    def id(self, pool_size: int) -> int:
        """Pick one of the first ``pool_size`` ids or the next one, skewing 20% of draws to the first."""
        return _IDS[0] if self.random() < 0.2 else self.choice(_IDS[: pool_size + 1])

    def maybe(self, value: object, probability: float = 0.85) -> object:
        return value if self.random() < probability else None

    def day(self) -> date:
        return self.choice(_DAYS)

    def spelling(self, values: tuple[str, ...]) -> str:
        transform = self.choice(
            [str, str, str, str.upper, str.lower, lambda text: text + " " * 12]
        )
        return transform(self.choice(values))

    def some(self, values: list) -> list | None:
        return self.maybe(self.choices(values, k=self.randrange(4)))


def generate_fuzz_records(seed: int) -> dict[str, list[r.Record]]:
    rng = _RandomGenerator(seed)
    tables = _generate_stored_tables(rng) | _generate_feeds(rng)
    for name in ("chain_of_custody", "staff_link", "intake_rows", "change_requests"):
        tables[name] += rng.sample(tables[name], 20)
        rng.shuffle(tables[name])
    return tables | {
        name: rows + rows[::9]
        for name, rows in _generate_keyed_feeds(rng, tables).items()
    }


def _generate_stored_tables(rng: _RandomGenerator) -> dict[str, list[r.Record]]:
    budgets = [None, 0, 299_999, 300_000, 300_001, 400_000, 2**31 - 1]
    return {
        "department": [
            r.department(did, dname=rng.spelling(("Unit 1", "Unit 2")), budget=budget)
            for did, budget in zip(_IDS, rng.sample(budgets, len(budgets)))
        ],
        "judge": [
            r.judge(
                judge_id,
                jrole=rng.spelling(vocabulary.JUDGE_ROLES[:2]),
                contact_info=rng.some(_CONTACTS),
            )
            for judge_id in _IDS[:6]
        ],
        "personnel": [
            r.person(
                personnel_id,
                p_name=rng.choice(["Ann", "Bo", "n" * 21]),
                start_date=rng.day(),
                end_date=rng.maybe(rng.day(), 0.4),
                clearance_lvl=rng.choice([None, 0, 1, 1, 1, 2, 5]),
                did=rng.id(7),
                handler_id=rng.maybe(rng.id(20), 0.25),
                analyst_id=rng.maybe(rng.id(20), 0.2),
                staff_id=rng.maybe(rng.id(20), 0.2),
                oversee_did=rng.maybe(rng.id(7), 0.5),
                contact_info=rng.some(_CONTACTS),
            )
            for personnel_id in _IDS[:30]
        ],
        "case_record": [
            r.case(
                case_id,
                open_date=rng.maybe(rng.day()),
                close_date=rng.maybe(rng.day(), 0.45),
                crime_types=rng.some(_LABELS),
            )
            for case_id in _IDS[:40]
        ],
        "warrant": [
            r.warrant(
                warrant_id,
                rng.id(40),
                warrant_type=rng.spelling(vocabulary.WARRANT_TYPES),
                issue_date=rng.day(),
                exp_date=rng.day(),
            )
            for warrant_id in _IDS[:50]
        ],
        "case_event": [
            r.event(
                event_id,
                rng.id(40),
                event_type=rng.spelling(vocabulary.EVENT_TYPES[:2]),
                event_date=rng.day(),
                notes=rng.choice([None, "", "🔎" * 100, "n" * 101]),
            )
            for event_id in _IDS[:20]
        ],
        "evidence_items": [
            r.item(
                evidence_id,
                rng.id(40),
                evidence_type=rng.choice(
                    ["weapon", "Weapon", "Biological Sample", "paper "]
                ),
                collection_date=rng.day(),
            )
            for evidence_id in _IDS[:40]
        ],
        "lab_analysis": [
            r.analysis(
                analysis_id,
                rng.id(40),
                rng.id(40),
                personnel_id=rng.id(8),
                technique_used=rng.maybe(rng.spelling(vocabulary.TECHNIQUES[:3])),
                analysis_date=rng.day(),
            )
            for analysis_id in _IDS[:50]
        ],
        "chain_of_custody": [
            r.transfer(
                custody_id,
                rng.maybe(rng.id(40)),
                rng.maybe(rng.id(40)),
                transfer_reason=rng.spelling(vocabulary.TRANSFER_REASONS),
                scanned_at=r.hour(
                    rng.choice([-1, 0, 0.0001, 9, 2234.5, 5282.5, 8015.9, 8016])
                ),
            )
            for custody_id in _IDS[:60]
        ],
        "staff_link": [
            r.link(
                rng.choice([*LINK_RELATIONS, "part_of", "part_of", "Handle"]),
                rng.id(30),
                case_id=rng.maybe(rng.id(40)),
                case_event_id=rng.maybe(rng.id(20)),
                custody_id=rng.maybe(rng.id(60)),
                warrant_id=rng.maybe(rng.id(50)),
                judge_id=rng.maybe(rng.id(6)),
            )
            for _ in range(350)
        ],
    }


def _generate_feeds(rng: _RandomGenerator) -> dict[str, list[r.Record]]:
    def make_entries(field: Field) -> list[r.Record]:
        candidates = _VALID_VALUES[field.kind]
        if field.allowed:
            candidates = [value.upper() for value in field.allowed]
        if rng.random() < 0.12:
            candidates = [*_INVALID_VALUES[field.kind], None, None]
        num_entries = rng.choice([0, 2, *[1] * 14])
        return [
            {"name": field.name, "value": rng.choice(candidates)}
            for _ in range(num_entries)
        ]

    def make_intake_row(row_id: int, batch_id: int, target: str) -> r.Record:
        fields = FEED_TARGETS[target].entries if target in FEED_TARGETS else []
        noise_entries = [
            None,
            {"name": None, "value": "1"},
            {"name": "OPEN_DATE", "value": "never"},
        ]
        row_fields = [
            rng.choice(noise_entries),
            *(entry for field in fields for entry in make_entries(field)),
        ]
        return r.intake(
            row_id,
            batch_id,
            target,
            sent_at=r.hour(12 * rng.randrange(5)),
            case_id=rng.maybe(rng.id(rng.choice([2, 40])), 0.96),
            evidence_id=rng.maybe(rng.id(rng.choice([1, 40])), 0.96),
            personnel_id=rng.maybe(rng.id(rng.choice([1, 30, 30])), 0.96),
            did=rng.maybe(rng.id(7), 0.9),
            row_fields=rng.maybe(row_fields, 0.97),
        )

    targets = [*FEED_TARGETS, "lab_analysis", "lab_analysis", "warrant", "Warrant"]
    row_ids = iter(rng.sample(range(10_000), 2_000))
    intake_rows = [
        make_intake_row(
            next(row_ids), batch_id, rng.maybe(target, 0.9) or rng.choice(targets)
        )
        for batch_id, target in enumerate(rng.choices(targets, k=500))
        for _ in range(rng.randint(1, 3))
    ]

    change_types = [
        *("upsert_case", "upsert_case", "upsert_case", "upsert_case", "Upsert_Case"),
        *("delete_case", "delete_evidence", "delete_person", "delete_department"),
        *("renumber_case", "renumber_case", "renumber_person", "renumber_person"),
    ]
    change_requests = [
        r.change_request(
            change_id,
            rng.choice(change_types),
            requested_at=r.hour(rng.randrange(12)),
            case_id=rng.maybe(rng.id(45)),
            evidence_id=rng.maybe(rng.id(45)),
            personnel_id=rng.maybe(rng.id(33)),
            did=rng.maybe(rng.id(7)),
            new_case_id=rng.maybe(rng.choice([*_IDS[36:], 2**63 - 1])),
            new_personnel_id=rng.maybe(
                rng.choice([*_IDS[26:50], 2**63 - 1, 2**63 - 2])
            ),
            open_date=rng.maybe(rng.day(), 0.7),
            close_date=rng.maybe(rng.day(), 0.4),
            investigation_tid=rng.maybe(1),
        )
        for change_id in range(220)
    ]
    return {"intake_rows": intake_rows, "change_requests": change_requests}


def _generate_keyed_feeds(
    rng: _RandomGenerator, stored_tables: dict[str, list[r.Record]]
) -> dict[str, list[r.Record]]:
    """Generate the feeds whose rows include a primary key. About half the keys come from stored rows."""
    pool_sizes = {
        "did": 7,
        "judge_id": 6,
        "personnel_id": 30,
        "case_id": 40,
        "warrant_id": 50,
    }
    pool_sizes |= {
        "case_event_id": 20,
        "evidence_id": 40,
        "analysis_id": 50,
        "custody_id": 60,
    }

    def make_keyed_row(table_name: str) -> r.Record:
        row = {
            name: rng.maybe(rng.id(pool_size), 0.96)
            for name, pool_size in pool_sizes.items()
        }
        if table_name in RELATIONS and rng.random() < 0.5:
            row |= rng.choice(stored_tables[get_export_table(table_name)])
        text_keys = {"label": rng.choice(_LABELS), "contact": rng.choice(_CONTACTS)}
        return row | text_keys | {"table_name": table_name}

    def make_request(request_id: int, table_name: str) -> r.Record:
        request = {"request_id": request_id, "requested_at": r.hour(rng.randrange(4))}
        new_ids = {
            f"new_{name}": rng.maybe(rng.choice(_IDS[4:] + _IDS[55:]))
            for name in pool_sizes
        }
        return request | make_keyed_row(table_name) | new_ids

    link_targets = [*LINK_TARGETS] * 6 + ["handle"]
    renumber_targets = [
        name for name, relation in RELATIONS.items() if relation.serial in pool_sizes
    ]
    return {
        "link_inserts": [
            {"row_id": row_id, "batch_id": rng.randrange(200), "sent_at": r.hour(0)}
            | make_keyed_row(name)
            for row_id, name in enumerate(rng.choices(link_targets, k=300))
        ],
        "row_deletions": [
            make_request(*args) for args in enumerate([*RELATIONS, "Judge"] * 5)
        ],
        "key_changes": [
            make_request(*args) for args in enumerate(renumber_targets * 12)
        ],
    }

"""Pure-Python reference model of the twenty relations, stored as lists of dicts and updated row by row."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping

from casework.model.exports import LINK_RELATIONS, ARRAY_RELATIONS, ROLE_ID_COLUMNS
from casework.model.intake import LINK_TARGETS
from casework.model.relations import RELATIONS, children_of
from tests.records import Record

# Maps text primary key columns to their column names in the feeds.
_FEED_COLUMN_ALIASES = {"crime_type": "label", "contact_info": "contact"}


def get_feed_key(feed_row: Record) -> tuple:
    """Return a feed row's primary key for its target relation, with strings lowercased."""
    values = (
        feed_row.get(_FEED_COLUMN_ALIASES.get(name, name))
        for name in RELATIONS[feed_row["table_name"]].key
    )
    return tuple(value.lower() if isinstance(value, str) else value for value in values)


def get_primary_key(relation_name: str, row: Record) -> tuple:
    return tuple(row[column] for column in RELATIONS[relation_name].key)


class ReferenceDatabase:
    """In-memory database holding only the deduplicated key columns of each relation."""

    def __init__(self, tables: Mapping[str, list[Record]]) -> None:
        self.rows, self.deleted = {}, Counter()
        for name, relation in RELATIONS.items():
            columns = {*relation.key, *(fk.name for fk in relation.foreign_keys)}
            distinct_rows = {
                tuple(map(row.get, columns)) for row in self._carried(tables, name)
            }
            self.rows[name] = [
                dict(zip(columns, values, strict=True)) for values in distinct_rows
            ]
        self.before = {name: len(rows) for name, rows in self.rows.items()}

    @staticmethod
    def _carried(tables: Mapping[str, list[Record]], name: str) -> Iterable[Record]:
        if name in ARRAY_RELATIONS:
            (table, array_column), column = (
                ARRAY_RELATIONS[name],
                RELATIONS[name].columns[1],
            )
            exploded = (
                (row, element)
                for row in tables[table]
                for element in row.get(array_column) or []
            )
            return (
                row | {column: element.lower()}
                for row, element in exploded
                if element is not None
            )
        if name in ROLE_ID_COLUMNS:
            return (
                row
                for row in tables["personnel"]
                if row.get(ROLE_ID_COLUMNS[name]) is not None
            )
        if name in LINK_RELATIONS:
            return (row for row in tables["staff_link"] if row["link_type"] == name)
        if name == "has":
            custody_rows = tables["chain_of_custody"]
            return (
                row
                for row in custody_rows
                if (row["case_id"], row["evidence_id"]) != (None, None)
            )
        return tables[name]

    def ids(self, parent: str) -> set[int]:
        return {row[RELATIONS[parent].serial] for row in self.rows[parent]}

    def keys(self, name: str) -> set[tuple]:
        return {get_primary_key(name, row) for row in self.rows[name]}

    def totals(self, name: str) -> tuple[int, int, int]:
        """Return the deleted row count, the remaining row count and the sum of the remaining ids."""
        values = (value for row in self.rows[name] for value in row.values())
        id_sum = sum(value for value in values if isinstance(value, int))
        return self.deleted[name], len(self.rows[name]), id_sum

    def delete(self, name: str, predicate: Callable[[Record], bool]) -> None:
        """Delete matching rows and cascade to their children, skipping rows a foreign key restricts."""
        id_column = RELATIONS[name].serial
        children = children_of(name)
        restrict_refs = [
            (self.rows[child.name], fk.name) for child, fk in children if fk.restrict
        ]
        restricted_ids = {row[column] for rows, column in restrict_refs for row in rows}
        deleted, remaining = [], []
        for row in self.rows[name]:
            (
                deleted
                if predicate(row) and row.get(id_column) not in restricted_ids
                else remaining
            ).append(row)
        self.rows[name] = remaining
        self.deleted[name] += len(deleted)
        for child, fk in children:
            self.delete_ids(child.name, fk.name, {row[id_column] for row in deleted})

    def delete_ids(self, name: str, column: str, ids: set) -> None:
        self.delete(name, lambda row: row[column] in ids)

    def renumber(self, parent: str, requests: Iterable[Record]) -> Counter:
        """Apply id changes, given oldest first. Return counts by (parent, relation, old id, new id)."""
        id_column = RELATIONS[parent].serial
        existing_ids = self.ids(parent)
        id_pairs = (
            (request[id_column], request[f"new_{id_column}"]) for request in requests
        )
        id_map = {
            old_id: new_id
            for old_id, new_id in id_pairs
            if old_id in existing_ids and new_id is not None
        }
        new_id_counts = Counter(id_map.values())
        change_counts = Counter()
        key_columns = [
            (parent, id_column),
            *((child.name, fk.name) for child, fk in children_of(parent)),
        ]
        for name, column in key_columns:
            for row in self.rows[name]:
                if (
                    new_id_counts[new_id := id_map.get(row[column])] == 1
                    and new_id not in existing_ids
                ):
                    change_counts[parent, name, row[column], new_id] += 1
                    row[column] = new_id
        return change_counts

    def load_links(self, feed: Iterable[Record]) -> list[tuple]:
        """Load link batches in id order and return each batch's id, row count and outcome."""
        batches, outcomes = defaultdict(dict), []
        for feed_row in feed:
            batches[feed_row["batch_id"]][feed_row["row_id"]] = feed_row
        parent_ids = {name: self.ids(name) for name in RELATIONS if children_of(name)}
        existing_keys = {
            (name, key) for name in LINK_TARGETS for key in self.keys(name)
        }

        def is_valid(feed_row: Record) -> bool:
            if feed_row["table_name"] not in LINK_TARGETS or None in get_feed_key(
                feed_row
            ):
                return False
            relation = RELATIONS[feed_row["table_name"]]
            has_valid_length = (
                "contact_info" not in relation.key or len(feed_row["contact"]) <= 100
            )
            fk_checks = (
                feed_row[fk.name] in parent_ids[fk.parent]
                for fk in relation.foreign_keys
            )
            return has_valid_length and all(fk_checks)

        for batch_id, batch in sorted(batches.items()):
            outcome = "invalid"
            if all(map(is_valid, batch.values())):
                batch_keys = {
                    (feed_row["table_name"], get_feed_key(feed_row))
                    for feed_row in batch.values()
                }
                outcome = (
                    "loaded"
                    if len(batch_keys - existing_keys) == len(batch)
                    else "duplicate"
                )
            if outcome == "loaded":
                existing_keys |= batch_keys
                for name, key in batch_keys:
                    self.rows[name].append(
                        dict(zip(RELATIONS[name].key, key, strict=True))
                    )
            outcomes.append((batch_id, len(batch), outcome))
        return outcomes

"""Access to the case database: the exports, overlaid with the tables published to a store."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import crime_labels
from casework.model.exports import EXPORT_SCHEMAS, ARRAY_RELATIONS, TABLE_SCHEMAS
from casework.model.relations import RELATIONS, get_relation
from casework.operators.grouping import copartition_if_large
from casework.operators.joins import skewed_left_join
from casework.session import enable_skew_splitting
from casework.sources.exports import read_export
from casework.sources.layout import materialize_lookup, fetch_by_ids
from casework.sources.shapes import (
    get_exported_relations,
    select_distinct_ids,
    get_export_table,
    belongs_to_relation,
    denormalize_table,
    split_out,
    extract_distinct_relation,
)
from casework.sources.snapshots import Snapshot


@dataclass(frozen=True)
class CaseDatabase:
    """A consistent view of the case records, as either wide tables or normalized relations.

    ``exports`` returns an exported table by name, from files, a catalog or any other source. A
    relation in ``snapshot`` overrides the exported one, and ``changes`` holds the updated
    relations that have not been written yet.
    """

    exports: Callable[[str], DataFrame]
    snapshot: Snapshot | None = None
    changes: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Return a wide table or feed by case-insensitive name. Logs and feeds have duplicates."""
        name = name.lower()
        if name not in EXPORT_SCHEMAS:
            raise ValueError(
                f"unknown table {name!r}; expected one of {', '.join(EXPORT_SCHEMAS)}"
            )
        return (
            denormalize_table(name, self.relation)
            if self._is_superseded(name)
            else self.exports(name)
        )

    def relation(self, name: str, repeats: bool = False) -> DataFrame:
        """Return one of the twenty relations by case-insensitive name.

        ``repeats`` skips deduplication, which saves a shuffle before an aggregation. Avoid it for
        join inputs: heavily duplicated rows compress too well for Spark to detect the skew.
        """
        relation = get_relation(name)
        if relation.name in self.changes:
            return self.changes[relation.name]
        if self._is_replaced(relation.name):
            return self.snapshot.read(relation.name)
        return split_out(
            self.exports(get_export_table(relation.name)), relation, repeats
        )

    def spread_relation(self, name: str) -> DataFrame:
        """Like ``relation``, but for full rewrites: large logs use bounded-size partitions."""
        if self._is_replaced(name):
            return self.relation(name)
        return extract_distinct_relation(
            self.exports(get_export_table(name)), RELATIONS[name]
        )

    def transfers(self, *columns: str) -> DataFrame:
        """Return deduplicated custody transfers with ``custody_id`` and the given ``columns``."""
        custody_log = self.table("chain_of_custody").select("custody_id", *columns)
        return (
            custody_log
            if self._is_superseded("chain_of_custody")
            else custody_log.distinct()
        )

    def transfers_of(self, evidence_id: int, *columns: str) -> DataFrame:
        """Like ``transfers``, for one item. Reads from a store use an id lookup, not a full scan."""
        matches_item = F.col("evidence_id") == evidence_id
        if not self._is_superseded("chain_of_custody"):
            custody_log = self.exports("chain_of_custody").filter(matches_item)
            return custody_log.select("custody_id", *columns).distinct()
        links = materialize_lookup(self.relation("has").filter(matches_item))
        custody_records = fetch_by_ids(
            self.relation("chain_of_custody"), links, "custody_id"
        )
        return custody_records.join(links, "custody_id").select("custody_id", *columns)

    def handled_transfers(self, *columns: str) -> DataFrame:
        """Return the transfers that have an item, with one row per handler's ``personnel_id``.

        Large logs are co-partitioned so that one shuffle serves both deduplication and the join.
        """
        names = [*get_exported_relations("chain_of_custody"), "part_of"]
        inputs = {name: self.relation(name, repeats=True) for name in names}
        if not self._is_superseded("chain_of_custody"):
            custody_log = self.exports("chain_of_custody").filter(
                belongs_to_relation("has")
            )
            inputs["chain_of_custody"] = custody_log.select("custody_id", *columns)
            del inputs["has"]
        copartitioned = zip(
            inputs,
            copartition_if_large(list(inputs.values()), "custody_id"),
            strict=True,
        )
        deduplicated = (
            df if self._is_replaced(name) else df.distinct()
            for name, df in copartitioned
        )
        joined = reduce(
            lambda left, right: left.join(right, "custody_id"), deduplicated
        )
        return joined.select("custody_id", *columns, "personnel_id")

    def labelled_cases(self, include_unlabelled: bool = False) -> DataFrame:
        """Return a row per case and ``crime_type``. Unlabelled cases, if included, get a null."""
        if self._is_superseded("case_record"):
            cases = self.relation("case_record")
            labels = self.relation("crime_type")
            if include_unlabelled:
                return skewed_left_join(cases, labels, "case_id")
            return cases.join(labels, "case_id")
        explode_fn = F.explode_outer if include_unlabelled else F.explode
        return self.exports("case_record").withColumn(
            "crime_type", explode_fn(crime_labels())
        )

    def entries(self, name: str) -> DataFrame:
        """Return an array relation as stored. Exports keep nulls, duplicates and letter case."""
        (table, array_column), (id_column, element_column) = (
            ARRAY_RELATIONS[name],
            RELATIONS[name].columns,
        )
        if self._is_superseded(table):
            return self.relation(name)
        return self.exports(table).select(
            id_column, F.explode(array_column).alias(element_column)
        )

    def links(self, name: str, column: str) -> DataFrame:
        """Return the distinct pairs of ``personnel_id`` and ``column`` in a link relation."""
        return (
            self.relation(name, repeats=True).select("personnel_id", column).distinct()
        )

    def ids(self, parent: str) -> DataFrame:
        """Return the distinct ids that a foreign key to the relation ``parent`` may reference."""
        if parent == "chain_of_custody":
            return self.transfers()
        return self.relation(parent).select(RELATIONS[parent].serial)

    def id_scans(self) -> Iterator[tuple[DataFrame, dict[str, Column]]]:
        """Yield the deduplicated ids of all relations, scanning each stored table once.

        Each DataFrame is paired with a mapping from its relations to the predicates that select
        their rows. Arrays still nested in their parent row have no ids of their own and are skipped.
        """
        for table in TABLE_SCHEMAS:
            if self._is_superseded(table):
                for name in get_exported_relations(table):
                    yield self.relation(name), {name: F.lit(True)}
            else:
                predicates = {
                    name: belongs_to_relation(name)
                    for name in get_exported_relations(table)
                    if name not in ARRAY_RELATIONS
                }
                yield select_distinct_ids(self.exports(table), table), predicates

    def with_snapshot(self, snapshot: Snapshot) -> Self:
        return replace(self, snapshot=snapshot)

    def with_changes(self, relations: Mapping[str, DataFrame]) -> Self:
        """Return a copy of the database with the given relations replaced. Nothing is written."""
        return replace(self, changes={**self.changes, **relations})

    def written(self) -> Self:
        """Stage pending changes in an unpublished snapshot and return the updated database."""
        return replace(self, snapshot=self.snapshot.stage(self.changes), changes={})

    def unpublished(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the relations in ``names`` that currently exist only in the exports."""
        return {
            name: self.relation(name) for name in names if not self._is_replaced(name)
        }

    def register_relations(self) -> None:
        """Register the twenty relations as temporary views for Spark SQL."""
        for name in RELATIONS:
            self.relation(name).createOrReplaceTempView(name)

    def _is_replaced(self, relation: str) -> bool:
        return (
            relation in self.changes
            or self.snapshot is not None
            and relation in self.snapshot
        )

    def _is_superseded(self, table: str) -> bool:
        return any(map(self._is_replaced, get_exported_relations(table)))


# A job's input: the path to an export folder, or a database that is already open.
Source = str | CaseDatabase


def open_database(
    spark: SparkSession, source: Source, store: str | None = None
) -> CaseDatabase:
    """Open ``source`` for reading, overlaid with the latest snapshot of ``store`` if given."""
    enable_skew_splitting(spark)
    if not isinstance(source, CaseDatabase):
        source = CaseDatabase(cache(partial(read_export, spark, source)))
    return (
        source
        if store is None
        else replace(source, snapshot=Snapshot.open(spark, store))
    )


def open_for_writing(
    spark: SparkSession, source: Source, store: str | None
) -> CaseDatabase:
    """Open ``source`` with the base snapshot for a job's writes.

    Uses the latest snapshot of ``store``, falling back to the store that ``source`` was opened
    with, and then to a new store in the cluster's checkpoint directory.
    """
    db = open_database(spark, source)
    if store is None and db.snapshot is not None:
        store = db.snapshot.store
    return replace(db, snapshot=Snapshot.open(spark, store))

"""Load the two insert feeds. Each batch is loaded atomically and at most once.

Every processed row is logged as submitted: in the loaded log with its new id, or in the rejected
log with its faults. The logs are published together with the relations, and later runs use them
to skip processed rows. New rows for a rejected batch are also rejected, as are rows that arrive
after their batch was processed for the same target; both get the fault ``late``. A corrected
batch must be resubmitted with new ids.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import derive_status
from casework.model.exports import LINK_RELATIONS
from casework.model.intake import FEED_TARGETS, LINK_TARGETS, IntakeTarget
from casework.model.relations import RELATIONS
from casework.model.vocabulary import SIGNAL_STATE, SIGNALS
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate, semi_join, anti_join
from casework.plans.inserts import (
    assign_ids,
    find_insert_faults,
    build_relation_rows,
    build_typed_rows,
)
from casework.plans.request_log import publish_once
from casework.plans.summaries import figure, relation_totals
from casework.quality.duplicates import DUPLICATE
from casework.quality.intake import ROW_ID_COLUMNS, to_faults, with_faults
from casework.session import run_concurrently
from casework.sources.database import CaseDatabase, Source, open_for_writing
from casework.sources.scratch import materialize

LOADED, REFUSED = "loaded_rows", "refused_rows"
LOADED_LINKS = "loaded_links"
REFUSED_LINKS = "refused_links"

_ACCEPTED = "loaded"
_SIGNALLED = "signalled"
_INVALID = "invalid"
_LATE = "late"

# Batch rejection reasons, highest priority first.
_REJECTION_OUTCOMES = (_SIGNALLED, _INVALID, DUPLICATE)


def load_all_batches(
    spark: SparkSession, source: Source, store: str | None = None, guards: bool = False
) -> DataFrame:
    """Load every batch into its target and return each batch's ``row_count`` and ``outcome``.

    A batch is invalid if a row violates a column rule or references a missing row. It is a
    duplicate if a key already exists, repeats within the batch, or is used by an earlier loaded
    batch. Otherwise it is loaded. The warrant and role ``guards`` are off by default, as an
    initial historical load requires; see ``load_guarded_batches``.

    A batch keeps its outcome across runs. Late-arriving rows count toward its ``row_count`` and
    are listed in ``refused_rows``. Rows left pending by a single-target load are also loaded.
    """
    db = open_for_writing(spark, source, store)
    spec = _LoadSpec(db.table("intake_rows"), FEED_TARGETS.values(), guards)
    return spec.batches(spec.published(db))


def load_guarded_batches(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the live feed like ``load_all_batches``, but check each batch against the guards first.

    A warrant violates its guard unless its case was Open before the load. A role request violates
    its guard if the person has another role that is already stored, loaded by an earlier batch, or
    requested earlier in the same batch. Rejected batches neither grant nor block roles.

    A batch with a guard violation has the outcome signalled, regardless of other faults. Only these
    batches have a ``sqlstate``, a ``signal_row_id`` (the first violating row) and its ``message``.
    """
    db = open_for_writing(spark, source, store)
    spec = _LoadSpec(db.table("intake_rows"), FEED_TARGETS.values(), guards=True)
    db = spec.published(db)
    faults = db.snapshot.read(REFUSED).select(
        "batch_id", "outcome", "row_id", F.inline("faults")
    )
    signals = faults.filter(F.col("rule").isin(*SIGNALS)).groupBy("batch_id", "outcome")
    signals = signals.agg(
        F.lit(SIGNAL_STATE).alias("sqlstate"),
        F.min("row_id").alias("signal_row_id"),
        F.min_by("rule", "row_id").alias("message"),
    )
    report = spec.batches(db).join(signals, ["batch_id", "outcome"], "left")
    return report.select("batch_id", "row_count", *signals.columns[1:])


def load_link_batches(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the batches of attendances, transfer handlers, warrant assignments and contacts.

    Returns each batch's ``row_count`` and ``outcome``, using the rules of ``load_all_batches``.
    Contacts are length-checked as submitted, then compared and stored in lowercase.
    """
    db = open_for_writing(spark, source, store)
    spec = _LoadSpec.of_links(db)
    return spec.batches(spec.published(db))


def load_all_relations(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load both insert feeds in one snapshot and return totals for each of the twenty relations.

    Links and contacts are loaded second, so they can reference ids assigned in the same run.
    ``id_sum`` is a checksum over the key columns of all rows after the load.
    """
    db = open_for_writing(spark, source, store)
    specs = [
        _LoadSpec(db.table("intake_rows"), FEED_TARGETS.values()),
        _LoadSpec.of_links(db),
    ]

    def stage_loads(db: CaseDatabase) -> tuple[CaseDatabase, DataFrame]:
        added_counts = Counter()
        for spec in specs:
            if not spec.is_up_to_date(db):
                db = spec.staged(db)
                added_counts += spec.last_added(db)
        return db, relation_totals(db, RELATIONS).select(
            "table_name",
            (F.col("row_count") - figure(added_counts)).alias("rows_before"),
            figure(added_counts).alias("rows_loaded"),
            "id_sum",
        )

    return publish_once(
        db,
        "load",
        lambda db: all(spec.is_up_to_date(db) for spec in specs),
        stage_loads,
    )


def load_cases(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the batches of new cases; return the loaded rows with their ids and status."""
    return _load_target(spark, source, store, "case_record").select(
        "*", derive_status()
    )


def load_personnel(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the batches of new employees; an omitted clearance defaults to 4."""
    return _load_target(spark, source, store, "personnel")


def load_warrants(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the batches of new warrants, rejecting a batch if any warrant's case is not Open."""
    return _load_target(spark, source, store, "warrant")


def load_custody_transfers(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the batches of transfers; each transfer and its evidence link share the same new id."""
    return _load_target(spark, source, store, "chain_of_custody")


def load_lab_analyses(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the batches of lab results, allowing one analysis per person, item and case."""
    return _load_target(spark, source, store, "lab_analysis")


def _load_target(
    spark: SparkSession, source: Source, store: str | None, name: str
) -> DataFrame:
    """Load one target with guards enabled; return all rows ever loaded into it in this store."""
    db = open_for_writing(spark, source, store)
    target = FEED_TARGETS[name]
    rows = db.table("intake_rows").filter(F.col("table_name") == name)
    db = _LoadSpec(rows, [target], guards=True).published(db)
    loaded = build_typed_rows(db.snapshot.read(LOADED), target)
    return loaded.select(
        "row_id", "batch_id", target.serial, *(f.name for f in target.inputs)
    )


@dataclass(frozen=True)
class _LoadSpec:
    """The intake ``rows`` to load, their allowed ``targets``, and the names of the log tables."""

    rows: DataFrame
    targets: Collection[IntakeTarget]
    guards: bool = False
    loaded: str = LOADED
    refused: str = REFUSED

    @classmethod
    def of_links(cls, db: CaseDatabase) -> Self:
        """Create the spec for the link feed, where the contact is the only free-text field."""
        contact = F.struct(
            F.lit("contact_info").alias("name"), F.col("contact").alias("value")
        )
        rows = db.table("link_inserts").withColumn("row_fields", F.array(contact))
        return cls(
            rows, LINK_TARGETS.values(), loaded=LOADED_LINKS, refused=REFUSED_LINKS
        )

    def is_up_to_date(self, db: CaseDatabase) -> bool:
        return self.loaded in db.snapshot and self._pending(db).isEmpty()

    def published(self, db: CaseDatabase) -> CaseDatabase:
        """Process and publish any pending rows, and return the resulting database."""
        if self.is_up_to_date(db):
            return db
        return db.with_snapshot(self.staged(db).snapshot.publish())

    def staged(self, db: CaseDatabase) -> CaseDatabase:
        """Process the pending rows and stage the result in an unpublished copy of the snapshot."""
        relations = [
            relation.name for target in self.targets for relation in target.relations
        ]
        # Deriving links from their log is expensive, so check their keys against staged copies.
        links = db.unpublished(name for name in relations if name in LINK_RELATIONS)
        db = db.with_snapshot(db.snapshot.stage(links))
        tasks = {
            "judge": lambda: self._judge(db),
            "copy exports": lambda: db.snapshot.stage(db.unpublished(relations)),
        }
        results = dict(run_concurrently(db.snapshot.spark, tasks))
        with_logs = results["copy exports"].stage(append=results["judge"])
        new_rows = build_relation_rows(
            with_logs.read_appended(self.loaded), self.targets
        )
        return db.with_snapshot(with_logs.stage(append=new_rows))

    def last_added(self, db: CaseDatabase) -> Counter:
        """Return the number of rows the latest run added to each relation."""
        loaded = db.snapshot.read_appended(self.loaded)
        counts_by_target = dict(loaded.groupBy("table_name").count().collect())
        return Counter(
            {
                relation.name: counts_by_target.get(target.name, 0)
                for target in self.targets
                for relation in target.relations
            }
        )

    def batches(self, db: CaseDatabase) -> DataFrame:
        """Return one row per processed batch, counted as rejected only if no rows were loaded."""
        outcome = _highest_priority_outcome(
            F.col("outcome"), (_ACCEPTED, *_REJECTION_OUTCOMES)
        )
        return (
            self._settled(db)
            .groupBy("batch_id")
            .agg(F.count("*").alias("row_count"), outcome)
        )

    def _settled(self, db: CaseDatabase) -> DataFrame:
        """Return the id columns and ``outcome`` of every row in the loaded and rejected logs."""
        accepted = F.lit(_ACCEPTED).alias("outcome")
        if self.loaded not in db.snapshot:
            return self.rows.select(*ROW_ID_COLUMNS, accepted).limit(0)
        loaded = db.snapshot.read(self.loaded).select(*ROW_ID_COLUMNS, accepted)
        return loaded.union(db.snapshot.read(self.refused).select(*loaded.columns))

    def _pending(self, db: CaseDatabase) -> DataFrame:
        return self.rows.distinct().join(self._settled(db), "row_id", "left_anti")

    def _judge(self, db: CaseDatabase) -> dict[str, DataFrame]:
        """Validate the pending rows and split them between the loaded and rejected logs."""
        rows = materialize(self._pending(db))
        processed = self._settled(db)
        rejected = processed.filter(F.col("outcome").isin(*_REJECTION_OUTCOMES))
        late_arrivals = semi_join(
            rows.select(*ROW_ID_COLUMNS), processed, "batch_id", "table_name"
        )
        closed_batches = union_all([rejected, late_arrivals])
        on_time = anti_join(rows, closed_batches, "batch_id")
        late = semi_join(rows, closed_batches, "batch_id")
        faults = find_insert_faults(db, on_time, self.targets, self.guards)
        faults = faults.unionByName(to_faults(late, F.lit("batch_id"), F.lit(_LATE)))
        accepted = anti_join(rows, faults, "batch_id")
        return {
            self.loaded: assign_ids(db, accepted, self.targets, ["batch_id", "row_id"]),
            self.refused: _get_rejected_rows(rows, faults),
        }


def _get_rejected_rows(rows: DataFrame, faults: DataFrame) -> DataFrame:
    """Return all rows of rejected batches, with the batch ``outcome`` and any row ``faults``."""
    rule = F.col("rule")
    fault_type = F.when(rule.isin(*SIGNALS), _SIGNALLED).when(
        rule.isin(DUPLICATE, _LATE), rule
    )
    outcome = _highest_priority_outcome(
        fault_type.otherwise(_INVALID), (_LATE, *_REJECTION_OUTCOMES)
    )
    batch_outcomes = faults.groupBy("batch_id").agg(outcome)
    return with_faults(join_aggregate(rows, batch_outcomes, "batch_id"), faults, "left")


def _highest_priority_outcome(outcome: Column, precedence: Sequence[str]) -> Column:
    """Aggregate a group's outcomes to the one listed first in ``precedence``."""
    candidates = (F.when(F.bool_or(outcome == value), value) for value in precedence)
    return F.coalesce(*candidates).alias("outcome")

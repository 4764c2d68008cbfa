"""Row-level deletes by primary key for any relation."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.keys import KEY_SLOTS, from_key_slots, to_key_slots
from casework.model.relations import RELATIONS, children_of
from casework.operators.cascades import Deletion, blocking_rows
from casework.operators.grouping import union_all
from casework.operators.joins import anti_join
from casework.plans.deletes import RESTRICTED
from casework.plans.request_log import (
    APPLIED,
    INCOMPLETE,
    UNKNOWN_ID,
    UNKNOWN_TABLE,
    RequestLog,
    publish_once,
)
from casework.plans.summaries import figure, relation_totals
from casework.sources.database import CaseDatabase, Source, open_for_writing
from casework.sources.scratch import ScratchSpace, materialize

# Parents with ON DELETE RESTRICT references. Deleting a person may unblock a department.
_RESTRICTED_PARENTS = ("personnel", "department")

_PARENT_RELATIONS = [name for name in RELATIONS if children_of(name)]
_LEAF_RELATIONS = [name for name in RELATIONS if name not in _PARENT_RELATIONS]

_ROW_KEY = ["table_name", *KEY_SLOTS]


def cascade_delete_rows(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Cascade-delete the rows requested in ``row_deletions`` and return totals per relation.

    A request identifies a row by its full primary key, with text matched case-insensitively.
    Personnel are deleted after the other rows, provided no analysis still references them.
    Departments are deleted last, provided they have no remaining members or overseers. Blocked
    requests are logged as restricted. ``id_sum`` is a checksum over the key columns of the
    remaining rows.
    """
    db = open_for_writing(spark, source, store)
    log = RequestLog("row_deletion", db.table("row_deletions"))
    return publish_once(
        db, log.kind, log.is_up_to_date, lambda db: _apply_deletions(db, log)
    )


def _apply_deletions(
    db: CaseDatabase, log: RequestLog
) -> tuple[CaseDatabase, DataFrame]:
    requests = materialize(_with_key_slots(log.pending(db)))
    requested_keys = materialize(requests.select(*_ROW_KEY).distinct())
    # Only parent keys are looked up in advance, so a nonexistent id does not cascade to orphans.
    parent_keys = _find_existing_keys(
        {name: db.relation(name) for name in _PARENT_RELATIONS}, requested_keys
    )

    def get_keys_to_delete(name: str) -> DataFrame:
        keys = (parent_keys if name in _PARENT_RELATIONS else requested_keys).filter(
            F.col("table_name") == name
        )
        keys = keys.select(*from_key_slots(RELATIONS[name]))
        return (
            keys.select(RELATIONS[name].serial) if name in _PARENT_RELATIONS else keys
        )

    unrestricted_relations = (
        name for name in RELATIONS if name not in _RESTRICTED_PARENTS
    )
    deletion = Deletion(
        db, {name: get_keys_to_delete(name) for name in unrestricted_relations}
    )
    for parent in _RESTRICTED_PARENTS:
        blocking_relations = (
            child.name for child, key in children_of(parent) if key.restrict
        )
        remaining_db = db.with_changes(
            {name: deletion.remaining(name) for name in blocking_relations}
        )
        id_column = RELATIONS[parent].serial
        blocked_ids = blocking_rows(remaining_db, parent).select(
            F.col("key_id").alias(id_column)
        )
        deletion = Deletion(
            db,
            {parent: anti_join(get_keys_to_delete(parent), blocked_ids, id_column)},
            deletion,
        )
    with ScratchSpace(db.snapshot.spark) as scratch:
        deletion.mark(scratch)
        db = deletion.applied().written()
        # Leaf rows are never blocked, so every requested one that existed is in the deleted rows.
        matched_keys = parent_keys.union(
            _find_existing_keys(
                {name: deletion.deleted(name) for name in _LEAF_RELATIONS},
                requested_keys,
            )
        )
    matched_counts = Counter(dict(matched_keys.groupBy("table_name").count().collect()))
    deleted_counts = Counter(deletion.losses)

    outcomes = _with_outcomes(db, requests, matched_keys)
    db = log.record(db, outcomes.select(*log.requests.columns, "outcome"))
    return db, relation_totals(db, RELATIONS).select(
        "table_name",
        figure(matched_counts).alias("rows_named"),
        # Cascades never reach a restricted parent, and other relations delete every matched row.
        figure(matched_counts - deleted_counts).alias("rows_blocked"),
        figure(deleted_counts).alias("rows_deleted"),
        F.col("row_count").alias("rows_left"),
        "id_sum",
    )


def _find_existing_keys(
    relations: Mapping[str, DataFrame], requested_keys: DataFrame
) -> DataFrame:
    """Return the distinct ``requested_keys`` that exist in ``relations``."""
    stored_keys = union_all(
        df.select(F.lit(name).alias("table_name"), *to_key_slots(RELATIONS[name]))
        for name, df in relations.items()
    )
    return materialize(stored_keys.join(requested_keys, _ROW_KEY).distinct())


def _with_key_slots(requests: DataFrame) -> DataFrame:
    """Add the key that each request carries. It is all null for an unknown relation."""
    key_exprs = (
        F.when(F.col("table_name") == name, F.struct(*to_key_slots(relation)))
        for name, relation in RELATIONS.items()
    )
    text_key_columns = {
        "crime_type": F.lower("label"),
        "contact_info": F.lower("contact"),
    }
    keyed_requests = requests.withColumns(text_key_columns).withColumn(
        "key", F.coalesce(*key_exprs)
    )
    return keyed_requests.select(*requests.columns, "key.*")


def _with_outcomes(
    updated_db: CaseDatabase, requests: DataFrame, matched_keys: DataFrame
) -> DataFrame:
    remaining_keys = union_all(
        updated_db.relation(name).select(
            F.lit(name).alias("table_name"), *to_key_slots(RELATIONS[name])
        )
        for name in _RESTRICTED_PARENTS
    )
    key_outcomes = matched_keys.join(
        remaining_keys.withColumn("fate", F.lit(RESTRICTED)), _ROW_KEY, "left"
    )
    outcome = (
        F.when(~F.col("table_name").isin(*RELATIONS), UNKNOWN_TABLE)
        .when(F.greatest(*map(F.isnull, KEY_SLOTS)), INCOMPLETE)
        .otherwise(F.coalesce("fate", F.lit(UNKNOWN_ID)))
    )
    key_outcomes = key_outcomes.fillna({"fate": APPLIED})
    return requests.join(key_outcomes, _ROW_KEY, "left").withColumn("outcome", outcome)

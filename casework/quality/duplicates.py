"""Duplicate detection for incoming rows: against stored rows, within a batch and across batches."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.parsing import get_field_value
from casework.functions.text import build_key_string
from casework.model.exports import ROLE_ID_COLUMNS
from casework.model.intake import IntakeTarget
from casework.operators.admission import find_rejected_claims
from casework.operators.grouping import union_all
from casework.operators.joins import semi_join, anti_join
from casework.quality.intake import ROW_ID_COLUMNS, to_faults
from casework.sources.database import CaseDatabase
from casework.sources.scratch import checkpoint, materialize

DUPLICATE = "duplicate"


def find_duplicate_faults(
    db: CaseDatabase,
    rows: DataFrame,
    targets: Collection[IntakeTarget],
    exclusive_roles: bool,
) -> DataFrame:
    """Return a fault for each otherwise valid intake row that has a duplicate natural key.

    A key is a duplicate if it is already stored, occurs more than once in its batch, or occurs in
    an earlier accepted batch. All ``targets`` must have a natural key. With ``exclusive_roles`` the
    three role tables share a key namespace, so one feed cannot assign two roles to a person.
    """

    def build_key(target: IntakeTarget) -> Column:
        namespace = (
            "role"
            if exclusive_roles and target.name in ROLE_ID_COLUMNS
            else target.name
        )
        return F.concat(
            F.lit(f"{namespace}|"), build_key_string(target.natural_key)
        ).alias("key")

    def build_claim(target: IntakeTarget) -> Column:
        key_columns = F.lit(
            ", ".join(field.name for field in target.natural_key)
        ).alias("columns")
        return F.when(
            F.col("table_name") == target.name, F.struct(build_key(target), key_columns)
        )

    entry_names = {
        field.name
        for target in targets
        for field in target.natural_key
        if not field.parent
    }
    claims = materialize(
        rows.filter(F.col("table_name").isin([target.name for target in targets]))
        .withColumns({name: get_field_value(name) for name in entry_names})
        .withColumn("claim", F.coalesce(*map(build_claim, targets)))
        .select(*ROW_ID_COLUMNS, "claim.*")
    )
    stored_keys = union_all(
        db.relation(target.name).select(build_key(target)) for target in targets
    )
    incoming_keys = claims.select("batch_id", "key")
    # Filter the stored keys to the incoming ones first, because the feed is the smaller side.
    existing_keys = semi_join(
        incoming_keys, semi_join(stored_keys, incoming_keys, "key"), "key"
    )
    batch_duplicates = (
        incoming_keys.groupBy("batch_id", "key")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    duplicate_keys = checkpoint(existing_keys.unionByName(batch_duplicates))
    cross_batch_duplicates = find_rejected_claims(
        anti_join(incoming_keys, duplicate_keys, "batch_id")
    )
    rejected_rows = semi_join(
        claims, duplicate_keys.unionByName(cross_batch_duplicates), "batch_id", "key"
    )
    return materialize(to_faults(rejected_rows, F.col("columns"), F.lit(DUPLICATE)))

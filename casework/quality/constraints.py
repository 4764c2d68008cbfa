"""Key and constraint checks on stored data. Each check returns no rows for valid data."""

from collections.abc import Iterator
from itertools import chain, starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.keys import KEY_SLOTS, slots_text, to_key_slots
from casework.functions.staff import count_roles
from casework.functions.text import is_in_ignore_case, build_key_string
from casework.model.exports import ARRAY_RELATIONS
from casework.model.relations import (
    RELATIONS,
    Field,
    Relation,
    children_of,
    get_id_columns,
)
from casework.operators.grouping import repartition_if_large, union_all
from casework.operators.joins import join_aggregate
from casework.sources.database import CaseDatabase, Source, open_database

_RELATION_FIELDS = [
    (relation, field) for relation in RELATIONS.values() for field in relation.fields
]
_PARENT_RELATIONS = [name for name in RELATIONS if children_of(name)]


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the primary keys that occur more than once in any relation, before deduplication."""
    db = open_database(spark, source)
    keys = union_all(
        db.relation(name, repeats=True).select(
            F.lit(table_index).alias("table"), *to_key_slots(relation)
        )
        for table_index, (name, relation) in enumerate(RELATIONS.items())
    )
    key_counts = (
        repartition_if_large(keys, "table", *KEY_SLOTS)
        .groupBy("table", *KEY_SLOTS)
        .count()
    )
    duplicate_keys = key_counts.filter(F.col("count") > 1)
    return duplicate_keys.select(
        F.lit(list(RELATIONS))[F.col("table")].alias("table_name"),
        F.elt(F.col("table") + 1, *map(slots_text, RELATIONS.values())).alias(
            "row_key"
        ),
        F.col("count").alias("copies"),
    )


def check_stored_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored rows with a null in their primary key or another required column.

    The result has one row per null column. A label or contact array that contains nulls is
    reported once, as an element with a null value.
    """
    db = open_database(spark, source)

    def find_nulls(name: str, relation: Relation) -> DataFrame:
        df = (
            db.entries(name)
            if name in ARRAY_RELATIONS
            else db.relation(name, repeats=True)
        )
        required_columns = [field.name for field in relation.fields if field.required]
        null_columns = F.array_compact(
            F.array(*(F.when(F.isnull(column), column) for column in required_columns))
        )
        return df.filter(
            " OR ".join(f"{column} IS NULL" for column in required_columns)
        ).select(
            F.lit(name).alias("table_name"),
            build_key_string(map(relation.field, relation.key)).alias("row_key"),
            F.explode(null_columns).alias("column_name"),
        )

    return union_all(
        find_nulls(name, relation) for name, relation in RELATIONS.items()
    ).distinct()


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that share an alternate key, with each group's lowest id and row count.

    ``has`` is skipped: exports have one item per transfer, and loads reject a second one.
    """
    db = open_database(spark, source)
    alternate_keys = union_all(
        db.relation(name)
        .dropna(subset=list(relation.unique))
        .select(
            F.lit(name).alias("table_name"),
            F.col(relation.key[0]).alias("key_id"),
            build_key_string(map(relation.field, relation.unique)).alias(
                "alternate_key"
            ),
        )
        for name, relation in RELATIONS.items()
        if relation.unique and name != "has"
    )
    duplicate_keys = (
        alternate_keys.groupBy("table_name", "alternate_key")
        .agg(F.min("key_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return join_aggregate(
        alternate_keys, duplicate_keys, ["table_name", "alternate_key"]
    ).drop("alternate_key")


def check_allowed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values that are not in their column's allowed list, ignoring case. Nulls pass."""
    db = open_database(spark, source)
    return union_all(
        _find_violations(
            db, relation, field, ~is_in_ignore_case(field.name, *field.allowed)
        )
        for relation, field in _RELATION_FIELDS
        if field.allowed
    )


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return numeric values that are outside their column's range. Nulls pass."""
    db = open_database(spark, source)

    def is_out_of_range(field: Field) -> Column:
        value = F.col(field.name)
        return (value < F.lit(field.minimum)) | (value > F.lit(field.maximum))

    violations = union_all(
        _find_violations(db, relation, field, is_out_of_range(field))
        for relation, field in _RELATION_FIELDS
        if field.minimum is not None or field.maximum is not None
    )
    return violations.withColumn("bad_value", F.col("bad_value").cast("int"))


def check_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Report strings that exceed their column's maximum length, measured in code points.

    An array, such as a person's contacts, is measured by its longest element.
    """
    db = open_database(spark, source)

    def compute_lengths(relation: Relation) -> DataFrame:
        table, array_column = ARRAY_RELATIONS.get(relation.name, (relation.name, None))
        df = (
            db.entries(relation.name)
            if array_column
            else db.relation(table, repeats=True)
        )
        length_structs = (
            F.struct(
                F.lit(array_column or field.name).alias("column_name"),
                F.length(field.name).alias("text_length"),
                F.lit(field.max_length).alias("max_length"),
            )
            for field in relation.fields
            if field.max_length
        )
        id_columns = F.lit(table).alias("table_name"), F.col(
            RELATIONS[table].serial
        ).alias("key_id")
        return df.select(*id_columns, F.inline(F.array(*length_structs)))

    constrained_relations = dict.fromkeys(
        relation for relation, field in _RELATION_FIELDS if field.max_length
    )
    return (
        union_all(map(compute_lengths, constrained_relations))
        .filter(F.col("text_length") > F.col("max_length"))
        .groupBy("table_name", "column_name", "key_id")
        .agg(F.max("text_length").alias("text_length"))
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign key values missing from their parent, with the orphan row count for each.

    Each stored table is scanned once. Every id occurrence is tagged with its source column, either
    the parent's primary key or a child's foreign key, and a single aggregation finds the ids that
    occur only in children. Partial aggregation reduces even the hottest case or person key to a few
    counts before the shuffle.
    """

    def build_id_structs(name: str, in_relation: Column) -> Iterator[Column]:
        for parent_index, parent in enumerate(_PARENT_RELATIONS):
            for column_index, (table, column) in enumerate(
                get_id_columns(parent).items()
            ):
                if table == name:
                    struct_sql = f"struct({parent_index} AS parent, {column_index} AS place, {column} AS id)"
                    yield F.when(in_relation, F.expr(struct_sql))

    id_occurrences = union_all(
        df.select(
            F.inline(
                F.array(
                    *chain.from_iterable(starmap(build_id_structs, predicates.items()))
                )
            )
        )
        for df, predicates in open_database(spark, source).id_scans()
    )
    id_columns = [
        [list(table_column) for table_column in get_id_columns(parent).items()]
        for parent in _PARENT_RELATIONS
    ]
    column_counts = (
        F.count_if(F.col("place") == column_index)
        for column_index in range(max(map(len, id_columns)))
    )
    table_column = F.lit(id_columns)[F.col("parent")][F.col("place")]
    return (
        id_occurrences.filter(F.isnotnull("id"))
        .groupBy("parent", "id")
        .agg(F.array(*column_counts).alias("counts"))
        .filter(F.col("counts")[0] == 0)
        .select("parent", "id", F.posexplode("counts").alias("place", "orphan_rows"))
        .filter(F.col("orphan_rows") > 0)
        .select(
            table_column[0],
            table_column[1],
            F.lit(_PARENT_RELATIONS)[F.col("parent")],
            "id",
            "orphan_rows",
        )
        .toDF("table_name", "column_name", "parent_table", "missing_id", "orphan_rows")
    )


def audit_role_exclusivity(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees with more than one of the detective, analyst and administrator roles."""
    personnel = open_database(spark, source).table("personnel")
    role_counts = personnel.select("personnel_id", count_roles().alias("role_count"))
    return role_counts.filter(F.col("role_count") > 1)


def _find_violations(
    db: CaseDatabase, relation: Relation, field: Field, is_invalid: Column
) -> DataFrame:
    return (
        db.relation(relation.name)
        .filter(is_invalid)
        .select(F.lit(relation.name), relation.serial, F.lit(field.name), field.name)
        .toDF("table_name", "key_id", "column_name", "bad_value")
    )

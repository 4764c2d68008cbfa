"""Conversion between the ten denormalized export tables and their twenty normalized relations."""

from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casework.functions.cases import derive_status
from casework.functions.text import lowercase_elements
from casework.model.exports import (
    LINK_RELATIONS,
    ARRAY_RELATIONS,
    ROLE_ID_COLUMNS,
    TABLE_SCHEMAS,
)
from casework.model.relations import RELATIONS, Relation
from casework.operators.grouping import repartition_if_large, union_all
from casework.operators.joins import clear_partitioning

# The export tables that contain duplicate rows.
_LOG_TABLES = ("chain_of_custody", "staff_link")


def get_export_table(relation: str) -> str:
    """Return the name of the export table that contains a relation."""
    if relation in ARRAY_RELATIONS:
        return ARRAY_RELATIONS[relation][0]
    if relation in ROLE_ID_COLUMNS:
        return "personnel"
    if relation in LINK_RELATIONS:
        return "staff_link"
    return "chain_of_custody" if relation == "has" else relation


def get_exported_relations(table: str) -> list[str]:
    """Return the names of the relations in an export table, or an empty list for a feed."""
    return [name for name in RELATIONS if get_export_table(name) == table]


def belongs_to_relation(relation: str) -> Column:
    """Return a predicate matching the export table rows that contribute to a relation."""
    if relation in ROLE_ID_COLUMNS:
        return F.isnotnull(ROLE_ID_COLUMNS[relation])
    if relation in LINK_RELATIONS:
        return F.col("link_type") == relation
    if relation == "has":
        return F.isnotnull("case_id") | F.isnotnull("evidence_id")
    return F.lit(True)


def conform_to_schema(df: DataFrame, relation: Relation) -> DataFrame:
    """Select and cast the relation's columns, deriving case status and lowercasing array values."""
    if relation.name in ARRAY_RELATIONS:
        _, value_column = relation.columns
        df = df.withColumn(value_column, F.lower(value_column))
    if relation.name == "case_record":
        df = df.withColumn("case_status", derive_status())
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.spark_type}) AS {field.name}"
            for field in relation.fields
        )
    )


def split_out(table: DataFrame, relation: Relation, repeats: bool) -> DataFrame:
    """Extract a relation from its export table, deduplicating it unless ``repeats`` is true."""
    name = relation.name
    if name in ARRAY_RELATIONS:
        elements = lowercase_elements(ARRAY_RELATIONS[name][1])
        parent_key, value_column = relation.columns
        exploded = F.explode(elements if repeats else F.array_distinct(elements))
        return table.select(parent_key, exploded.alias(value_column))

    df = conform_to_schema(table.filter(belongs_to_relation(name)), relation)
    return (
        df.distinct() if get_export_table(name) in _LOG_TABLES and not repeats else df
    )


def extract_distinct_relation(table: DataFrame, relation: Relation) -> DataFrame:
    """Extract and deduplicate a relation, bounding the partition size for large log tables."""
    if get_export_table(relation.name) not in _LOG_TABLES:
        return split_out(table, relation, repeats=False)
    return repartition_if_large(
        split_out(table, relation, repeats=True), *relation.columns
    ).distinct()


def select_distinct_ids(table: DataFrame, table_name: str) -> DataFrame:
    """Return the distinct ids and link types of a log table, or any other export table unchanged.

    An id that belongs to none of a row's relations is set to null, so it does not affect
    deduplication. Large log tables are repartitioned to bound the partition size.
    """
    if table_name not in _LOG_TABLES:
        return table
    predicates_by_column = defaultdict(list)
    for relation in get_exported_relations(table_name):
        for column in RELATIONS[relation].id_columns:
            predicates_by_column[column].append(belongs_to_relation(relation))
    masked_ids = {
        column: F.when(reduce(or_, predicates), F.col(column))
        for column, predicates in predicates_by_column.items()
    }
    key_columns = [
        column
        for column in table.columns
        if column in masked_ids or column == "link_type"
    ]
    return repartition_if_large(
        table.withColumns(masked_ids).select(*key_columns), *key_columns
    ).distinct()


def denormalize_table(table: str, relation: Callable[[str], DataFrame]) -> DataFrame:
    """Rebuild an export table from its normalized relations.

    Each joined relation is aggregated by its join key, which lets Spark eliminate the join from
    any query that does not use its columns. Downstream joins get the same skew handling as joins
    to an export table.
    """
    columns = StructType.fromDDL(TABLE_SCHEMAS[table]).names
    if table == "staff_link":
        links = (
            relation(name).withColumn("link_type", F.lit(name))
            for name in LINK_RELATIONS
        )
        return union_all(links).select(*columns)

    df = relation(table)
    join_key = RELATIONS[table].serial
    for name in get_exported_relations(table):
        if name == table:
            continue
        value_columns = [
            column for column in RELATIONS[name].columns if column != join_key
        ]
        if name in ARRAY_RELATIONS:
            aggregates = [
                F.sort_array(F.collect_set(*value_columns)).alias(
                    ARRAY_RELATIONS[name][1]
                )
            ]
        else:
            aggregates = [F.first(column).alias(column) for column in value_columns]
        df = df.join(
            relation(name).groupBy(join_key).agg(*aggregates), join_key, "left"
        )
    return clear_partitioning(df.select(*columns))

"""Sorting and clustering of stored tables, to enable data skipping in lookups by id.

Parquet records min/max statistics for every row group and page. In a file sorted by an id, a
filter on that id therefore reads one page. In a table clustered by that id, it reads only the
footer of most files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.joins import semi_join
from casework.sources.scratch import materialize

# The tables used to look up an item's transfers, handlers and analyses. The first column is the
# lookup key, and the second lets a hot key span several files.
_LOOKUP_SORT_COLUMNS = {
    "evidence_custody_hist": ["evidence_id"],
    "evidence_files": ["evidence_id"],
    "evidence_items": ["evidence_id"],
    "lab_analysis": ["evidence_id", "analysis_id"],
    "has": ["evidence_id", "custody_id"],
    "chain_of_custody": ["custody_id"],
    "part_of": ["custody_id", "personnel_id"],
    "personnel": ["personnel_id"],
}

_MAX_IN_MEMORY_ROWS = 500

# For a longer IN list, Parquet uses only the list's min and max values to skip row groups.
_MAX_IDS_PER_IN_LIST = 10


def sort_for_lookup(name: str, df: DataFrame) -> DataFrame:
    """Sort each partition by the table's lookup columns, if it has any."""
    return (
        df.sortWithinPartitions(*_LOOKUP_SORT_COLUMNS[name])
        if name in _LOOKUP_SORT_COLUMNS
        else df
    )


def cluster_for_lookup(name: str, df: DataFrame) -> DataFrame:
    """Range-partition the table by its lookup columns, if it has any."""
    return (
        df.repartitionByRange(*_LOOKUP_SORT_COLUMNS[name])
        if name in _LOOKUP_SORT_COLUMNS
        else df
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one step of a lookup: in memory if it is small, otherwise as a scratch table."""
    head = df.limit(_MAX_IN_MEMORY_ROWS + 1).toArrow()
    if len(head) > _MAX_IN_MEMORY_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema)


def fetch_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of ``df`` whose ``id_column`` value appears in ``ids_df``.

    A small set of ids is pushed down to the file scan as a filter. A larger set uses a semi join.
    """
    head = ids_df.select(id_column).take(_MAX_IN_MEMORY_ROWS + 1)
    if len(head) > _MAX_IN_MEMORY_ROWS:
        return semi_join(df, ids_df, id_column)
    ids = sorted({row[0] for row in head} - {None})
    chunks = (
        ids[start : start + _MAX_IDS_PER_IN_LIST]
        for start in range(0, len(ids), _MAX_IDS_PER_IN_LIST)
    )
    return df.filter(reduce(or_, map(F.col(id_column).isin, chunks), F.lit(False)))

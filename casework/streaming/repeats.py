"""Stream deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, regardless of how late or often duplicates arrive.

    Spark's stateful deduplication has no map-side combine, so a row that is resent many times
    would overload one task. Duplicates within each Arrow batch are therefore dropped first.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])

"""Latest-version selection and deduplication of records."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_cols`. Duplicates are reduced to one row.

    Spark also applies the `row_number` limit before the shuffle, so each task emits at most one row
    per key, even for hot keys. Unlike `max_by` on a struct, this allows column pruning.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in version_cols)
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on `id_col`, however late the duplicates arrive. `id_col` must not contain nulls.

    Unlike the batch version, streaming `dropDuplicates` shuffles every duplicate to the task that owns the
    ID. Each Arrow batch is therefore deduplicated first, which reduces skew from heavily repeated IDs.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )

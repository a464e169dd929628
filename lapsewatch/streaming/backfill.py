"""Backfill an incremental job from a historical table in several batches, e.g. for its initial load."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.execution import configure_task_sizes
from lapsewatch.sources.tables import is_write_complete, read_table
from lapsewatch.streaming.runner import Inbox

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    history_df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into similarly sized batches by `arrival_col`, which must be non-null and increase with arrival."""
    percentages = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        history_df.agg(F.percentile_approx(arrival_col, percentages)).first()[0] or []
    )
    cumulative_filters = [
        F.lit(False),
        *(F.col(arrival_col) <= cutoff for cutoff in sorted(set(quantiles[:-1]))),
        F.lit(True),
    ]
    return [
        history_df.filter(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]


def table_to_inbox(
    spark: SparkSession,
    table_path: str,
    staging_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Inbox:
    """Expose a Parquet table as a file source that a stream consumes in `num_batches` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into
    `staging_dir`, because a micro-batch cannot read less than one file.
    """
    history_df = read_table(spark, table_path)
    configure_task_sizes(spark, table_path)
    num_files = len(history_df.inputFiles())
    if num_files >= num_batches:
        return Inbox(table_path, math.ceil(num_files / num_batches))
    files_per_batch = math.ceil(
        max(history_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
        / num_batches
    )
    # The checkpoint tracks files by name, so a resumed backfill must reuse the original staged files.
    if not is_write_complete(spark, staging_dir):
        history_df.repartition(files_per_batch * num_batches).write.mode(
            "overwrite"
        ).parquet(staging_dir)
    return Inbox(staging_dir, files_per_batch)

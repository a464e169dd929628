"""Helpers for materialization, caching, partition sizing and concurrent Spark actions."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.files import make_temp_path, get_shared_dir, get_total_bytes

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

# IDs, dates and codes can take up to 20x their compressed size in memory during a sort or aggregation.
# Spark's default partition sizes (128 MB for file scans, 64 MB for shuffles) would expand to gigabytes.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FILE_BYTES_PER_PARTITION = 4 * 2**20


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, so that the result survives executor loss.

    `path` defaults to a location in the shared checkpoint directory. Unlike `DataFrame.checkpoint`,
    Parquet is compact and supports column pruning and predicate pushdown.
    """
    path = path or make_temp_path(rows.sparkSession, "intermediate")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that adaptive query execution (AQE) cannot resize.

    In local mode, Spark's default of 200 shuffle partitions is ignored, as it reflects neither data size nor cores.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), sc.defaultParallelism)


def configure_task_sizes(spark: SparkSession, table_path: str) -> None:
    """Scale the partition count with table size to keep tasks small. Explicitly configured sizes are preserved.

    AQE coalesces small shuffle partitions but does not split large ones, so the initial partition count is raised
    if the table needs more. Spark reads these settings at execution time, so they are left set on the session.
    """
    for conf_key, size in TASK_SIZE_CONF.items():
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, size)
    required_partitions = math.ceil(
        get_total_bytes(spark, table_path) / FILE_BYTES_PER_PARTITION
    )
    if required_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def repartition_for_parallelism(
    rows: DataFrame, *keys: str, rows_per_task: int | None = None
) -> DataFrame:
    """Repartition an input with few partitions so that expensive per-row work uses every core.

    Pass `rows_per_task` if the rows are about to be exploded, since file size is then a poor estimate of the
    work. An input that already has enough partitions is not shuffled. Use only on scans and materialized
    DataFrames: getting the partition count of any other plan would trigger its shuffles.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = (
        math.ceil(rows.count() / (rows_per_task * num_cores)) if rows_per_task else 1
    )
    num_partitions = num_cores * max(tasks_per_core, 1)
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > num_partitions
        else rows.repartition(num_partitions, *keys)
    )


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions asynchronously. Wait for all of them on exit."""
    # Resolve the shared directory up front so that threads do not each choose a different one.
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]

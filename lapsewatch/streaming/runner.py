"""Read file sources as streams and start streaming queries.

Every job checkpoints to `<out_dir>/checkpoint` and resumes from there. No job uses a watermark, because
corrections and duplicates can arrive months late and must still be handled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.operators.execution import (
    INITIAL_PARTITIONS_KEY,
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
)
from lapsewatch.sources import files
from lapsewatch.sources.schemas import TABLE_SCHEMAS, to_ddl

# Keep state on local disk with changelog checkpointing. Row count tracking is off, as it adds a lookup per row.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files, with an optional limit on files per micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the files as a stream with the declared schema of `table_name`."""
        reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
        # By default, Spark ignores files over a week older than the newest, such as those restored from a backup.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    every: str | None,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval (e.g. '1 minute'), or an availableNow trigger if unset.

    `conf` applies only to this query and does not override values already set on the session.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # Only stateful operators need a fixed partition count. Other shuffles start high, and AQE coalesces them per batch.
    state_partitions = get_shuffle_partitions(spark)
    initial_partitions = max(
        state_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    query_conf = {
        SHUFFLE_PARTITIONS_KEY: str(state_partitions),
        INITIAL_PARTITIONS_KEY: str(initial_partitions),
        **(conf or {}),
    }
    missing_conf = {
        key: value
        for key, value in query_conf.items()
        if spark.conf.get(key, None) is None
    }
    # A query copies the session config on start, so these values only need to be set temporarily.
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        return (
            writer.option("checkpointLocation", files.join(out_dir, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in missing_conf:
            spark.conf.unset(key)

"""A partitioned Parquet table with atomic, crash-safe upserts.

Overwriting a partition in place could lose data if the job failed mid-commit. Instead, a merge writes to
an unused slot (subdirectory) of each affected partition, then commits a small state file that lists the live
slots. Until that file is fully written, readers and reruns see the previous table state. Slots are reused, so
stale files do not accumulate. Concurrent writers are not supported.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import constant_array
from lapsewatch.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    collect_distinct_values,
    create_local_df,
)
from lapsewatch.operators.versions import get_latest_records
from lapsewatch.sources import files
from lapsewatch.sources.schemas import Schema, to_ddl

# Table partitions set the rewrite granularity, not the parallelism: many tasks write to each one.
BY_RUN_DATE = "string(as_of_date)"
BY_POLICY = "string(pmod(xxhash64(bigint(policy_id)), {buckets}))"
BY_RUN_DATE_AND_POLICY = f"concat({BY_RUN_DATE}, '_', {BY_POLICY})"
UNPARTITIONED = "'all'"

# Number of policy hash buckets for a new table. Existing tables keep the bucket count they were created with.
NUM_BUCKETS_KEY = "spark.lapsewatch.policyBuckets"
DEFAULT_BUCKETS = 8

# Above MAX_PATCHES, a partition's patches are compacted into one. Above MAX_PATCH_FRACTION of its base rows,
# the whole partition is rewritten.
MAX_PATCHES = 16
MAX_PATCH_FRACTION = 0.1


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest `version` for each combination of `keys`.

    `partitioning` is a SQL expression that maps a key to a path-safe partition name.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    version: Sequence[str]
    partitioning: str = UNPARTITIONED

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame remains valid through one subsequent merge."""
        live_slots = self._state()["live"]
        patched_partitions = {
            name: slots for name, slots in live_slots.items() if len(slots) > 1
        }
        unpatched_df = self._scan(
            {
                name: slots
                for name, slots in live_slots.items()
                if name not in patched_partitions
            }
        )
        return (
            unpatched_df.union(
                get_latest_records(
                    self._scan(patched_partitions), self.keys, self.version
                )
            )
            if patched_partitions
            else unpatched_df
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df`, scanning only the matching partitions.

        The key columns in `keys_df` must be sufficient to determine the partition.
        """
        state = self._state()
        keys_df = broadcast_if_small(keys_df.distinct())
        matching_partitions = (
            set(collect_distinct_values(keys_df, self._partition(state)))
            if state["live"]
            else ()
        )
        versions_df = self._scan(
            {
                name: slots
                for name, slots in state["live"].items()
                if name in matching_partitions
            }
        )
        return get_latest_records(
            versions_df.join(keys_df, keys_df.columns, "left_semi").select(
                *self.schema
            ),
            self.keys,
            self.version,
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> set[str]:
        """Atomically merge a batch into all affected partitions and return their names.

        Upserts are idempotent and independent of batch order. Small updates to a large partition are
        stored alongside it as a patch (merge-on-read), so the cost of a merge scales with the batch size
        rather than the table size.
        """
        state = self._state()
        partition_col = self._partition(state)
        count_rows = collect_bounded(rows.groupBy(partition_col).count(), "partitions")
        partition_counts = {row["part"]: row["count"] for row in count_rows}
        if not partition_counts:
            return set()
        slots_to_rewrite, live_slots = {}, {}
        for name, count in partition_counts.items():
            slots = state["live"].get(name, [])
            free_slot_number = next(
                number
                for number in itertools.count()
                if all(slot["number"] != number for slot in slots)
            )
            num_retained = _count_retained_slots(slots, count)
            slots_to_rewrite[name] = slots[num_retained:]
            live_slots[name] = [
                *slots[:num_retained],
                {
                    "number": free_slot_number,
                    "rows": count + sum(slot["rows"] for slot in slots[num_retained:]),
                },
            ]

        merged_df = get_latest_records(
            self._scan(slots_to_rewrite).unionByName(rows.select(*self.schema)),
            self.keys,
            self.version,
        )
        target_slots = [
            {"part": name, "slot": slots[-1]["number"]}
            for name, slots in live_slots.items()
        ]
        slot_by_partition = F.map_from_entries(
            constant_array(target_slots, "struct<part: string, slot: int>")
        )
        output_df = merged_df.select("*", partition_col).withColumn(
            "slot", slot_by_partition[F.col("part")]
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", "slot").parquet(files.join(self.path, "data"))

        new_state = state | {
            "merges": state["merges"] + 1,
            "batch_id": batch_id,
            "live": state["live"] | live_slots,
        }
        files.write_json(
            self.spark, self._state_path(new_state["merges"] % 2), new_state
        )
        return set(partition_counts)

    def last_batch(self) -> int | None:
        """Return the `batch_id` of the last committed merge."""
        return self._state()["batch_id"]

    def _scan(self, partitions: Mapping[str, Sequence[Mapping]]) -> DataFrame:
        slot_paths = [
            files.join(self.path, "data", f"part={name}", f"slot={slot['number']}")
            for name, slots in partitions.items()
            for slot in slots
        ]
        if not slot_paths:
            return create_local_df(self.spark, [], to_ddl(self.schema))
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*slot_paths)

    def _state(self) -> dict[str, Any]:
        """Load the newer of the two state files. Writes alternate between them so that one is always complete."""
        saved_states = filter(
            None,
            (files.read_json(self.spark, self._state_path(index)) for index in (0, 1)),
        )
        num_buckets = int(self.spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_BUCKETS)))
        initial_state = {
            "merges": 0,
            "batch_id": None,
            "buckets": num_buckets,
            "live": {},
        }
        return max(
            saved_states, key=lambda state: state["merges"], default=initial_state
        )

    def _partition(self, state: Mapping[str, Any]) -> Column:
        return F.expr(self.partitioning.format(buckets=state["buckets"])).alias("part")

    def _state_path(self, index: int) -> str:
        return files.join(self.path, f"state-{index}.json")


def _count_retained_slots(slots: Sequence[Mapping], count: int) -> int:
    """Return the number of leading slots that an upsert of `count` rows does not rewrite.

    Slot row counts are recorded before deduplication, so they only approximate slot sizes.
    """
    if (
        not slots
        or count + sum(slot["rows"] for slot in slots[1:])
        > MAX_PATCH_FRACTION * slots[0]["rows"]
    ):
        return 0
    return len(slots) if len(slots) <= MAX_PATCHES else 1

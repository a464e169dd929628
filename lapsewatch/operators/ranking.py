"""Exact ranks and running totals within groups of any size.

A window partitioned only by group sends each group to a single task. This module instead splits the
sort order into range partitions of similar size. Each is summed in its own task and offset by the total
of the preceding partitions. Boundaries use the full sort key, so heavily tied scores are split too.
They are literals in the query plan: they affect load balance but never results, and a retried task
assigns every row to the same partition.

Sorting is ascending; negate a numeric column for descending order. The input is scanned three times,
so materialize it first if it is expensive to compute.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import GROUP_KEY_COL, constant_array, group_key
from lapsewatch.operators.bounded import collect_bounded, local_if_small
from lapsewatch.operators.execution import get_shuffle_partitions
from lapsewatch.operators.search import with_upper_bound_index

SortOrder = Sequence[Column | str]

MAX_RANGE_PARTITIONS = 2**15
ROWS_PER_RANGE_PARTITION = 1_000_000
SAMPLES_PER_SLICE, MIN_SAMPLES_PER_SLICE = 64, 8
MAX_SAMPLES = 2**18


def get_num_range_partitions(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession), MAX_RANGE_PARTITIONS)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
    keep: Column | None = None,
    partition_id: Column | None = None,
) -> DataFrame:
    """Add each amount's running total, including the current row, as `<name>` and its group total as
    `<name>_total`.

    `keep` is a predicate that selects a prefix of each group. It may reference `by` and the added columns,
    and must stay false once it turns false; range partitions past that point are pruned before the shuffle.
    Pass `partition_id` to skip the sampling pass. It must split the rows along `order` into
    `get_num_range_partitions(df)` balanced ranges.
    """
    if partition_id is None:
        partitioned, num_partitions = _assign_range_partitions(df, order)
    else:
        partitioned = df.withColumn("_slice", partition_id)
        num_partitions = get_num_range_partitions(df)
    partitioned = partitioned.withColumns({**amounts, "_is_row": F.lit(True)})
    offsets = _compute_partition_offsets(partitioned, by, list(amounts))
    if keep is not None:
        partitioned, offsets = _prune_range_partitions(
            partitioned, offsets.filter(keep), by
        )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # One range per task: hash partitioning would give some tasks several ranges and others none.
    shuffled = partitioned.unionByName(
        offsets, allowMissingColumns=True
    ).repartitionById(num_partitions, "_slice")
    with_totals = shuffled.withColumns(
        {name: F.sum(name).over(running_window) for name in amounts}
        | {
            f"{name}_total": F.first(f"{name}_total").over(running_window)
            for name in amounts
        }
    )
    output_filter = F.col("_is_row") if keep is None else F.col("_is_row") & keep
    return with_totals.filter(output_filter).drop("_slice", "_is_row")


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    keep: Column | None = None,
    partition_id: Column | None = None,
) -> DataFrame:
    """Add the 1-based `rank` by `order` within each group, and the group size as `rank_total`."""
    return with_running_totals(df, by, order, {"rank": F.lit(1)}, keep, partition_id)


def _compute_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return one offset row per group and range partition. It sorts first and holds the preceding partitions' sums."""
    ordered_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy("_slice", *by).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    return subtotals.select(
        "_slice",
        *by,
        F.lit(False).alias("_is_row"),
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in amount_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in amount_cols
        ),
    )


def _prune_range_partitions(
    partitioned: DataFrame, offsets: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose group and range partition appear in `offsets`, and `offsets` (a local relation if small)."""
    local_offsets = local_if_small(offsets)
    join_key = group_key(["_slice", *by])
    retained_keys = (
        offsets.select(join_key)
        if local_offsets is None
        else F.broadcast(local_offsets.select(join_key))
    )
    return (
        partitioned.select("*", join_key)
        .join(retained_keys, GROUP_KEY_COL, "left_semi")
        .drop(GROUP_KEY_COL),
        local_offsets or offsets,
    )


def _assign_range_partitions(df: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Return `df` with its range partition ID in `_slice`, and the partition count, which scales with row count."""
    sort_keys = df.select(*order).toDF(*(f"k{i}" for i in range(len(order))))
    samples = _sample_sort_keys(sort_keys, get_num_range_partitions(df))
    required_partitions = math.ceil(
        sum(sample["rows"] for sample in samples) / ROWS_PER_RANGE_PARTITION
    )
    num_partitions = min(
        max(get_num_range_partitions(df), required_partitions), MAX_RANGE_PARTITIONS
    )
    if num_partitions > max(
        get_num_range_partitions(df), len(samples) // MIN_SAMPLES_PER_SLICE
    ):
        samples = _sample_sort_keys(sort_keys, num_partitions)
    boundaries = [
        json.loads(samples[len(samples) * i // num_partitions]["key"])
        for i in range(1, num_partitions)
        if samples
    ]
    sort_key = F.struct(*order).cast(sort_keys.schema.toNullable())
    return (
        with_upper_bound_index(
            df,
            "_slice",
            sort_key,
            constant_array(boundaries, sort_keys.schema),
            len(boundaries),
        ),
        num_partitions,
    )


def _sample_sort_keys(sort_keys: DataFrame, num_partitions: int) -> list[dict]:
    """Sample enough sort keys to choose boundaries for `num_partitions` ranges.

    Samples are returned in sort order, each with its `key` as JSON and the number of `rows` it represents.
    """
    key_cols = sort_keys.columns
    num_buckets = min(num_partitions * SAMPLES_PER_SLICE, MAX_SAMPLES)
    # Taking the key with the minimum hash in each hash bucket gives a fixed-size uniform sample in one pass.
    sample = (
        sort_keys.withColumn("_hash", F.xxhash64(*key_cols))
        .groupBy(F.expr(f"pmod(_hash, {num_buckets})"))
        .agg(
            F.count("*").alias("rows"),
            *(F.expr(f"min_by({name}, _hash) AS {name}") for name in key_cols),
        )
        .orderBy(*key_cols)
        .select(F.to_json(F.struct(*key_cols)).alias("key"), "rows")
    )
    return collect_bounded(sample, "sampled sort keys", num_buckets)

"""Exact quantiles, quantile bins and top-N rows per group, without a full sort.

The first pass builds a fine-grained histogram of each group to find the buckets that contain the
target positions. The second pass ranks only the rows in those buckets. All other rows are just
aggregated map-side, so computing deciles shuffles about 1% of the rows.

Bucketing affects performance but never results. If a target bucket is too large for one task, for
example because of heavy ties, it is ranked in range partitions by `ranking.with_running_totals`.

Sorting is ascending, by the numeric `value` and then by `keys`. The input is scanned twice, so
materialize it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import GROUP_KEY_COL, group_key
from lapsewatch.operators.bounded import local_if_small
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.ranking import with_running_totals

# Number of buckets on each side of zero. A group has at most twice this many, regardless of its values.
BUCKETS_PER_SIGN = 2**13

# Maximum number of rows in a bucket that is sorted by a single task.
MAX_CELL_ROWS = 500_000


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    keys: Sequence[str],
    count: Column,
) -> DataFrame:
    """Return each group's first `count` rows with a 1-based `rank`. `count` may reference the group size `total`."""
    # Alias the pass-through columns to avoid name collisions with internal columns.
    aliases = {
        name: f"_carried_{i}"
        for i, name in enumerate(rows.columns)
        if name not in (*by, *keys)
    }
    bucketed = _assign_buckets(
        rows,
        [*by, *keys],
        value,
        {"n": F.lit(1)} | {alias: rows[name] for name, alias in aliases.items()},
    )
    top_buckets = _aggregate_buckets(bucketed, by, ["n"]).filter(F.col("below") < count)
    buckets, can_broadcast = _materialize_buckets(top_buckets)
    candidates = _filter_to_buckets(bucketed, buckets, by, can_broadcast)
    ranked = _with_row_positions(candidates, buckets, by, keys)
    top_rows = ranked.filter(F.col("upto") <= count).select(
        *(aliases.get(name, name) for name in rows.columns), "upto"
    )
    return top_rows.toDF(*rows.columns, "rank")


def aggregate_rank_ranges(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    positions: Sequence[Column],
    keys: Sequence[str] = (),
    amounts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each group into contiguous rank ranges, with their row count `n` and summed `amounts`.

    A range covers the zero-based positions [`below`, `upto`) out of `total`. A range that contains one of
    `positions`, which may reference `total`, has a single `value` and a single combination of `keys`.
    Ranges in between may span many values, in which case `value` is null. For pre-aggregated input such
    as a histogram, pass each row's count as the amount `n`.
    """
    amounts = {"n": F.lit(1), **(amounts or {})}
    bucketed = _assign_buckets(rows, [*by, *keys], value, amounts)
    is_target = F.array_contains(F.array(*map(_contains_position, positions)), True)
    # Merge consecutive non-target buckets, leaving about two rows per position in each group.
    merged_buckets = (
        _aggregate_buckets(bucketed, by, list(amounts))
        .withColumn("_wanted", is_target)
        .withColumn(
            "_wanted_so_far",
            F.count_if("_wanted").over(Window.partitionBy(*by).orderBy("_cell")),
        )
        .groupBy(*by, "total", "_wanted_so_far", "_wanted")
        .agg(
            F.min("_cell").alias("_cell"),
            F.min("below").alias("below"),
            *_sum_exprs(amounts),
        )
    )
    buckets, can_broadcast = _materialize_buckets(merged_buckets)
    target_buckets = buckets.filter("_wanted")
    gap_buckets = buckets.filter("NOT _wanted")
    candidates = _filter_to_buckets(bucketed, target_buckets, by, can_broadcast)
    if not keys:
        candidates = candidates.groupBy(*by, "total", "below", "value").agg(
            *_sum_exprs(amounts)
        )
    output_cols = [*by, "value", "below", "upto", "total", *amounts]
    gap_ranges = gap_buckets.withColumns(
        {"value": F.lit(None), "upto": F.expr("below + n")}
    )
    return (
        _with_row_positions(candidates, target_buckets, by, keys)
        .select(output_cols)
        .union(gap_ranges.select(output_cols))
    )


def rank_within_buckets(
    rows: DataFrame, by: Sequence[str], keys: Sequence[str], buckets: DataFrame
) -> DataFrame:
    """Add `rank` ordered by `keys`, treating each group as one bucket. `buckets` holds each bucket's size `n`."""
    bucketed = rows.withColumns({"value": F.lit(0), "below": F.lit(0), "n": F.lit(1)})
    return _with_row_positions(bucketed, buckets, by, keys).select(
        *rows.columns, F.col("upto").alias("rank")
    )


def quantile_positions(bins: int) -> list[Column]:
    """Return the positions for `aggregate_rank_ranges` that end each of the first `bins - 1` equal-frequency bins."""
    return [F.expr(f"(total - 1) * {i} DIV {bins}") for i in range(1, bins)]


def value_at(position: Column) -> Column:
    """Return an aggregate over `aggregate_rank_ranges` output that gives the value at one of its `positions`."""
    return F.max(F.when(_contains_position(position), F.col("value")))


def _contains_position(position: Column) -> Column:
    return (F.col("below") <= position) & (position < F.col("upto"))


def _sum_exprs(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _assign_buckets(
    rows: DataFrame,
    key_cols: Sequence[str],
    value: Column,
    extra_cols: Mapping[str, Column],
) -> DataFrame:
    """Select `key_cols`, `value` and `extra_cols`, and add the value's bucket ID as `_cell`."""
    # Every step is monotonic even after rounding, so buckets never overlap. NaN goes last, as in a sort.
    scaled_value_sql = "nanvl(signum(value) * (1 - 1 / (1 + sqrt(abs(value)))), 1)"
    projected = rows.select(
        *key_cols,
        value.alias("value"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
    return projected.withColumn(
        "_cell", F.expr(f"floor({scaled_value_sql} * {BUCKETS_PER_SIGN})")
    )


def _aggregate_buckets(
    bucketed: DataFrame, by: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Return one row per group and bucket, with the summed `amounts` and the bucket's position range."""
    running_window = Window.partitionBy(*by).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*by, "_cell")
        .agg(*_sum_exprs(amounts))
        .withColumns(
            {
                "upto": F.sum("n").over(running_window),
                "total": F.sum("n").over(group_window),
            }
        )
        .withColumn("below", F.expr("upto - n"))
    )


def _materialize_buckets(buckets: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized buckets and whether they are small enough to broadcast."""
    local_buckets = local_if_small(buckets)
    return (
        (materialize(buckets), False)
        if local_buckets is None
        else (local_buckets, True)
    )


def _filter_to_buckets(
    bucketed: DataFrame, buckets: DataFrame, by: Sequence[str], can_broadcast: bool
) -> DataFrame:
    """Keep the rows that fall in one of `buckets`, adding their bucket's start position as `below`."""
    join_key = group_key([*by, "_cell"])
    offsets = buckets.select(join_key, "below", "total")
    return (
        bucketed.select("*", join_key)
        .join(F.broadcast(offsets) if can_broadcast else offsets, GROUP_KEY_COL)
        .drop(GROUP_KEY_COL, "_cell")
    )


def _with_row_positions(
    candidates: DataFrame, buckets: DataFrame, by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Replace the bucket's start position in `below` with the row's own position, and add `upto`."""
    bucket_key = [*by, "below"]
    order = ["value", *keys]
    if buckets.filter(F.col("n") > MAX_CELL_ROWS).isEmpty():
        running_window = (
            Window.partitionBy(bucket_key)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        with_counts = candidates.withColumn("_within", F.sum("n").over(running_window))
    else:
        with_counts = with_running_totals(
            materialize(candidates), bucket_key, order, {"_within": F.col("n")}
        )
    return with_counts.withColumns(
        {"upto": F.expr("below + _within"), "below": F.expr("below + _within - n")}
    )

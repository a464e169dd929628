"""Seeded shuffles, permutations and samples.

Random values come from hashing the seed and the row's key, so results are deterministic regardless
of input order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import DEFAULT_SEED
from lapsewatch.functions.arrays import GROUP_KEY_COL, group_key
from lapsewatch.operators.bounded import broadcast_if_small
from lapsewatch.operators.ranking import get_num_range_partitions, with_rank

MAX_SAMPLE_ROWS = 50_000


def with_random_rank(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    seed: int | str,
    keep: Column | None = None,
) -> DataFrame:
    """Add `rank` and `rank_total` for a uniformly random order within each group."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(str(seed)), *keys))
    # Hashes are uniformly distributed, so their high bits give balanced range partitions.
    partition_id = F.expr(
        f"int((shiftright(_draw, 32) + {2**31}) * {get_num_range_partitions(df)} DIV {2**32})"
    )
    return with_rank(hashed, by, ["_draw", *keys], keep, partition_id).drop("_draw")


def assign_epoch_batches(
    df: DataFrame,
    keys: Sequence[str],
    epochs: int,
    batch_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle the rows for each `epoch` and return their position (`shuffle_rank`) and batch (`batch_no`)."""
    epoch_rows = df.select(
        F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), *keys
    )
    return with_random_rank(epoch_rows, ["epoch"], ["epoch", *keys], seed).selectExpr(
        "epoch",
        *keys,
        "rank AS shuffle_rank",
        f"(rank - 1) DIV {batch_size} + 1 AS batch_no",
    )


def with_permuted_columns(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pair each row with a random donor row from its group and add the donor's `columns` as `donor_<column>`.

    The pairing is a uniform permutation of the whole group, so every row is a donor exactly once.
    Shuffling within partitions is not enough, because a policy's rows are co-located and share their values.
    """
    join_key = F.struct("rank", *by).alias("_seat")
    recipients = with_random_rank(df, by, keys, f"{seed}/taker").select(
        *df.columns, join_key
    )
    donors = with_random_rank(df, by, keys, f"{seed}/donor").select(
        *(F.col(name).alias(f"donor_{name}") for name in columns), join_key
    )
    # Force a sort-merge join: both sides are as large as the input, whatever the optimiser estimates
    # for an exploded table.
    return recipients.join(donors.hint("merge"), "_seat").drop("_seat")


def class_capped_sample(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    label_col: str,
    max_rows: int = MAX_SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Downsample each group to `max_rows`, reserving up to half of the sample for the rare positive class.

    Groups within the limit are kept in full. Negatives fill the remainder, so the sample is smaller if
    there are too few. A group's sample does not depend on which other groups are in the input.
    """
    keyed = df.select("*", group_key(by))
    group_sizes = keyed.groupBy(GROUP_KEY_COL).agg(
        F.count("*").alias("_rows"),
        F.least(F.count_if(F.col(label_col) == 1), F.lit(max_rows // 2)).alias(
            "_positives"
        ),
    )
    quota = (
        F.when(F.col("_rows") <= max_rows, max_rows)
        .when(F.col(label_col) == 1, F.col("_positives"))
        .when(F.col(label_col) == 0, max_rows - F.col("_positives"))
    )
    with_quota = keyed.join(broadcast_if_small(group_sizes), GROUP_KEY_COL).select(
        *df.columns, quota.alias("_quota")
    )
    sampled = with_random_rank(
        with_quota,
        [*by, label_col, "_quota"],
        keys,
        seed,
        keep=F.expr("rank <= _quota"),
    )
    return sampled.select(df.columns)

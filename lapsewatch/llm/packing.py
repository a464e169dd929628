"""Bin-pack document pieces into as few training sequences as possible, and check the result against a lower bound.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed with best-fit decreasing. A pool
is certified optimal if it meets a lower bound computed from dual feasible functions. Pools that miss the bound
keep their full sequences and reshuffle the rest into new pools, which are repacked for as long as that reduces
the sequence count.
"""

import itertools
import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.llm.cluster import prepare_workers, unique_column_name, store
from lapsewatch.operators.execution import get_shuffle_partitions

POOL_SIZE = 50_000
STAIRCASE_STEPS = 20

# Pool assignment is pseudo-random, so a round with no improvement may still be followed by one that improves.
MAX_STALLED_ROUNDS = 4

_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, certified boolean"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pool_size: int = POOL_SIZE,
    max_exchanges: int | None = None,
) -> DataFrame:
    """Assign each row, by its `length`, to a sequence whose total length is at most `capacity`.

    Adds or replaces `sequence_id`, `offset` (contiguous from 0) and `certified`, which is true if the sequence
    is full or its pool meets the lower bound. Other columns pass through. Duplicate rows are separate pieces,
    ties in length are broken by input order, a null length counts as 0, and empty input gives empty output.
    A length outside 0..capacity raises `InputError`. Each task holds about `pool_size` pieces at a time.

    Repacking continues until all pieces are certified, the rest fit in one pool, or `MAX_STALLED_ROUNDS`
    consecutive rounds fail to reduce the sequence count. `max_exchanges` optionally caps the repacking rounds.
    """
    pieces = pieces.drop("sequence_id", "offset", "certified")
    item_col = unique_column_name(pieces, "item")
    # Materialise the generated ids so that a task retry cannot assign different ones.
    with_ids = store(pieces.withColumn(item_col, F.monotonically_increasing_id()))
    length = F.ifnull(F.col("length").cast("bigint"), F.lit(0))
    pending = with_ids.select(
        item_col, length, item_col, F.lit(0).cast("bigint"), F.lit(False)
    )
    pending = pending.toDF("item", "length", "sequence_id", "offset", "certified")
    num_pending, num_invalid = pending.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise InputError(f"{num_invalid:,} pieces have a length outside 0..{capacity}.")

    # A sequence's id is the item id of its first piece.
    is_first = F.col("item") == F.col("sequence_id")
    is_pending = ~F.col("certified")
    certified = pending.limit(0)
    input_seqs = num_pending
    last_improved_round = 0
    for round_idx in itertools.count():
        num_pools = max(1, math.ceil(num_pending / pool_size))
        packed = store(_repack(pending, capacity, num_pools, round_idx))
        certified = certified.union(packed.filter("certified"))
        pending = packed.filter("NOT certified")
        output_seqs, pending_seqs, num_pending = packed.agg(
            *map(F.count_if, (is_first, is_first & is_pending, is_pending))
        ).first()
        input_seqs, last_improved_round = pending_seqs, (
            round_idx if output_seqs < input_seqs else last_improved_round
        )
        # With a single pool, there are no other pools to exchange sequences with.
        if (
            num_pools == 1
            or not num_pending
            or round_idx - last_improved_round == MAX_STALLED_ROUNDS
            or round_idx == max_exchanges
        ):
            break
    placements = (
        certified.union(pending).drop("length").withColumnRenamed("item", item_col)
    )
    return with_ids.join(placements, item_col).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the `doc_ids` and `offsets` of its pieces for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        _concat_chunks(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def sequence_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack `lengths`.

    A dual feasible function maps lengths so that any set that fits in a sequence still fits, so the mapped
    total bounds the count. This takes the best bound over the staircase functions of Fekete and Schepers
    (2001), each applied after rounding lengths within a margin of 0 or `capacity` to that endpoint.
    """
    histogram = np.bincount(lengths, minlength=capacity + 1)
    length = np.arange(capacity + 1)
    margin = np.arange(capacity // 2 + 1)
    num_rounded_up = len(lengths) - np.cumsum(histogram)[capacity - margin]
    dual_functions = [length] + [
        np.where(
            (steps + 1) * length % capacity == 0,
            steps * length,
            (steps + 1) * length // capacity * capacity,
        )
        for steps in range(1, STAIRCASE_STEPS + 1)
    ]
    best_bound = min(len(lengths), 1)
    for mapped in dual_functions:
        prefix_sums = np.concatenate([[0], np.cumsum(mapped * histogram)])
        unrounded_total = prefix_sums[capacity - margin + 1] - prefix_sums[margin]
        best_bound = max(
            best_bound,
            int((num_rounded_up - (-unrounded_total // mapped[capacity])).max()),
        )
    return best_bound


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` and return each piece's bin id (the index of the first piece in its sequence) and offset."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    longest_first = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist()
    ):
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            bin_id, free_space = piece_idx, capacity
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bin_ids, offsets


def _repack(
    placements: DataFrame, capacity: int, num_pools: int, seed: int
) -> DataFrame:
    """Hash-partition whole sequences into pools and repack each, keeping the old packing if it has fewer sequences."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("item")
        items = pool["item"].to_numpy()
        lengths = pool["length"].to_numpy()
        sequence_ids = pool["sequence_id"].to_numpy()
        offsets = pool["offset"].to_numpy()
        bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
        if len(np.unique(bin_ids)) <= len(np.unique(sequence_ids)):
            sequence_ids = items[bin_ids]
            offsets = new_offsets
        unique_ids, sequence_idx = np.unique(sequence_ids, return_inverse=True)
        is_full = np.bincount(sequence_idx, lengths) == capacity
        certified = is_full[sequence_idx] | (
            len(unique_ids) == sequence_count_lower_bound(lengths, capacity)
        )
        return pa.table(
            {
                "item": items,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "certified": certified,
            }
        )

    prepare_workers(placements.sparkSession)
    pooled = placements.withColumn(
        "pool",
        F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(num_pools)).cast("int"),
    )
    num_partitions = min(num_pools, get_shuffle_partitions(placements.sparkSession))
    return (
        pooled.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )


def _concat_chunks(chunks: Column) -> Column:
    return F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))

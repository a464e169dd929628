"""Generate candidate pairs for exact comparison from buckets of documents.

Each bucket member has a bucket `key`, a `node` ID, its current `component`, a shingle set size `n`, a
`signature`, and `overlap`: an upper bound on the shingles it can share with a match found in this bucket.
Buckets are split into cells of bounded size, and tasks compare signatures one pair of cells at a time.
A large bucket never has to fit in one task, and members of the same component are never compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.cluster import Batches, broadcast_if_small, map_batches, store
from lapsewatch.llm.minhash import MinHash
from lapsewatch.llm.vectors import lengths_to_offsets, split_by_cost, ranges
from lapsewatch.llm.words import split_batches_by_bytes

MEMBER_COLUMNS = ("node", "component", "n", "overlap", "signature")
PAIRS_PER_BATCH = 200_000

_CANDIDATE_SCHEMA = "a bigint, b bigint, estimate double, more boolean"


def best_candidates_in_cells(
    members: DataFrame, minhash: MinHash, cell_size: int
) -> DataFrame:
    """For each node `a`, return the most similar node `b` with a smaller ID in any of its cells.

    `members` must include the bucket `size`. Each bucket is split into cells differently, so the verified
    edges connect even a very large group of near duplicates.
    """
    cells = _group_into_cells(
        members.withColumn("cell", _cell(F.col("size"), cell_size))
    )
    candidates = _generate_candidates(
        cells.select(F.col("members").alias("left"), F.lit(None).alias("right")),
        cells,
        minhash,
        1,
    )
    return candidates.groupBy("a").agg(F.max(F.struct("estimate", "b"))["b"].alias("b"))


def cross_component_candidates(
    members: DataFrame, minhash: MinHash, cell_size: int, partners: int
) -> DataFrame:
    """Return candidate pairs `(a, b)` that share a bucket but belong to different components.

    Each member keeps its top `partners` candidates per cell, and `more` flags that the list was truncated.
    The largest component in a bucket gets dedicated cells, which are not compared with each other.
    """
    bucket_stats = store(
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("size > largest.count")
        .selectExpr(
            "key",
            "largest.component AS main",
            "largest.count AS inside",
            "size - largest.count AS outside",
        )
    )
    num_outer_cells = F.ceil(F.col("outside") / cell_size)
    main_cell = F.when(
        F.col("component") == F.col("main"),
        num_outer_cells + _cell(F.col("inside"), cell_size),
    )
    assigned_members = members.join(
        broadcast_if_small(bucket_stats), "key"
    ).withColumns(
        {
            "cell": main_cell.otherwise(_cell(F.col("outside"), cell_size)),
            "outer_cells": num_outer_cells,
        }
    )
    cells = store(_group_into_cells(assigned_members, "outer_cells"))
    left_cells = (
        cells.filter("cell < outer_cells")
        .select("key", "cell", "members")
        .toDF("key", "outer", "left")
    )
    left_cell_id = F.explode(F.sequence(F.lit(0), F.least("cell", "outer_cells") - 1))
    right_cells = cells.filter("cell > 0").select(
        "key", left_cell_id.alias("outer"), F.col("members").alias("right")
    )
    tiles = left_cells.join(right_cells, ["key", "outer"]).unionByName(
        left_cells, allowMissingColumns=True
    )
    return _generate_candidates(tiles, cells, minhash, partners)


def prefix_filter_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign `texts` to buckets (`key`, `node`, `overlap`) so that every near-duplicate pair shares a bucket.

    Uses prefix and positional filtering (Xiao et al., 2008). With shingles sorted rarest first, the overlap
    of two texts is bounded by the number of shingles from their first shared one onward. Each text therefore
    only needs the buckets of its rarest shingles, and a widely quoted passage generates no candidates.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            keys = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {"node": nodes, "n": np.repeat(sizes, sizes), "key": keys}
            )

    shingles = map_batches(texts, explode_shingles, "node bigint, n bigint, key bigint")
    shared_shingles = store(
        shingles.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("n").alias("least"))
        .filter("size > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("size"), F.desc("key"))
    max_overlap = F.row_number().over(frequency_window).cast("bigint")
    ranked = shingles.join(broadcast_if_small(shared_shingles), "key").withColumn(
        "overlap", max_overlap
    )
    n, overlap = F.col("n"), F.col("overlap")
    can_match = _meets_jaccard_threshold(
        overlap, n, F.greatest("least", overlap), minhash
    )
    return ranked.filter(can_match).select("key", "node", "overlap")


def _meets_jaccard_threshold(overlap, n_left, n_right, minhash: MinHash):
    """Check whether two sets sharing `overlap` shingles meet the Jaccard threshold. Accepts columns or arrays."""
    return 100 * overlap >= minhash.percent * (n_left + n_right - overlap)


def _cell(size: Column, cell_size: int) -> Column:
    return F.pmod(F.xxhash64("key", "node"), F.ceil(size / cell_size))


def _group_into_cells(members: DataFrame, *extra_columns: str) -> DataFrame:
    return members.groupBy("key", "cell", *extra_columns).agg(
        F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("members")
    )


def _generate_candidates(
    tiles: DataFrame, cells: DataFrame, minhash: MinHash, partners: int
) -> DataFrame:
    """Compare each tile's `left` cell with its `right` cell, or with itself if `right` is null."""
    typed_tiles = tiles.select(
        "left", F.col("right").cast(cells.schema["members"].dataType)
    )
    return map_batches(
        typed_tiles, partial(_compare_tiles, minhash, partners), _CANDIDATE_SCHEMA
    )


def _compare_tiles(minhash: MinHash, partners: int, batches: Batches) -> Batches:
    for tiles in batches:
        n_left, n_right = (
            pc.list_value_length(tiles[side]).fill_null(0).to_numpy()
            for side in ("left", "right")
        )
        left = tiles["left"].flatten()
        right = tiles["right"].flatten()
        members = pa.concat_arrays([left, right.cast(left.type)])
        node, component, n, overlap = (
            members.field(name).to_numpy() for name in MEMBER_COLUMNS[:-1]
        )
        signature_bytes = b"".join(
            members.field("signature").to_numpy(zero_copy_only=False)
        )
        signatures = np.frombuffer(signature_bytes, np.uint8).reshape(len(node), -1)

        is_self_join = np.repeat(n_right == 0, n_left)
        starts = np.where(
            n_right == 0,
            lengths_to_offsets(n_left)[:-1],
            n_left.sum() + lengths_to_offsets(n_right)[:-1],
        )
        starts = np.repeat(starts, n_left)
        counts = np.repeat(np.where(n_right == 0, n_left, n_right), n_left)
        for rows in split_by_cost(counts, PAIRS_PER_BATCH):
            a = np.repeat(np.arange(rows.start, rows.stop), counts[rows])
            b = ranges(starts[rows], counts[rows])
            is_eligible = (component[a] != component[b]) & (
                ~is_self_join[a] | (node[b] < node[a])
            )
            is_eligible &= _meets_jaccard_threshold(
                np.minimum(overlap[a], overlap[b]), n[a], n[b], minhash
            )
            a, b = a[is_eligible], b[is_eligible]
            estimate = minhash.estimate(signatures[a], signatures[b])
            candidates = np.flatnonzero(estimate >= minhash.least_estimate)
            ranked = candidates[
                np.lexsort((node[b[candidates]], -estimate[candidates], a[candidates]))
            ]
            _, candidate_counts = np.unique(a[ranked], return_counts=True)
            is_top_k = ranges(0, candidate_counts) < partners
            top_k = ranked[is_top_k]
            has_more = np.repeat(candidate_counts > partners, candidate_counts)[
                is_top_k
            ]
            yield pa.record_batch(
                {
                    "a": node[a[top_k]],
                    "b": node[b[top_k]],
                    "estimate": estimate[top_k],
                    "more": has_more,
                }
            )

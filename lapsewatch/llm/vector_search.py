"""Exact top-k inner product search that scales with both the number of queries and the corpus size.

The corpus is hash-partitioned into shards of bounded size, each indexed by a ball tree, and the queries into blocks.
Each task searches one tree for one block. Shards are searched in rounds of increasing size, and each round uses
every query's current kth score as a lower bound, so later searches prune more nodes and return very few candidates.
"""

import math
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapsewatch.errors import InputError
from lapsewatch.functions.numbers import holds
from lapsewatch.llm.ball_tree import BallTree, TopK
from lapsewatch.llm.cluster import prepare_workers, store
from lapsewatch.llm.vectors import ranges
from lapsewatch.operators.bounded import create_local_df
from lapsewatch.operators.execution import get_shuffle_partitions

VALUES_PER_SHARD = 2**20
VALUES_PER_BLOCK = 2**18
ROUND_GROWTH_FACTOR = 8

# Larger components could overflow a double in a sum of squares.
MAX_COMPONENT_MAGNITUDE = 1e150


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_values: int = VALUES_PER_SHARD,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring `corpus` rows per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Ties go to the smaller id. If both embeddings are integral,
    scores are exact 64-bit integers that saturate on overflow; otherwise they are doubles. Each tree holds about
    `shard_values` components, and each query block about `block_values`.

    Rows are dropped if the id or vector is null, or if a component is null, non-finite or exceeds
    `MAX_COMPONENT_MAGNITUDE` in absolute value. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise InputError("k must be at least 1.")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    numeric_type = "bigint" if is_integral else "double"
    prepare_workers(corpus.sparkSession)
    sharded_corpus, num_shards = _partition_vectors(
        corpus, numeric_type, shard_values, 1, "shard"
    )
    query_blocks, num_blocks = _partition_vectors(
        queries, numeric_type, block_values, k, "block"
    )
    shuffle_partitions = get_shuffle_partitions(corpus.sparkSession)
    by_shard = sharded_corpus.repartitionById(
        min(num_shards, shuffle_partitions), "shard"
    ).groupBy("shard")
    trees = store(by_shard.applyInArrow(_build_tree, "shard int, tree binary"))

    def search_tile(tree: pa.Table, block: pa.Table) -> pa.Table:
        return _search_trees(tree, block, k, exclude_own_id)

    top_k_df = create_local_df(
        corpus.sparkSession,
        [],
        f"query_id bigint, rank int, vec_id bigint, score {numeric_type}",
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    start, stop = 0, 1
    while start < num_shards:
        thresholds = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS kth_score", "vec_id AS kth_id"
        )
        shard_ids = F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
        round_queries = query_blocks.join(thresholds, "id", "left").withColumn(
            "shard", shard_ids
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        round_trees = trees.filter(F.col("shard").between(start, stop - 1)).withColumn(
            "block", block_ids
        )
        num_tasks = min(shuffle_partitions, (stop - start) * num_blocks)
        grouped = [
            df.repartition(num_tasks, "shard", "block").groupBy("shard", "block")
            for df in (round_trees, round_queries)
        ]
        candidates = (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(
                search_tile, f"query_id bigint, vec_id bigint, score {numeric_type}"
            )
        )
        ranked_df = (
            top_k_df.drop("rank")
            .union(candidates)
            .select("query_id", rank, "vec_id", "score")
        )
        top_k_df = store(ranked_df.filter(F.col("rank") <= k))
        start = stop
        stop = min(stop * ROUND_GROWTH_FACTOR, num_shards)
    return top_k_df


def _partition_vectors(
    df: DataFrame,
    numeric_type: str,
    target_size: int,
    row_overhead: int,
    partition_col: str,
) -> tuple[DataFrame, int]:
    """Hash valid (`id`, `vector`) rows into partitions of about `target_size` values; also return the partition count."""
    vectors = df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )
    is_valid = F.forall(
        "embedding", lambda x: holds(F.abs(x.cast("double")) <= MAX_COMPONENT_MAGNITUDE)
    )
    by_id = vectors.filter(F.col("id").isNotNull() & is_valid).groupBy("id")
    valid_df = store(by_id.agg(F.min("embedding").alias("vector")))
    total_size = (
        valid_df.agg(F.count("*") * (F.max(F.size("vector")) + row_overhead)).first()[0]
        or 1
    )
    num_partitions = math.ceil(total_size / target_size)
    return (
        valid_df.withColumn(
            partition_col, F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _build_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    tree = BallTree.build(shard["id"].to_numpy(), _to_padded_matrix(shard["vector"]))
    return pa.table({"shard": shard["shard"][:1], "tree": [pickle.dumps(tree)]})


def _search_trees(
    trees: pa.Table, block: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    if not len(trees) or not len(block):
        return block.select(["id", "kth_id", "kth_score"]).rename_columns(
            ["query_id", "vec_id", "score"]
        )[:0]
    tree = pickle.loads(trees["tree"][0].as_buffer())
    query_ids = block["id"].to_numpy()
    min_score = (
        -(2**63 - 1) if pa.types.is_integer(block["kth_score"].type) else -math.inf
    )
    kth_scores = block["kth_score"].fill_null(min_score).to_numpy()
    kth_ids = block["kth_id"].fill_null(2**63 - 1).to_numpy()
    top_k = TopK(k, kth_scores, kth_ids)
    tree.search(
        _to_padded_matrix(block["vector"], tree.vectors.shape[1]),
        top_k,
        query_ids if exclude_own_id else None,
    )
    is_new = (top_k.ids != kth_ids[:, None]) | (top_k.scores != kth_scores[:, None])
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_new)[0]],
            "vec_id": top_k.ids[is_new],
            "score": top_k.scores[is_new],
        }
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as zero-padded rows. Components beyond `width` are dropped, as they would be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.repeat(np.arange(len(lengths)), lengths), ranges(0, lengths)] = values
    return matrix[:, :width]

"""Distributed connected components using recursive graph contraction.

Edges are hashed into partitions of bounded size, regardless of node degree, and each partition is contracted
with union-find. A node that appears in several partitions connects its local roots, producing a smaller graph
that is solved recursively. Roots are chosen pseudorandomly, so long chains shrink by a constant factor per level.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.cluster import prepare_workers, store
from lapsewatch.llm.vectors import mix64
from lapsewatch.operators.execution import get_shuffle_partitions

EDGES_PER_PARTITION = 500_000


def connected_components(
    edges: DataFrame, share_size: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with its `component`, the smallest reachable node ID.

    Edges with a null endpoint are ignored. Duplicate edges and self-loops do not affect connectivity.
    """
    node_roots = _find_roots(
        store(
            edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).dropna()
        ),
        share_size,
        0,
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return store(
        node_roots.join(store(component_ids), "root").select("node", "component")
    )


def _find_roots(edges: DataFrame, share_size: int, level: int) -> DataFrame:
    """Map each `node` to an arbitrary `root` shared by all nodes in its component."""
    spark = edges.sparkSession
    num_partitions = max(1, math.ceil(edges.count() / share_size))

    def contract_partition(partition: pa.Table) -> pa.Table:
        return _union_find(partition["a"].to_numpy(), partition["b"].to_numpy(), level)

    prepare_workers(spark)
    partitioned_edges = edges.withColumn(
        "share",
        F.pmod(F.xxhash64("a", "b", F.lit(level)), F.lit(num_partitions)).cast("int"),
    )
    grouped = partitioned_edges.repartitionById(
        min(num_partitions, get_shuffle_partitions(spark)), "share"
    ).groupBy("share")
    local_roots = store(
        grouped.applyInArrow(contract_partition, "node bigint, root bigint")
    )
    if num_partitions == 1:
        return local_roots

    # Each node has at most one row per edge partition, which bounds the window size.
    root_edges = local_roots.select(
        F.min("root").over(Window.partitionBy("node")).alias("a"),
        F.col("root").alias("b"),
    )
    global_roots = _find_roots(
        store(root_edges.filter("a != b").distinct()), share_size, level + 1
    ).toDF("root", "top")
    node_roots = store(local_roots.groupBy("node").agg(F.min("root").alias("root")))
    return store(
        node_roots.join(global_roots, "root", "left").select(
            "node", F.coalesce("top", "root").alias("root")
        )
    )


def _union_find(src: np.ndarray, dst: np.ndarray, seed: int) -> pa.Table:
    """Run vectorized union-find, hooking roots onto smaller ones and compressing paths until no edge spans two trees."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, inverse = np.unique(
        mix64(mix64(endpoints) + np.uint64(seed)),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    left = inverse[: len(src)]
    right = inverse[len(src) :]
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return pa.table({"node": nodes, "root": nodes[parents]})

"""Group near-duplicate documents using b-bit MinHash.

1. Documents with identical shingle sets are collapsed into one node, however many there are.
2. Nodes that match in an LSH band share a bucket. Each node is compared exactly with the candidate whose
   signature is most similar, which connects nearly every group with one comparison per node.
3. Buckets that still span several components are searched for cross-component pairs, most likely first,
   until no candidates remain. Oversized buckets are first split by prefix filtering on rare shingles, which
   loses no edges.

Every edge is verified on the full shingle sets, and no bucket, group or candidate list is truncated.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.candidates import (
    cross_component_candidates,
    best_candidates_in_cells,
    prefix_filter_buckets,
)
from lapsewatch.llm.cluster import (
    Batches,
    broadcast_if_small,
    map_batches,
    unique_column_name,
    store,
)
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.minhash import MinHash, fingerprint
from lapsewatch.llm.words import select_id_and_text, split_batches_by_bytes

CELL_SIZE = 64
PARTNERS_PER_ROUND = 16

_SKETCH_SCHEMA = (
    "doc_id bigint, n bigint, fingerprint binary, signature binary, keys array<bigint>"
)


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and `kept` is true for the document with that id.

    A document with null text or no words has no shingles and forms a singleton component. A row with a null
    id has no edges, gets a null component and is kept. Rows that share an id are treated as one document
    with the edges of all their texts.
    """
    texts = select_id_and_text(documents)
    raw_sketches = map_batches(texts, partial(_sketch_batches, minhash), _SKETCH_SCHEMA)
    sketches = store(raw_sketches.withColumn("row", F.monotonically_increasing_id()))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n > 0").withColumnRenamed(
        "doc_id", "node"
    )
    exact_groups = valid_sketches.groupBy("fingerprint").agg(
        F.expr("min((node, row)) AS first"), F.expr("count(*) AS rows")
    )
    with_canonical = valid_sketches.join(
        store(exact_groups.filter("rows > 1")), "fingerprint"
    )
    exact_edges = store(
        with_canonical.filter("row != first.row").selectExpr(
            "row", "node AS a", "first.node AS b"
        )
    )
    nodes = valid_sketches.join(
        broadcast_if_small(exact_edges.select("row")), "row", "left_anti"
    )

    components = _find_components(
        nodes,
        exact_edges.drop("row").distinct(),
        texts.toDF("node", "text"),
        minhash,
        cell_size,
    )
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(
        broadcast_if_small(components), F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are deduplicated by keeping the one whose text sorts first (nulls last), with ties
    broken by a hash of the whole row. The result is therefore independent of row order and task retries.
    """
    id_counts = (
        near_duplicate_groups(documents, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = store(id_counts.filter("NOT kept OR count > 1").drop("count"))
    unaffected_rows = documents.join(
        broadcast_if_small(affected_ids), "doc_id", "left_anti"
    ).select(documents["*"])
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_rows
    rank_col = unique_column_name(documents, "place")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("text"), F.xxhash64(F.to_json(F.struct("*")))
    )
    duplicate_rows = documents.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
    )
    # Spark also applies this window limit before the shuffle, so each task shuffles at most one row per id.
    deduplicated = duplicate_rows.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).filter(F.col(rank_col) == 1)
    return unaffected_rows.unionByName(deduplicated.drop(rank_col))


def _find_components(
    nodes: DataFrame,
    exact_edges: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    cell_size: int,
) -> DataFrame:
    band_keys = nodes.select("node", F.explode("keys").alias("key"))
    bucket_sizes = store(
        band_keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    buckets = store(band_keys.join(broadcast_if_small(bucket_sizes), "key"))

    # The remaining steps read only documents that have at least one candidate.
    candidate_nodes = broadcast_if_small(store(buckets.select("node").distinct()))
    texts = store(texts.join(candidate_nodes, "node", "left_semi").distinct())
    signatures = broadcast_if_small(
        store(
            nodes.select("node", "n", "signature").join(
                candidate_nodes, "node", "left_semi"
            )
        )
    )

    singletons = buckets.join(signatures, "node").withColumns(
        {"component": F.col("node"), "overlap": F.col("n")}
    )
    initial_edges = _verify_pairs(
        best_candidates_in_cells(singletons, minhash, cell_size), texts, minhash
    )
    components = connected_components(initial_edges.union(exact_edges))

    unresolved = _unresolved_buckets(buckets, components, texts, minhash, cell_size)
    max_candidates = PARTNERS_PER_ROUND
    while True:
        members = _with_components(unresolved, components).join(signatures, "node")
        members = members.withColumn("overlap", F.coalesce("overlap", "n"))
        candidates = cross_component_candidates(
            members, minhash, cell_size, max_candidates
        )
        pairs = candidates.groupBy(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        pairs = store(pairs.agg(F.max("more").alias("more")))
        edges = store(_verify_pairs(pairs.drop("more"), texts, minhash))
        if not edges.isEmpty():
            components = connected_components(edges.union(components))
        if pairs.filter("more").isEmpty():
            return components
        max_candidates *= PARTNERS_PER_ROUND


def _unresolved_buckets(
    buckets: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    cell_size: int,
) -> DataFrame:
    """Return the members of buckets that span several components, re-bucketing oversized ones by rare shingles."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    bucket_flags = _with_components(buckets, components).groupBy("key").agg(is_mixed)
    mixed_buckets = buckets.join(
        broadcast_if_small(store(bucket_flags.filter("is_mixed").select("key"))),
        "key",
        "left_semi",
    )
    is_oversized = F.col("size") > cell_size
    oversized_bucket_texts = texts.join(
        mixed_buckets.filter(is_oversized).select("node"), "node", "left_semi"
    )
    small_buckets = mixed_buckets.filter(~is_oversized).select("key", "node")
    return store(
        prefix_filter_buckets(oversized_bucket_texts, minhash).unionByName(
            small_buckets, allowMissingColumns=True
        )
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(broadcast_if_small(components), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs whose full shingle sets pass the similarity check.

    Texts are shuffled instead of shingle sets because they are smaller.
    """

    def verify_batches(batches: Batches) -> Batches:
        for block in split_batches_by_bytes(batches, "text_a"):
            encoded = pa.concat_arrays(
                [block["text_a"], block["text_b"]]
            ).dictionary_encode()
            shingle_sets, pair_indices = minhash.shingle_sets(
                encoded.dictionary
            ), encoded.indices.to_numpy().reshape(2, -1)
            yield block.select(["a", "b"]).filter(
                [
                    minhash.are_linked(shingle_sets[a], shingle_sets[b])
                    for a, b in pair_indices.T
                ]
            )

    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return map_batches(with_texts, verify_batches, "a bigint, b bigint")


def _sketch_batches(minhash: MinHash, batches: Batches) -> Batches:
    for block in split_batches_by_bytes(batches):
        shingle_sets = minhash.shingle_sets(block["text"])
        signatures, band_keys = minhash.sketch(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(map(fingerprint, shingle_sets), pa.binary()),
                "signature": pa.array(map(bytes, signatures), pa.binary()),
                "keys": pa.array(list(band_keys.view(np.int64)), pa.list_(pa.int64())),
            }
        )

import math

import numpy as np
import pytest

from lapsewatch.llm.ball_tree import BallTree, TopK
from lapsewatch.llm.vector_search import top_inner_products
from tests.compare import to_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns

INT_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(queries, corpus, k, exclude_own_id=True):
    neighbours = []
    for query_id, query in sorted(queries):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if vec_id != query_id or not exclude_own_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_matches_brute_force_with_multiple_shards_blocks_and_ties(spark):
    vectors = np.random.default_rng(0).integers(-3, 4, (900, 4))
    vectors[::3] = [3, 3, 0, -3]
    corpus = list(enumerate(vectors.tolist(), -100))
    df = with_conflicting_columns(table(spark, corpus, INT_VECTOR_SCHEMA))
    result_df = top_inner_products(
        df.filter("vec_id % 20 = 0"), df, 20, True, shard_values=400, block_values=400
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(corpus[::20], corpus, 20)


def test_ball_tree_prunes_most_vectors_and_more_with_initial_threshold():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(20, 8)), 200, axis=0)
        + rng.normal(size=(4000, 8)) * 0.05
    )
    tree = BallTree.build(np.arange(4000), vectors, leaf_size=16)
    queries = vectors[::100]
    scores = queries @ vectors.T
    top_k = TopK(5, np.full(40, -np.inf), np.zeros(40, int))
    num_products = tree.search(queries, top_k)
    np.testing.assert_array_equal(top_k.ids, np.argsort(-scores)[:, :5])
    assert (
        tree.search(queries, TopK(5, scores.max(axis=1) * 1.1, np.zeros(40, int)))
        < num_products
        < 0.25 * scores.size
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    corpus = [(i, [2**30 + 1, i]) for i in range(1, 6)]
    df = table(spark, corpus, INT_VECTOR_SCHEMA)
    assert to_sorted_tuples(top_inner_products(df, df, 2)) == brute_force_knn(
        corpus, corpus, 2, exclude_own_id=False
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.5]),
        (2, [-3.0]),
        (3, []),
        (4, [0.0, 0.0, 7.0]),
        (5, [1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [math.inf]),
        (5, [2.0, 1.0]),
        valid_rows[0],
    ]
    df = table(spark, valid_rows + invalid_rows, DOUBLE_VECTOR_SCHEMA)
    assert to_sorted_tuples(
        top_inner_products(df, df, 20, True, shard_values=8)
    ) == brute_force_knn(valid_rows, valid_rows, 20)


@pytest.mark.parametrize(("n_queries", "n_vectors"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_queries_or_candidates(
    spark, n_queries, n_vectors
):
    queries_df, corpus_df = (
        table(spark, [(1, [1])] * count, INT_VECTOR_SCHEMA)
        for count in (n_queries, n_vectors)
    )
    assert top_inner_products(queries_df, corpus_df, 3, exclude_own_id=True).isEmpty()

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import cluster, near_duplicates, queries
from lapsewatch.llm.candidates import prefix_filter_buckets
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.minhash import MinHash
from lapsewatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import (
    group_by_key,
    get_query_plan,
    to_sorted_dicts,
    to_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def links(shingle_sets):
    pairs = combinations(filter(shingle_sets.get, shingle_sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component_ids = find_connected_components(shingle_sets, links(shingle_sets))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_overlapping_texts():
    """Generate variants above and below the similarity threshold, texts sharing only a passage, and exact duplicates."""
    variants = [replace_words(prose(1, 150), seed, 1 + seed % 6) for seed in range(150)]
    partial_overlaps = [
        f"{prose(2, 100)} {prose(seed, 10 + seed % 25)}" for seed in range(200, 300)
    ]
    texts = [*variants, *partial_overlaps, *[prose(3, 40)] * 100]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(bits=bits)
    for shift, similarity in ((0, 1), (50, 0.6), (200, 0)):
        texts = [
            [
                make_numbered_text(1000 * i + start, 1000 * i + start + 204)
                for i in range(100)
            ]
            for start in (0, shift)
        ]
        left, right = (
            minhash.sketch(minhash.shingle_sets(pa.array(batch)))[0] for batch in texts
        )
        assert left.shape == (100, 32 * bits)
        assert minhash.estimate(left, right).mean() == pytest.approx(
            similarity, abs=0.02
        )


def test_band_collision_rate_at_threshold_matches_theory():
    minhash = MinHash()
    texts = [
        [make_numbered_text(100 * i, 100 * i + length) for i in range(2000)]
        for length in (34, 44)
    ]
    (left, left_keys), (right, right_keys) = (
        minhash.sketch(minhash.shingle_sets(pa.array(batch))) for batch in texts
    )
    band_matches = (left_keys == right_keys).sum(axis=1)
    assert band_matches.min() > 0 and band_matches.mean() == pytest.approx(
        40 * 0.75**5, rel=0.03
    )
    assert band_matches.var() == pytest.approx(40 * 0.75**5 * (1 - 0.75**5), rel=0.15)
    assert np.all(minhash.estimate(left, right) >= minhash.least_estimate)


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    boundary_texts = [
        make_numbered_text(0, 34),
        make_numbered_text(0, 44),
        make_numbered_text(100, 133),
        make_numbered_text(100, 143),
    ]
    chained_texts = [
        make_numbered_text(1000 + 10 * step, 1104 + 10 * step)
        for step in (3, 0, 4, 1, 2)
    ]
    short_texts = ["A b", "a  B", "b a", "É", "é", "a b c d e", "a b c d"]
    long_texts = [
        prose(5, 30_000),
        replace_words(prose(5, 30_000), 1, 100),
        prose(5, 15_000) + " " + prose(6, 15_000),
    ]
    texts = [
        *boundary_texts,
        *chained_texts,
        *short_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    actual = to_sorted_tuples(
        near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    )
    assert actual == brute_force_near_duplicates(enumerate(texts))
    assert [row[2] for row in actual[:9]] == [0, 0, 2, 3, 4, 4, 4, 4, 4]


def test_skewed_buckets_lose_no_matches_with_small_cells_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "PARTNERS_PER_ROUND", 2)
    texts = make_overlapping_texts()
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, texts), cell_size=4)
    ) == brute_force_near_duplicates(enumerate(texts))


def test_prefix_filter_finds_all_similar_pairs_with_few_false_positives(spark):
    texts = make_overlapping_texts()
    buckets = group_by_key(
        to_sorted_dicts(
            prefix_filter_buckets(
                documents(spark, texts).toDF("node", "text"), MinHash()
            ),
            "node",
        ),
        "key",
    )
    candidate_pairs = {
        pair
        for bucket in buckets.values()
        for pair in combinations((row["node"] for row in bucket), 2)
    }
    similar_pairs = set(links(dict(enumerate(map(shingles, texts)))))
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 3 * len(
        similar_pairs
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 100)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 1, 1)),
        (None, text),
        (None, text),
        (8, None),
        (9, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string").select("text", "doc_id")
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert (
        deduplicated_df.columns == input_df.columns
        and "1, Partial" in get_query_plan(deduplicated_df)
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, None, 5, 8, 9)
    ]


def test_duplicate_id_keeps_same_row_regardless_of_input_order(spark):
    rows = [(1, None, "p"), (1, "b", "q"), (1, "a", "r"), (1, "a", "s")]
    forward_df, reversed_df = (
        drop_near_duplicates(
            table(
                spark, input_rows, "doc_id bigint, text string, source string"
            ).coalesce(1)
        )
        for input_rows in (rows, rows[::-1])
    )
    (retained_row,) = to_sorted_tuples(forward_df)
    assert retained_row[:2] == (1, "a") and to_sorted_tuples(reversed_df) == [
        retained_row
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_handles_chains_stars_and_self_loops_across_partitions(
    spark,
):
    edges = (
        [(i, i + 1) for i in range(-50, 150)]
        + [(999, i) for i in range(500, 700)]
        + [(2000, 2000), (7, 8)]
    )
    components_df = connected_components(
        table(spark, [*edges, (None, 1)], "a bigint, b bigint"), share_size=80
    )
    assert dict(to_sorted_tuples(components_df)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_near_duplicate_query_matches_brute_force(spark, small_tables):
    rows = to_sorted_tuples(
        queries.table(spark, small_tables, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(
        queries.near_duplicate_components(spark, small_tables)
    ) == brute_force_near_duplicates(rows)

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.llm import cluster, queries
from lapsewatch.llm.mixing import plan_mix
from tests.compare import (
    group_by_key,
    get_query_plan,
    to_sorted_dicts,
    to_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def get_source_targets(mix):
    return dict(to_sorted_tuples(mix.sources, "source", "target"))


def test_excess_over_max_rate_is_fully_redistributed(spark):
    sizes = {"B": 10, "a": 70, "é": 320, None: 600}
    df = table(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
        SCHEMA,
    )
    # Splitting 1,500 at 3:1:2:3 caps the first two sources at twice their size; the others split the remaining 1,340.
    assert get_source_targets(plan_mix(df, (3, 1, 2), 1.5, 2)) == pytest.approx(
        {"B": 20, "a": 140, "é": 536, None: 804}
    )
    assert get_source_targets(plan_mix(df, {"é": 1, None: 3}, 1.0, 5)) == pytest.approx(
        {"B": 0, "a": 0, "é": 250, None: 750}
    )


def test_copy_counts_stochastically_round_the_rate_regardless_of_partitioning(
    spark, monkeypatch
):
    df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'small', 'hot') AS source"
    )
    mix = plan_mix(df, {"small": 3, "hot": 1}, size=F.lit(1))
    copies = Counter(to_sorted_tuples(mix.ledger(), "source", "copies"))
    assert copies.keys() == {("small", 2), ("small", 3), ("hot", 0), ("hot", 1)}
    assert (copies["small", 3] / 3000, copies["hot", 1] / 6000) == pytest.approx(
        (0.25, 0.375), abs=0.025
    )

    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 0)
    mixed_df = mix.apply(df.repartition(7))
    assert to_sorted_tuples(mixed_df.groupBy("doc_id").count()) == to_sorted_tuples(
        mix.ledger().filter("copies > 0"), "doc_id", "copies"
    )
    assert "Python" not in get_query_plan(mixed_df) and "Arrow" not in get_query_plan(
        mixed_df
    )


def test_handles_nulls_duplicates_and_edge_case_texts(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a b", None), (50, "c", None), (50, "c", None), (60, None, "void")]
    input_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    mix = plan_mix(input_df, [1], volume=2, max_rate=2)
    assert Counter(to_sorted_tuples(mix.ledger(), "doc_id", "size")) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    mixed_df = mix.apply(input_df)
    assert mixed_df.columns == input_df.columns
    assert Counter(to_sorted_tuples(mixed_df, "doc_id", "plan")) == Counter(
        [(row[0], "mine") for row in rows[:-1]] * 2
    )


def test_empty_input_returns_empty_mix_and_negative_weights_raise(spark):
    empty_df = table(spark, [], SCHEMA)
    assert queries.training_mix(empty_df).ledger().isEmpty()
    with pytest.raises(InputError):
        plan_mix(empty_df, {"a": -1})


def test_source_mix_query_samples_close_to_each_target(spark, medium_tables):
    ledger = to_sorted_dicts(queries.source_mix(spark, medium_tables))
    source_groups = group_by_key(ledger, "source").values()
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        1.5 * sum(row["size"] for row in ledger)
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in ledger)
    for group in source_groups:
        assert sum(row["taken"] for row in group) == pytest.approx(
            group[0]["target"], rel=0.05
        )

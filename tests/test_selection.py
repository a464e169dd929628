import math
import random

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import selection
from lapsewatch.operators.selection import (
    quantile_positions,
    aggregate_rank_ranges,
    top_n_per_group,
    value_at,
)
from tests.builders import frame
from tests.compare import group_by_key, to_sorted_dicts, to_sorted_tuples

SCHEMA = "grp string, x double, key bigint, cost int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    samplers = {
        "smooth": rng.random,
        "narrow": lambda: 0.5 + rng.random() * 1e-13,
        "tied": lambda: rng.choice([0.25, 0.25, 0.25, -0.0, 0.0, rng.random()]),
        None: lambda: rng.choice([-1, 1]) * 10.0 ** rng.randrange(-300, 300),
    }
    samples = [
        (group, sampler())
        for group, sampler in samplers.items()
        for _ in range(rng.randrange(90, 130))
    ]
    return [
        (group, x, key, key % 5)
        for key, (group, x) in enumerate([*samples, ("lone", 7.0)])
    ]


@pytest.fixture(params=["small cells", "large cells", "many cells"])
def any_way(request, monkeypatch):
    if request.param == "large cells":
        monkeypatch.setattr(selection, "MAX_CELL_ROWS", 3)
    if request.param == "many cells":
        monkeypatch.setattr(selection, "local_if_small", lambda cells: None)


def get_sorted_group(rows, group):
    return sorted((row for row in rows if row[0] == group), key=lambda row: row[1:3])


@pytest.mark.usefixtures("any_way")
def test_top_n_matches_prefix_of_full_sort(spark, rows):
    top_df = top_n_per_group(
        frame(spark, SCHEMA, rows).repartition(3),
        ["grp"],
        F.col("x"),
        ["key"],
        F.expr("total DIV 3"),
    )
    sorted_groups = [
        get_sorted_group(rows, group) for group in {row[0] for row in rows}
    ]
    expected = [
        (row[2], rank)
        for group_rows in sorted_groups
        for rank, row in enumerate(group_rows[: len(group_rows) // 3], 1)
    ]
    assert to_sorted_tuples(top_df, "key", "rank") == sorted(expected)


@pytest.mark.usefixtures("any_way")
@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "ties together"])
def test_rank_ranges_are_contiguous_and_isolate_target_positions(spark, rows, keys):
    df = frame(spark, SCHEMA, rows).repartition(3)
    ranges_df = aggregate_rank_ranges(
        df, ["grp"], F.col("x"), quantile_positions(4), keys, {"spent": F.col("cost")}
    )
    ranges_by_group = group_by_key(to_sorted_dicts(ranges_df, "below"), "grp")
    assert ranges_by_group.keys() == {row[0] for row in rows}
    for group, ranges in ranges_by_group.items():
        group_rows = get_sorted_group(rows, group)
        target_positions = {
            (len(group_rows) - 1) * quartile // 4 for quartile in (1, 2, 3)
        }
        assert [0, *(rank_range["upto"] for rank_range in ranges)] == [
            *(rank_range["below"] for rank_range in ranges),
            len(group_rows),
        ]
        for rank_range in ranges:
            range_rows = group_rows[rank_range["below"] : rank_range["upto"]]
            assert (rank_range["n"], rank_range["spent"], rank_range["total"]) == (
                len(range_rows),
                sum(row[3] for row in range_rows),
                len(group_rows),
            )
            if target_positions & set(range(rank_range["below"], rank_range["upto"])):
                assert range_rows[0][1] == rank_range["value"]
                assert len(range_rows) == (
                    1
                    if keys
                    else sum(row[1] == rank_range["value"] for row in group_rows)
                )


def test_top_n_preserves_columns_and_spark_null_and_nan_ordering(spark):
    sorted_values = [None, -math.inf, 0.0, math.inf, math.nan]
    rows = [(x, -i, "a", i) for i, x in enumerate(sorted_values)]
    top_df = top_n_per_group(
        frame(spark, "x double, key int, value string, total int", rows),
        [],
        F.col("x"),
        ["key"],
        F.lit(9),
    )
    assert to_sorted_tuples(top_df, "rank", "value", "total") == [
        (i + 1, "a", i) for i in range(5)
    ]


def test_order_statistics_count_repeated_values(spark):
    histogram = frame(spark, "x double, times bigint", [(5.0, 1), (1.0, 3), (2.0, 2)])
    positions = [F.lit(i) for i in range(7)]
    ranges_df = aggregate_rank_ranges(
        histogram, [], F.col("x"), positions, amounts={"n": F.col("times")}
    )
    assert list(ranges_df.agg(*map(value_at, positions)).first()) == [
        1,
        1,
        1,
        2,
        2,
        5,
        None,
    ]


def test_deciles_of_uniform_scores_rank_few_rows(spark):
    scores = spark.range(100_000).withColumn("score", F.expr("id / 100000"))
    assert (
        aggregate_rank_ranges(
            scores, [], F.col("score"), quantile_positions(10), ["id"]
        ).count()
        < 1_000
    )


def test_rank_ranges_handle_empty_input_and_no_positions(spark):
    assert aggregate_rank_ranges(
        spark.range(0), [], F.col("id"), quantile_positions(10)
    ).isEmpty()
    assert to_sorted_tuples(
        aggregate_rank_ranges(spark.range(9), [], F.col("id"), quantile_positions(1)),
        "below",
        "upto",
    ) == [(0, 9)]

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import constant_array
from lapsewatch.operators.ranking import with_running_totals, with_rank
from lapsewatch.operators.search import with_upper_bound_index
from tests.builders import frame
from tests.compare import to_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot", "hot", "hot", "cold", None]
    scores = [rng.choice([0.5, 0.5, -0.0, 0.0, rng.random()]) for _ in range(600)]
    return [
        (rng.choice(groups), score, key, key % 7) for key, score in enumerate(scores)
    ]


def expected_totals(rows):
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        running_totals = list(accumulate(row[3] for row in group_rows))
        yield from (
            (row[2], rank, len(group_rows), spent, running_totals[-1])
            for rank, (row, spent) in enumerate(zip(group_rows, running_totals), 1)
        )


@pytest.mark.parametrize("shuffle_partitions", [1, 37], indirect=True)
@pytest.mark.parametrize("budget", [None, 200])
def test_running_totals_are_exact_for_any_partition_count(
    spark, rows, shuffle_partitions, budget
):
    df = frame(
        spark, "grp string, score double, key bigint, cost int", rows
    ).repartition(5)
    amounts = {"rank": F.lit(1), "spent": F.col("cost")}
    budget_filter = None if budget is None else F.col("spent") <= budget
    totals = with_running_totals(
        df, ["grp"], [-F.col("score"), "key"], amounts, budget_filter
    )
    expected = sorted(
        row for row in expected_totals(rows) if budget is None or row[3] <= budget
    )
    assert (
        to_sorted_tuples(totals, "key", "rank", "rank_total", "spent", "spent_total")
        == expected
    )


def test_single_group_with_tied_scores_avoids_partition_skew(spark):
    tied_df = spark.range(40_000).withColumn("score", F.lit(0.5))
    partition_sizes = (
        with_rank(tied_df, [], ["score", "id"])
        .groupBy(F.spark_partition_id())
        .agg(F.count("rank").alias("n"))
    )
    assert partition_sizes.agg(F.max("n")).first()[0] < 40_000 * 0.35


def test_null_and_nan_keys_follow_spark_sort_order(spark):
    values = [None, float("-inf"), -1.0, 2.0, float("inf"), float("nan")]
    df = frame(
        spark, "value double, id int", [(values[i // 20], i) for i in range(120)]
    )
    assert to_sorted_tuples(with_rank(df, [], ["value", "id"]), "id", "rank") == [
        (i, i + 1) for i in range(120)
    ]


def test_rank_handles_empty_input(spark):
    assert with_rank(spark.range(0), [], ["id"]).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_binary_search_matches_numpy_searchsorted(spark, size):
    boundaries = [2, 2, 3, 5, 8, 8, 9, 11][:size]
    result_df = with_upper_bound_index(
        spark.range(13), "n", F.col("id"), constant_array(boundaries, "bigint"), size
    )
    assert [n for _, n in to_sorted_tuples(result_df)] == list(
        np.searchsorted(boundaries, range(13), side="right")
    )

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.sampling import (
    class_capped_sample,
    assign_epoch_batches,
    with_permuted_columns,
)
from lapsewatch.queries import sampling
from tests.compare import assert_same_rows, index_by_key, to_sorted_tuples

NUM_ROWS = 4000


def assert_uncorrelated(x, y):
    assert abs(np.corrcoef(x, y)[0, 1]) < 4 / math.sqrt(len(x))


def repartition_and_reorder(df):
    return df.repartition(7).sortWithinPartitions(F.desc("id"))


def test_donors_are_uniform_permutation_within_group(spark):
    df = spark.range(2 * NUM_ROWS).selectExpr(
        "id", f"IF(id < {NUM_ROWS}, 'first', NULL) AS grp"
    )
    permuted_df = with_permuted_columns(df, ["grp"], ["id"], ["id"])
    donors = [donor for _, donor in to_sorted_tuples(permuted_df, "id", "donor_id")]
    assert sorted(donors[:NUM_ROWS]) == list(range(NUM_ROWS))
    assert sorted(donors[NUM_ROWS:]) == list(range(NUM_ROWS, 2 * NUM_ROWS))
    assert_uncorrelated(range(NUM_ROWS), donors[:NUM_ROWS])
    assert_uncorrelated(donors[: NUM_ROWS - 1], donors[1:NUM_ROWS])
    assert_same_rows(
        with_permuted_columns(repartition_and_reorder(df), ["grp"], ["id"], ["id"]),
        permuted_df,
    )
    assert to_sorted_tuples(
        with_permuted_columns(df, ["grp"], ["id"], ["id"], seed=1)
    ) != to_sorted_tuples(permuted_df)


def test_epochs_are_shuffled_independently_and_only_last_batch_is_partial(spark):
    batches = assign_epoch_batches(
        spark.range(NUM_ROWS), ["id"], epochs=2, batch_size=256
    )
    epoch1_ranks, epoch2_ranks = np.array(
        [rank for *_, rank in to_sorted_tuples(batches, "epoch", "id", "shuffle_rank")]
    ).reshape(2, NUM_ROWS)
    assert sorted(epoch1_ranks) == sorted(epoch2_ranks) == list(range(1, NUM_ROWS + 1))
    assert_uncorrelated(epoch1_ranks, epoch2_ranks)
    assert_uncorrelated(epoch1_ranks, range(NUM_ROWS))
    assert_uncorrelated(epoch1_ranks[1:], epoch1_ranks[:-1])
    batch_sizes = to_sorted_tuples(
        batches.filter("epoch = 2").groupBy("batch_no").count()
    )
    assert batch_sizes == list(enumerate([256] * 15 + [160], 1))
    assert_same_rows(
        assign_epoch_batches(
            repartition_and_reorder(spark.range(NUM_ROWS)),
            ["id"],
            epochs=2,
            batch_size=256,
        ),
        batches,
    )


@pytest.mark.parametrize(
    ("positives", "negatives", "kept"),
    [
        (90, 10, (90, 10)),
        (20, 500, (20, 80)),
        (300, 500, (50, 50)),
        (300, 10, (50, 10)),
        (0, 101, (0, 100)),
    ],
)
def test_sample_sizes_are_exact(spark, positives, negatives, kept):
    df = spark.range(positives + negatives).selectExpr(
        "id", f"int(id < {positives}) AS y"
    )
    sample = class_capped_sample(df, [], ["id"], "y", max_rows=100).distinct()
    assert (
        tuple(sample.selectExpr("count_if(y = 1)", "count_if(y = 0)").first()) == kept
    )


def test_sample_is_uniform_and_independent_of_partitioning_and_other_groups(spark):
    df = spark.range(10 * NUM_ROWS).selectExpr("id", "id % 2 AS grp", "0 AS y")
    group_sample = class_capped_sample(
        df, ["grp"], ["id"], "y", max_rows=NUM_ROWS
    ).filter("grp = 0")
    assert group_sample.filter(
        f"id < {5 * NUM_ROWS}"
    ).count() / NUM_ROWS == pytest.approx(0.5, abs=2 / math.sqrt(NUM_ROWS))
    assert_same_rows(
        class_capped_sample(
            repartition_and_reorder(df.filter("grp = 0")),
            [],
            ["id"],
            "y",
            max_rows=NUM_ROWS,
        ),
        group_sample,
    )


def test_permuted_premium_matches_donor_row(spark, awkward_tables):
    rows_by_key = index_by_key(
        sampling.permute_feature(spark, awkward_tables), "policy_id", "tenure_qtr"
    )
    assert {
        (row.donor_policy_id, row.donor_tenure_qtr) for row in rows_by_key.values()
    } == set(rows_by_key)
    for row in rows_by_key.values():
        donor = rows_by_key[row.donor_policy_id, row.donor_tenure_qtr]
        assert (donor.split, donor.annual_premium) == (row.split, row.permuted_premium)

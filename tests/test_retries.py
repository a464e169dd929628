"""Check that results are unchanged when tasks fail mid-partition and are retried."""

import numpy as np
import pytest
from pyspark import TaskContext
from lapsewatch.operators.ranking import with_rank
from lapsewatch.operators.sampling import with_permuted_columns
from tests.compare import assert_same_rows


@pytest.fixture
def steady(spark):
    return spark.range(2000, numPartitions=3).selectExpr(
        "id", "double(id % 7) AS x", "int(id % 7 = id % 3) AS y"
    )


@pytest.fixture
def flaky(steady):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    return steady.mapInArrow(fail_on_first_attempt, steady.schema)


def test_ranks_and_permutations_are_deterministic_under_task_retries(steady, flaky):
    assert_same_rows(
        with_rank(flaky, [], ["x", "id"]), with_rank(steady, [], ["x", "id"])
    )
    assert_same_rows(
        with_permuted_columns(flaky, [], ["id"], ["id"]),
        with_permuted_columns(steady, [], ["id"], ["id"]),
    )

import math
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.errors import InputError, TooLargeError
from lapsewatch.operators.bounded import broadcast_if_small, collect_bounded
from lapsewatch.operators.execution import (
    cached,
    run_concurrently,
    materialize,
    repartition_for_parallelism,
)
from lapsewatch.sources import files
from tests.compare import get_query_plan, to_sorted_tuples


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "ids", max_rows=5)) == 5
    with pytest.raises(TooLargeError, match="more than 4 ids"):
        collect_bounded(spark.range(5), "ids", max_rows=4)


def test_broadcasts_only_within_row_limit(spark):
    lookup_df = spark.range(10)
    assert broadcast_if_small(lookup_df, max_rows=9) is lookup_df
    assert "BroadcastHashJoin" in get_query_plan(
        spark.range(10**9).join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        files.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        raise KeyError
    assert not df.storageLevel.useMemory


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    partitioned_df = spark.range(100, numPartitions=16)
    assert repartition_for_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        repartition_for_parallelism(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == 4
    )


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(5000).count, spark.range(2).count) == [
        5000,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_write_json_serializes_nan_and_infinity_for_spark(spark, out):
    path = files.join(out, "nested", "report.json")
    files.write_json(
        spark, path, {"values": [math.nan, math.inf, 0.1], "day": date(2008, 1, 2)}
    )
    assert files.read_json(spark, path) == {
        "values": ["NaN", "Infinity", 0.1],
        "day": "2008-01-02",
    }
    values_df = spark.read.json(path, "values array<double>", multiLine=True).select(
        F.explode("values")
    )
    assert [value for (value,) in to_sorted_tuples(values_df)] == pytest.approx(
        [0.1, math.inf, math.nan], nan_ok=True
    )


def test_read_json_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    (tmp_path / "torn.json").write_text('{"status": "fini')
    assert files.read_json(spark, str(tmp_path / "torn.json")) is None
    assert files.read_json(spark, str(tmp_path / "absent.json")) is None

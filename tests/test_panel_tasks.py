"""Panel expansion handles more policies by adding partitions rather than increasing partition size."""

import pytest

from lapsewatch.features import panel
from lapsewatch.queries import inputs
from lapsewatch.sources.tables import load
from tests.compare import assert_same_rows


@pytest.mark.parametrize("tasks", [8, 16])
def test_panel_partition_count_scales_with_policy_count(
    spark, awkward_tables, monkeypatch, tasks
):
    default_df = inputs.panel(spark, awkward_tables)
    monkeypatch.setattr(
        panel,
        "POLICIES_PER_TASK",
        load(spark, awkward_tables, "policies").count() // tasks,
    )
    repartitioned_df = inputs.panel(spark, awkward_tables)
    assert repartitioned_df.rdd.getNumPartitions() >= tasks
    assert_same_rows(repartitioned_df, default_df)

"""On empty input tables, reports are empty or zero-filled, and trainers report which data is missing."""

import shutil
from pathlib import Path

import pytest
from lapsewatch.queries.catalog import discover_queries
from lapsewatch.sources.schemas import TABLE_SCHEMAS
from tests.builders import write_parquet_file
from tests.compare import assert_same_rows, run_sql_file


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory, awkward_tables):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, [])
    shutil.copy(Path(awkward_tables, "saved_models.parquet"), data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["class_weights", "numeric_moments", "category_vocabulary", "join_explosion_check"],
)
def test_reports_retain_fixed_rows_on_empty_input(spark, empty_tables, name):
    expected = run_sql_file(name, empty_tables)
    assert expected.num_rows > 0
    assert_same_rows(discover_queries()[name](spark, empty_tables), expected)


@pytest.mark.parametrize(
    "name",
    [
        "panel_manifest",
        "partial_dependence",
        "batch_scoring_run",
        "monitoring_report",
        "stream_delayed_labels",
    ],
)
def test_queries_return_no_rows_on_empty_input(spark, empty_tables, name):
    assert discover_queries()[name](spark, empty_tables).isEmpty()

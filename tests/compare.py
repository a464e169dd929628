"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, Row

from lapsewatch.queries.catalog import load_expected_sql


def run_sql_file(name: str, data_dir: str) -> pa.Table:
    """Run the library's `<name>.sql` in DuckDB against the Parquet tables in `data_dir`."""
    return run_statement(load_expected_sql(name), data_dir)


def run_statement(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows. Doubles use a tolerance; nulls and NaNs must match exactly."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the sorted rows equal `expected`, within floating-point tolerance."""
    assert to_sorted_tuples(df) == [
        pytest.approx(row, abs=1e-9, nan_ok=True) for row in expected
    ]


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect the rows into a dict indexed by `keys`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def to_sorted_tuples(df: DataFrame, *columns: str) -> Sequence[tuple]:
    """Collect the rows as sorted tuples, selecting only `columns` if given."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def to_sorted_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dicts, sorted by the given columns."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def group_by_key(rows: Iterable[Mapping], *keys: str) -> dict:
    """Group rows by key, preserving input order within each group."""
    groups = {}
    for row in rows:
        groups.setdefault(itemgetter(*keys)(row), []).append(row)
    return groups


def assert_metrics(
    row: Row, expected: Mapping[str, float], tolerance: float = 1e-9
) -> None:
    """Assert that the metrics present in a report row match their expected values."""
    actual = {name: row[name] for name in expected if name in row}
    assert len(actual) >= 5
    assert actual == pytest.approx(
        {name: expected[name] for name in actual}, rel=0, abs=tolerance, nan_ok=True
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-11, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null().to_numpy(), expected.drop_null().to_numpy(), err_msg=name
        )

"""Size-checked collect and broadcast helpers. All collects and broadcasts should go through this module."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.errors import TooLargeError

MAX_COLLECT_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 2**20


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECT_ROWS
) -> list[dict[str, Any]]:
    """Collect all rows as dicts. Above `max_rows`, raise `TooLargeError` rather than truncate."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return table.to_pylist()


def to_local_relation(df: DataFrame, description: str) -> DataFrame:
    """Collect a small DataFrame into a local relation so that reusing it does not rescan the source."""
    return create_local_df(df.sparkSession, collect_bounded(df, description), df.schema)


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as run date or model name."""
    values = df.select(column).toDF("value").dropna().distinct()
    return sorted(
        row["value"] for row in collect_bounded(values, f"values of {column}")
    )


def local_if_small(df: DataFrame, max_rows: int = MAX_COLLECT_ROWS) -> DataFrame | None:
    """Return `df` as a local relation, or None if it exceeds the row or byte limit for broadcasting."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows or table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(table, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_COLLECT_ROWS) -> DataFrame:
    """Mark `df` for a broadcast join if its measured size is within the limits.

    A larger DataFrame is returned unchanged for a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    local_df = local_if_small(df, max_rows)
    return df if local_df is None else F.broadcast(local_df)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a small number of records, without using Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )

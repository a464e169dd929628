"""Column mapping, export and strict reading of raw policy files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.functions.numbers import finite
from lapsewatch.functions.text import parse_date, parse_number, parse_integer
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.ranking import with_rank
from lapsewatch.sources.schemas import POLICY_FIELDS, require_columns
from lapsewatch.sources.tables import is_parquet, read_table, write_table

# The column names of raw files, in file order.
RAW_COLUMN_NAMES = (
    "policy_id",
    "issue.date",
    "duration",
    "acc.death.rider",
    "gender",
    "premium.frequency",
    "risk.state",
    "underwriting.age",
    "living.place",
    "annual.premium",
    "DJIA",
    "termination.cause",
    "surrender",
    "death",
    "other",
    "allcause",
)


def to_field_name(column: str) -> str:
    """Normalize a raw or ingested column name to its policy field name."""
    return column.lower().replace(".", "_").removesuffix("_raw")


def to_raw(
    policies_df: DataFrame, order_by: Sequence[str] = ("policy_id",)
) -> DataFrame:
    """Select the policy fields under their raw names, replacing any existing ids with 1..n in `order_by` order."""
    numbered_df = with_rank(policies_df, [], order_by).withColumn(
        "policy_id", F.col("rank")
    )
    require_columns(numbered_df, POLICY_FIELDS, "the policies")
    return numbered_df.select(*POLICY_FIELDS).toDF(*RAW_COLUMN_NAMES)


def write_raw(raw_df: DataFrame, path: str) -> DataFrame:
    """Write raw policies as Parquet, or as CSV with quoted strings and NA for non-finite numbers and empty strings."""
    if is_parquet(path):
        return write_table(raw_df, path)
    cleaners = {"double": finite, "string": lambda name: F.nullif(name, F.lit(""))}
    cleaned_df = raw_df.select(
        *(
            cleaners.get(dtype, F.col)(f"`{name}`").alias(name)
            for name, dtype in raw_df.dtypes
        )
    )
    return write_table(cleaned_df, path, quote_strings=True)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a string column as `dtype`, returning null for invalid values."""
    if dtype == "string":
        return text
    if dtype == "date":
        return parse_date(text)
    return (
        parse_number(text) if dtype == "double" else parse_integer(text).try_cast(dtype)
    )


def read_policies(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a Parquet or CSV table, renaming and casting the policy fields and dropping other columns.

    A null id is filled with the row's position across the files. The job fails if that id already exists or a
    value cannot be cast; `policy_csv` reports both cases instead. `multi_line` allows line breaks in values.
    """
    raw_df = read_table(spark, path, multi_line=multi_line)
    source_columns = {
        to_field_name(column): (F.col(f"`{column}`"), dtype)
        for column, dtype in raw_df.dtypes
    }
    fields = [
        _cast_field(name, *source_columns[name]).alias(name)
        for name in POLICY_FIELDS
        if name in source_columns
    ]
    policies_df = raw_df.select(fields)
    require_columns(policies_df, ["policy_id"], path)
    if policies_df.filter("policy_id IS NULL").isEmpty():
        return policies_df
    filled_df = with_file_position(raw_df, fields).withColumns(
        {
            "id_filled": F.isnull("policy_id"),
            "policy_id": F.coalesce("policy_id", "position"),
        }
    )
    id_checks_df = filled_df.groupBy("policy_id").agg(
        F.expr("bool_or(id_filled) AND count(*) > 1 AS clashes")
    )
    collision = id_checks_df.filter("clashes").first()
    if collision:
        raise InputError(
            f"Row {collision.policy_id} of {path} has no id, and another policy already has that number."
        )
    return filled_df.select(policies_df.columns)


def with_file_position(
    scan_df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Select `columns` from a file scan, adding `file_name` and a 1-based `position` across files sorted by name."""
    order_cols = {
        "file_name": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        scan_df.select(
            *columns, *(value.alias(name) for name, value in order_cols.items())
        )
    )
    return (
        with_rank(indexed_df, [], list(order_cols))
        .withColumnRenamed("rank", "position")
        .drop("rank_total", "_block", "_row")
    )


def _cast_field(name: str, value: Column, source_type: str) -> Column:
    target_type = POLICY_FIELDS[name]
    if source_type != "string" or target_type == "string":
        return value.cast(target_type)
    parse_error = F.raise_error(
        F.format_string(f"'%s' is not a valid {target_type} for {name}.", value)
    )
    return F.when(value != "", F.coalesce(parse_field(value, target_type), parse_error))

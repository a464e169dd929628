"""Read and write tables as Parquet or CSV."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.errors import InputError
from lapsewatch.operators.bounded import collect_distinct_values
from lapsewatch.operators.execution import run_concurrently, configure_task_sizes
from lapsewatch.sources import files
from lapsewatch.sources.schemas import enforce_schema

SUCCESS_MARKER = "_SUCCESS"

# CSV dialect for all files: header row, quotes escaped by doubling, NA for null, surrounding whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, the reader defaults to the NUL character and strips it from values.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_parquet(path: str) -> bool:
    """Return whether `path` ends in .parquet (case-insensitive). All other paths are treated as CSV."""
    return path.rstrip("/").lower().endswith(".parquet")


def table_path(data_dir: str, table_name: str) -> str:
    return files.join(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load `<data_dir>/<table_name>.parquet` and enforce its declared schema.

    Also tunes the session's task sizes for the table; see `configure_task_sizes`.
    """
    path = table_path(data_dir, table_name)
    df = enforce_schema(read_table(spark, path), table_name)
    configure_task_sizes(spark, path)
    return df


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read Parquet or CSV based on the path suffix. Without a schema, CSV columns are read as strings.

    CSV files are split across tasks. With `multi_line`, quoted values may contain line breaks and each file is
    read by a single task. Directories written by Spark already have one file per task, so they always use that mode.
    """
    if not files.exists(spark, path):
        raise InputError(f"There is no table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        if is_parquet(path):
            return reader.parquet(path)
        # Fail on a mismatched header or malformed line rather than shifting values into the wrong columns.
        strict_reader = reader.options(
            **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        )
        return strict_reader.csv(
            path,
            multiLine=multi_line
            or files.exists(spark, files.join(path, SUCCESS_MARKER)),
        )
    except AnalysisException as error:
        raise InputError(
            f"The table at {path} is empty or unreadable: {error}"
        ) from error


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    quote_strings: bool = False,
) -> DataFrame:
    """Write Parquet or CSV based on the path suffix, overwriting any existing table, and read it back.

    With `quote_strings`, CSV output is unpartitioned and quotes all string values but no other types.
    """
    _check_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_parquet(path):
        writer.parquet(path)
    elif quote_strings:
        _to_csv_lines(rows).write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            path
        )
        files.change_suffix(rows.sparkSession, path, ".txt", ".csv")
    else:
        writer.options(**CSV_OPTIONS).csv(path)
    written_df = read_table(rows.sparkSession, path, rows.schema)
    return written_df.select(rows.columns) if partition_by else written_df


def write_tables(out_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently, each to `<out_dir>/<name>.parquet`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = (
        partial(write_table, df, table_path(out_dir, name))
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_jobs)))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file or a directory with a _SUCCESS marker."""
    return files.is_file(spark, path) or files.exists(
        spark, files.join(path, SUCCESS_MARKER)
    )


def quarantine_rows(
    rows: DataFrame, quarantine_dir: str, delivery_id: str | int
) -> None:
    """Write invalid rows to the delivery's quarantine partition, overwriting any previous attempt."""
    rows.write.mode("overwrite").parquet(
        files.join(quarantine_dir, f"delivery={quote(str(delivery_id), safe='')}")
    )


def overwrite_run_date_partitions(
    rows: DataFrame, path: str, run_dates: Collection[date]
) -> DataFrame:
    """Overwrite the given `as_of_date` partitions of a Parquet table and return the whole table.

    Other partitions are unchanged. A run date with no data in `rows` ends up empty.
    """
    spark = rows.sparkSession
    partition_dirs = files.list_dir(spark, path)
    rerun_dates = {
        run_date for run_date in run_dates if f"as_of_date={run_date}" in partition_dirs
    }
    if rerun_dates:
        empty_df = rows.drop("as_of_date").limit(0)
        for run_date in rerun_dates - set(collect_distinct_values(rows, "as_of_date")):
            empty_df.write.mode("overwrite").parquet(
                files.join(path, f"as_of_date={run_date}")
            )
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("as_of_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def _to_csv_lines(rows: DataFrame) -> DataFrame:
    """Format rows as CSV lines with one header per partition. Spark's CSV writer cannot quote by column type."""

    def format_field(name: str, dtype: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        quote_char = F.lit('"')
        formatted = (
            F.concat(quote_char, F.replace(text, quote_char, F.lit('""')), quote_char)
            if dtype == "string"
            else text
        )
        return F.coalesce(formatted, F.lit(CSV_OPTIONS["nullValue"]))

    header = ",".join(f'"{name}"' for name in rows.columns) + "\n"
    # The lower 33 bits of this id are the row number within the partition.
    header_prefix = F.when(
        F.monotonically_increasing_id() % 2**33 == 0, header
    ).otherwise("")
    return rows.select(
        F.concat(
            header_prefix,
            F.concat_ws(",", *(format_field(*column) for column in rows.dtypes)),
        )
    )


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but complete or partial Spark output, since overwriting deletes it all."""
    if files.exists(spark, files.join(path, SUCCESS_MARKER)):
        return
    if not all(
        name.startswith(("part-", "_", ".")) or "=" in name
        for name in files.list_dir(spark, path)
    ):
        raise InputError(
            f"{path} holds files that are not an earlier output; choose another path."
        )

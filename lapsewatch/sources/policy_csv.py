"""Ingest untrusted policy CSV line by line, quarantining malformed lines with a rejection reason.

Spark's CSV reader silently repairs malformed quoting and applies the first file's header to all files.
This module instead splits each line with a regular expression in the JVM and parses it using its own file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.bounded import broadcast_if_small
from lapsewatch.operators.ranking import with_rank
from lapsewatch.sources.policy_files import with_file_position, parse_field
from lapsewatch.sources.schemas import POLICY_FIELDS, enforce_schema
from lapsewatch.sources.tables import is_parquet, read_table

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. The quantifiers are
# possessive, so matching never backtracks or recurses, regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"

# Raw field values that are parsed as null.
_NULL_TOKENS = ("", '""', "NA", '"NA"')


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id`, `file_name` and `line_text` from CSV files or from a Parquet table of raw lines."""
    if is_parquet(path):
        return enforce_schema(read_table(spark, path), "policy_csv_lines")
    numbered_df = with_file_position(spark.read.text(path), ["value"])
    return numbered_df.selectExpr(
        "position AS line_id", "file_name", "value AS line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed policy fields. Rejected lines also have a `reason` and their raw `line_text`.

    The first line of each file is its header; the remaining non-empty lines are data lines.
    """
    data_df = (
        lines_df.join(broadcast_if_small(_parse_headers(lines_df)), "file_name")
        .filter("line_id != header_id AND line_text != ''")
        .withColumn("fields", _split_fields(F.col("line_text")))
    )
    raw_values_df = data_df.withColumn(
        "texts",
        F.transform(
            "positions", lambda position: _value(F.get("fields", position - 1))
        ),
    )
    cast_failures = [
        F.when(F.expr(f"{name} IS NULL AND texts[{index}] IS NOT NULL"), name)
        for index, (name, dtype) in enumerate(POLICY_FIELDS.items())
        if dtype != "string"
    ]
    typed_df = _with_typed_fields(raw_values_df).withColumn(
        "misfits", F.concat_ws(", ", *cast_failures)
    )
    rejection_reason = (
        F.when(
            F.col("header_lacks") != "",
            F.concat(F.lit("header lacks "), "header_lacks"),
        )
        .when(~_is_well_quoted("line_text", "fields"), "broken quoting")
        .when(
            F.size("fields") != F.col("width"),
            F.format_string("%d fields, not %d", F.size("fields"), "width"),
        )
        .when(F.col("misfits") != "", F.concat(F.lit("bad value for "), "misfits"))
    )
    return typed_df.withColumn("reason", rejection_reason).select(
        "line_id",
        "file_name",
        "reason",
        F.expr("IF(reason IS NULL, NULL, line_text) AS line_text"),
        *POLICY_FIELDS,
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_id", "line_text", "reason"
    )


def get_accepted_policies(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines, filling a missing id with the line's rank among all data lines, including rejects.

    Only line ids are ranked, and only the lines without a policy id are joined to their rank.
    """
    is_missing_id = F.expr("reason IS NULL AND policy_id IS NULL")
    ranked_df = with_rank(
        parsed_df.select("line_id", is_missing_id.alias("id_filled")), [], ["line_id"]
    )
    generated_ids_df = ranked_df.filter("id_filled").selectExpr(
        "line_id", "rank AS policy_id", "id_filled"
    )
    filled_df = (
        parsed_df.filter(is_missing_id)
        .drop("policy_id")
        .join(generated_ids_df, "line_id")
    )
    with_id_df = parsed_df.filter(
        "reason IS NULL AND policy_id IS NOT NULL"
    ).withColumn("id_filled", F.lit(False))
    return with_id_df.unionByName(filled_df).select(
        "line_id", "policy_id", "id_filled", *list(POLICY_FIELDS)[1:]
    )


def repeated_ids(policies: DataFrame) -> DataFrame:
    """Find duplicate policy ids among the accepted lines, with the number of lines whose id was generated."""
    id_counts_df = policies.groupBy("policy_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if("id_filled").alias("n_filled"),
        F.min("line_id").alias("first_line_id"),
    )
    return id_counts_df.filter("n_lines > 1")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line id, column count, policy field positions and missing fields."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("line_text", "line_id").alias("header"),
    )
    header_fields_df = headers_df.withColumn("fields", _split_fields(F.col("header")))
    normalized_names = F.transform(
        "fields", lambda field: _value(F.translate(F.lower(field), ".", "_"))
    )
    required_names = F.lit(list(POLICY_FIELDS))
    return header_fields_df.withColumn(
        "names",
        F.when(_is_well_quoted("header", "fields"), normalized_names).otherwise(
            F.array()
        ),
    ).select(
        "file_name",
        "header_id",
        F.size("names").alias("width"),
        F.transform(
            required_names, lambda name: F.array_position("names", name).cast("int")
        ).alias("positions"),
        F.array_join(F.array_except(required_names, "names"), ", ").alias(
            "header_lacks"
        ),
    )


def _with_typed_fields(lines_df: DataFrame) -> DataFrame:
    """Add the typed policy columns, parsed from the raw strings in `texts`.

    Fields of the same type share one parser expression. A separate copy per field would make the generated
    method too large to JIT-compile, and parsing more than twice as slow.
    """

    def parse_values(names: list[str], dtype: str) -> Column:
        raw_values = F.array(
            *(F.col("texts")[list(POLICY_FIELDS).index(name)] for name in names)
        )
        return F.transform(raw_values, lambda text: parse_field(text, dtype))

    fields_by_type = {
        dtype: [name for name in POLICY_FIELDS if POLICY_FIELDS[name] == dtype]
        for dtype in POLICY_FIELDS.values()
    }
    return lines_df.withColumns(
        {
            f"{dtype}_values": parse_values(names, dtype)
            for dtype, names in fields_by_type.items()
        }
    ).withColumns(
        {
            name: F.col(f"{dtype}_values")[index]
            for dtype, names in fields_by_type.items()
            for index, name in enumerate(names)
        }
    )


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping their quotes and stopping at the first field with malformed quoting."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def _is_well_quoted(line_col: str, fields_col: str) -> Column:
    return F.array_join(fields_col, ",") == F.col(line_col)


def _value(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin(*_NULL_TOKENS), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

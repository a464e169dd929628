"""Strict string parsers. Each returns null where Spark's built-in cast would be lenient or raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.domain import MISSING_CATEGORY
from lapsewatch.functions.numbers import finite

DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def category(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with `MISSING_CATEGORY`."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(MISSING_CATEGORY))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer in decimal or scientific notation, e.g. 12, 12.0 or 1.2e1."""
    truncated = text.try_cast("decimal(38, 18)").try_cast("bigint")
    # The casts silently truncate fractions; they are lossless only if the significant digits are unchanged.
    is_lossless = _significant_digits(text) == _significant_digits(
        truncated.cast("string")
    )
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.coalesce(text.try_cast("bigint"), F.when(is_lossless, truncated)),
    )


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))

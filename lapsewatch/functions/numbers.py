"""Numeric column expressions that handle null, non-finite and zero inputs."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check that a number is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def finite(value: Column | str) -> Column:
    """Cast to double, returning null for null, NaN, infinite or non-numeric values."""
    number = (F.col(value) if isinstance(value, str) else value).try_cast("double")
    return F.when(is_finite(number), number)


def is_probability(col_name: str) -> Column:
    """Check that a column is in [0, 1]. Returns false for null and NaN."""
    return holds(F.col(col_name).between(0.0, 1.0))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return holds(condition).cast("int")


def sigmoid(logit: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-logit))


def lift(rate: Column, base_rate: Column) -> Column:
    """Return the ratio of a rate to the base rate, or infinity if the base rate is 0."""
    return F.when(base_rate > 0, rate / base_rate).otherwise(math.inf)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def top_count(n: Column, percent: float) -> Column:
    """Return the row count of the top `percent` of `n` rows, rounded half to even, with a minimum of 1."""
    return F.greatest(
        F.lit(1), F.bround(n * F.lit(Decimal(str(percent)) / 100)).cast("bigint")
    )


def quantile_bucket(rank: Column, n: Column, num_buckets: int) -> Column:
    """Return the 1-based quantile bucket of a rank in 1..n. Ranks on a boundary go to the lower bucket.

    Unlike `ntile`, which assigns the remainder to the first buckets, this spreads it evenly.
    """
    bucket = integer_divide((rank - 1) * num_buckets + n - 2, n - 1)
    return F.when(rank > 1, bucket).otherwise(1).cast("int")

"""Binary search in a sorted array, as generated code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_upper_bound_index(
    rows: DataFrame, output: str, value: Column, ascending: Column, max_size: int
) -> DataFrame:
    """Add the number of elements of the array `ascending` that are at most `value`.

    Each halving is a projection of its own, so the search stays inside whole-stage code generation
    and the plan grows with the logarithm of `max_size`. A null value or array gives 0.
    """
    rows = rows.withColumns(
        {"_needle": value, "_haystack": ascending, output: F.lit(0)}
    )
    for bit in reversed(range(max_size.bit_length())):
        step = 1 << bit
        advance = f"{output} + IF(get(_haystack, {output} + {step - 1}) <= _needle, {step}, 0)"
        rows = rows.withColumn(output, F.expr(advance))
    return rows.drop("_needle", "_haystack")

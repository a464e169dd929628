"""Lightweight monthly profiling of the payment ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import category

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
MEDIAN_ACCURACY = 1_000


def approx_ledger_profile(payments_df: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct entries, policies and median amount per month and entry type.

    Far more rows than distinct entries suggests a file was loaded twice. Only sketches are shuffled, never raw rows.
    """

    def estimate_distinct_count(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col_name, HLL_PRECISION_BITS))

    month_start = F.trunc("entry_date", "month").alias("month_start")
    return payments_df.groupBy(
        month_start, category("entry_type").alias("entry_type")
    ).agg(
        F.count("*").alias("n_rows"),
        F.least(estimate_distinct_count("payment_id"), F.count("*")).alias("n_entries"),
        estimate_distinct_count("policy_id").alias("n_policies"),
        F.percentile_approx("amount_cents", 0.5, MEDIAN_ACCURACY).alias("median_cents"),
    )

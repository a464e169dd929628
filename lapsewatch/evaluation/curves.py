"""Source tables for the evaluation charts: deciles, lift, precision-recall and calibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.evaluation.metrics import (
    TOP_PERCENT,
    rank_by_score,
    score_histogram,
    cumulative_score_counts,
    top_by_score,
)
from lapsewatch.functions.numbers import lift, quantile_bucket
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.selection import quantile_positions, aggregate_rank_ranges

NUM_DECILES = 10


def select_top_percent(
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    percent: float = TOP_PERCENT,
) -> DataFrame:
    """Return the highest-scoring `percent` of each group, with no cap on the row count."""
    top_df = top_by_score(scored_df, by, keys, percent)
    return top_df.select(
        *by, *keys, F.col("rank").alias("score_rank"), "y_prob", "y_true"
    )


def assign_score_deciles(
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    num_buckets: int = NUM_DECILES,
) -> DataFrame:
    """Add each row's `score_rank` and its bucket as `decile_no` and `decile`; 'D1' is the riskiest."""
    return (
        rank_by_score(scored_df, by, keys)
        .withColumnRenamed("rank", "score_rank")
        .withColumn(
            "decile_no",
            quantile_bucket(F.col("score_rank"), F.col("rank_total"), num_buckets),
        )
        .withColumn("decile", _decile_label())
        .drop("rank_total")
    )


def lift_table(
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    num_buckets: int = NUM_DECILES,
) -> DataFrame:
    """Compute the non-cumulative event rate and lift for each non-empty score bucket."""
    rank_ranges_df = aggregate_rank_ranges(
        scored_df,
        by,
        -F.col("y_prob"),
        quantile_positions(num_buckets),
        keys,
        {"positives": F.col("y_true")},
    )
    counts_df = rank_ranges_df.groupBy(
        *by, _bucket_for_rank_range(num_buckets).alias("decile_no")
    ).agg(F.sum("n").alias("n_rows"), F.sum("positives").alias("positives"))
    group_window = Window.partitionBy(*by)
    event_rate = F.expr("positives / n_rows")
    base_rate = F.sum("positives").over(group_window) / F.sum("n_rows").over(
        group_window
    )
    return counts_df.select(
        *by,
        "decile_no",
        _decile_label().alias("decile"),
        "n_rows",
        event_rate.alias("event_rate"),
        lift(event_rate, base_rate).alias("lift"),
    )


def pr_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every distinct score.

    Points are numbered by descending score. Point 0 is the endpoint with precision 1 and recall 0.
    """
    return pr_curve_from_histogram(materialize(score_histogram(scored_df, by)), by)


def pr_curve_from_histogram(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `pr_curve` from a materialized `score_histogram`."""
    point = F.expr(
        "struct(step_no AS point_no, y_prob AS threshold, caught / reached AS precision_at,"
        " coalesce(try_divide(caught, caught_total), 1D) AS recall_at)"
    )
    end_point = F.expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 1D AS precision_at, 0D AS recall_at)"
    )
    points = F.when(F.col("step_no") == 1, F.array(end_point, point)).otherwise(
        F.array(point)
    )
    return cumulative_score_counts(histogram_df, by).select(*by, F.inline(points))


def calibration_table(
    scored_df: DataFrame, by: Sequence[str], bins: int = NUM_DECILES
) -> DataFrame:
    """Compute the mean score and event rate for each score-quantile bin.

    Edge j is the score at ascending position floor((n - 1) * j / bins), and a score's `bin_no` is the
    number of edges strictly below it, so tied scores share a bin and empty bins are omitted. `bin_no` is
    derived from the count of lower-scoring rows, so the edge values are never looked up.
    """
    return calibration_from_histogram(
        scored_df.withColumns({"n": F.lit(1), "positives": F.col("y_true")}), by, bins
    )


def calibration_from_histogram(
    histogram_df: DataFrame, by: Sequence[str], bins: int = NUM_DECILES
) -> DataFrame:
    """Compute `calibration_table` from a materialized `score_histogram`."""
    sum_exprs = {
        "n": F.col("n"),
        "positives": F.col("positives"),
        "score_sum": F.expr("n * y_prob"),
    }
    rank_ranges_df = aggregate_rank_ranges(
        histogram_df, by, F.col("y_prob"), quantile_positions(bins), amounts=sum_exprs
    )
    return rank_ranges_df.groupBy(
        *by, (_bucket_for_rank_range(bins) - 1).alias("bin_no")
    ).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(score_sum) / sum(n) AS mean_score"),
        F.expr("sum(positives) / sum(n) AS event_rate"),
    )


def _bucket_for_rank_range(num_buckets: int) -> Column:
    return quantile_bucket(F.col("below") + 1, F.col("total"), num_buckets)


def _decile_label() -> Column:
    return F.concat(F.lit("D"), F.col("decile_no"))

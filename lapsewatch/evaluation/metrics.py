"""Exact ranking and accuracy metrics per group.

Scores are never binned, and no group's rows are sorted in a single task. PR-AUC is average precision
(the step-wise sum over distinct scores), not the trapezoidal area that MLlib reports. `keys` identify a row
within its group and break ties in rankings.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import GROUP_KEY_COL, group_key
from lapsewatch.functions.numbers import lift, top_count
from lapsewatch.operators.bounded import broadcast_if_small, local_if_small
from lapsewatch.operators.execution import cached, materialize
from lapsewatch.operators.ranking import with_running_totals, with_rank
from lapsewatch.operators.selection import (
    rank_within_buckets,
    aggregate_rank_ranges,
    top_n_per_group,
    value_at,
)

TOP_PERCENT = 10

REPORT_SCHEMA = (
    "n bigint, base_rate double, pr_auc double, roc_auc double, brier double, "
    "precision_at_10 double, top_decile_rate double, lift_at_decile double"
)
CURVE_METRICS = ("n", "base_rate", "pr_auc", "roc_auc", "brier")
HEADLINE_METRICS = (*CURVE_METRICS, "lift_at_decile")


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score in [0, 1]."""
    return scored_df.filter("y_true IN (0, 1) AND y_prob >= 0 AND y_prob <= 1")


def rank_by_score(
    scored_df: DataFrame, by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add `rank` by descending score, and the group's size as `rank_total`."""
    return with_rank(scored_df, by, [-F.col("y_prob"), *keys])


def top_by_score(
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    percent: float = TOP_PERCENT,
) -> DataFrame:
    """Return the highest-scoring `percent` of each group with a `rank` column and no cap on the row count."""
    return top_n_per_group(
        scored_df, by, -F.col("y_prob"), keys, top_count(F.col("total"), percent)
    )


def classification_report(
    scored_df: DataFrame, by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute row count, base rate, PR-AUC, ROC-AUC, Brier score and top-decile precision and lift per non-empty group.

    All metrics are derived from the running totals of one score histogram. The input is rescanned only if the
    top-decile cutoff falls inside a tie containing both classes, and then only the tied rows are ranked by key.
    """
    top_k = top_count(F.col("reached_total"), TOP_PERCENT)
    rows_above = F.expr("reached - n")
    num_selected = F.least(F.greatest(top_k - rows_above, F.lit(0)), "n")
    needs_tiebreak = num_selected.between(1, F.col("n") - 1) & F.col(
        "positives"
    ).between(1, F.col("n") - 1)
    with cached(score_histogram(scored_df, by)) as histogram_df:
        report_df = _materialize_metrics(
            histogram_df,
            by,
            F.sum(
                F.when(~needs_tiebreak, F.least(num_selected, "positives")).otherwise(0)
            ).alias("hits"),
            F.max(F.when(needs_tiebreak, F.col("y_prob"))).alias("y_prob"),
            F.max(F.when(needs_tiebreak, F.col("n"))).alias("tied"),
            F.max(F.when(needs_tiebreak, num_selected)).alias("taken"),
        )
    ties_df = report_df.filter("taken IS NOT NULL")
    if not ties_df.isEmpty():
        report_df = _add_tied_positives(report_df, ties_df, scored_df, by, keys)
    top_decile_rate = F.col("hits") / top_count(F.col("n"), TOP_PERCENT)
    return report_df.select(
        *by,
        *CURVE_METRICS,
        top_decile_rate.alias(f"precision_at_{TOP_PERCENT}"),
        top_decile_rate.alias("top_decile_rate"),
        lift(top_decile_rate, F.col("base_rate")).alias("lift_at_decile"),
    )


def curve_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `classification_report` metrics that need no tie-breaking keys, in one scan of `scored_df`."""
    with cached(score_histogram(scored_df, by)) as histogram_df:
        return _materialize_metrics(histogram_df, by)


def metrics_from_histogram(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `curve_metrics` from a materialized `score_histogram`."""
    return _aggregate_curve_metrics(cumulative_score_counts(histogram_df, by), by)


def score_histogram(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows (`n`) and `positives` per group and distinct score."""
    return scored_df.groupBy(*by, "y_prob").agg(
        F.expr("count(*) AS n"), F.expr("sum(y_true) AS positives")
    )


def cumulative_score_counts(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add running totals by descending score to a materialized or cached `score_histogram`.

    `step_no` numbers the distinct scores. `reached` and `caught` count the rows and positives at or above
    each score; `reached_total` and `caught_total` are the corresponding group totals.
    """
    sum_exprs = {
        "step_no": F.lit(1),
        "reached": F.col("n"),
        "caught": F.col("positives"),
    }
    return with_running_totals(histogram_df, by, [-F.col("y_prob")], sum_exprs)


def precision_at_k(
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    percents: Sequence[float] = (1, 5, 10),
) -> DataFrame:
    """Compute precision, capture rate (recall) and lift for the top `percents` of each group."""
    k_by_percent = {percent: top_count(F.col("total"), percent) for percent in percents}
    cutoff_positions = [k - 1 for k in k_by_percent.values()]
    rank_ranges_df = aggregate_rank_ranges(
        scored_df,
        by,
        -F.col("y_prob"),
        cutoff_positions,
        keys,
        {"positives": F.col("y_true")},
    )
    k_structs = (
        F.struct(F.lit(percent).alias("k_percent"), k.alias("k"))
        for percent, k in k_by_percent.items()
    )
    precision = F.expr("hits / k")
    return (
        rank_ranges_df.select("*", F.inline(F.array(*k_structs)))
        .groupBy(*by, "total", "k_percent", "k")
        .agg(
            F.expr("sum(IF(upto <= k, positives, 0)) AS hits"),
            F.expr("sum(positives) AS positives"),
            (-value_at(F.col("k") - 1)).alias("cutoff_score"),
        )
        .select(
            *by,
            "k_percent",
            "k",
            "hits",
            "cutoff_score",
            precision.alias("precision_at_k"),
            F.try_divide("hits", "positives").alias("capture_rate"),
            lift(precision, F.expr("positives / total")).alias("lift"),
        )
    )


def _materialize_metrics(
    histogram_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Eagerly compute one row of metrics per group so that the histogram can be unpersisted."""
    metrics_df = _aggregate_curve_metrics(
        cumulative_score_counts(histogram_df, by), by, *extra_aggs
    )
    return local_if_small(metrics_df) or materialize(metrics_df)


def _aggregate_curve_metrics(
    cumulative_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    # Multiply counts as doubles: with billions of rows, the products would overflow a 64-bit integer.
    concordant_pairs = F.expr("sum((n - positives) * (caught - positives / 2))")
    total_pairs = F.expr("double(sum(positives)) * sum(n - positives)")
    metrics_df = cumulative_df.groupBy(*by).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(positives) / sum(n) AS base_rate"),
        F.expr(
            "sum(positives * (caught / reached)) / greatest(sum(positives), 1) AS pr_auc"
        ),
        F.coalesce(F.try_divide(concordant_pairs, total_pairs), F.lit(math.nan)).alias(
            "roc_auc"
        ),
        F.expr(
            "sum(positives * (1 - y_prob) * (1 - y_prob) + (n - positives) * y_prob * y_prob) / sum(n) AS brier"
        ),
        *extra_aggs,
    )
    return metrics_df.filter("n > 0")


def _add_tied_positives(
    report_df: DataFrame,
    ties_df: DataFrame,
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Rank each group's rows tied at `y_prob` by key and add the positives among the first `taken` to `hits`."""
    join_key = group_key([*by, "y_prob"])
    tied_rows_df = scored_df.select(*by, *keys, "y_true", join_key).join(
        broadcast_if_small(ties_df.select(join_key, "taken")), GROUP_KEY_COL
    )
    selected_df = rank_within_buckets(
        tied_rows_df.drop(GROUP_KEY_COL), by, keys, ties_df.selectExpr("tied AS n")
    ).filter("rank <= taken")
    tied_positives_df = selected_df.groupBy(group_key(by)).agg(
        F.sum("y_true").alias("found")
    )
    joined_df = report_df.select("*", group_key(by)).join(
        broadcast_if_small(tied_positives_df), GROUP_KEY_COL, "left"
    )
    return joined_df.withColumn("hits", F.expr("hits + coalesce(found, 0)"))

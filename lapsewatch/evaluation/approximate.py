"""Approximate PR-AUC and ROC-AUC from a fixed-size histogram, without sorting or shuffling the scored rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import GROUP_KEY_COL, constant_array, group_key
from lapsewatch.operators.bounded import MAX_BROADCAST_BYTES, broadcast_if_small
from lapsewatch.operators.search import with_upper_bound_index

DEFAULT_NUM_CUTS = 4095
SKETCH_ACCURACY_PER_CUT = 12

# Widen the ROC-AUC bounds by this much so that they hold despite floating-point error in the sums.
ROUNDING_TOLERANCE = 1e-13


def approx_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str], num_cuts: int = DEFAULT_NUM_CUTS
) -> DataFrame:
    """Estimate PR-AUC and ROC-AUC per group, with lower and upper bounds on the exact ROC-AUC.

    Scores are binned at quantiles of the group's positives. A score equal to a cut point gets its own
    bin, where ties are handled exactly. Ordering is lost only within the bins between cut points, each of
    which holds about 1 / `num_cuts` of the positives regardless of the distribution. The error is therefore
    at most about 1 / (2 * num_cuts) for ROC-AUC and (1 + ln(num_cuts)) / num_cuts for PR-AUC.
    """
    keyed_df = scored_df.select("*", group_key(by))
    quantiles = constant_array(
        [(i + 1) / (num_cuts + 1) for i in range(num_cuts)], "double"
    )
    cut_points = F.percentile_approx(
        "y_prob", quantiles, num_cuts * SKETCH_ACCURACY_PER_CUT
    )
    cuts_df = (
        keyed_df.filter("y_true = 1")
        .groupBy(GROUP_KEY_COL)
        .agg(F.array_distinct(cut_points).alias("_cuts"))
    )
    with_cuts_df = keyed_df.join(
        broadcast_if_small(cuts_df, MAX_BROADCAST_BYTES // (8 * num_cuts)),
        GROUP_KEY_COL,
        "left",
    )
    bins_df = (
        with_upper_bound_index(
            with_cuts_df, "_passed", F.col("y_prob"), F.col("_cuts"), num_cuts
        )
        .groupBy(
            *by,
            "_passed",
            F.expr("y_prob <=> get(_cuts, _passed - 1)").alias("_on_cut"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(y_true) AS positives"),
            F.expr("min(y_prob) = max(y_prob) AS tied"),
        )
    )
    # Each group now has at most 2 * num_cuts + 1 rows, so the window partitions are small.
    desc_window = Window.partitionBy(*by).orderBy(F.desc("_passed"), "_on_cut")
    cumulative_df = bins_df.withColumns(
        {
            "reached": F.sum("n").over(desc_window),
            "caught": F.sum("positives").over(desc_window),
        }
    )
    # Where ordering within a bin is lost, use the precision at its middle positive for all of its positives.
    precision_sql = "IF(tied, caught / reached, (caught - (positives - 1) / 2) / (reached - (n - 1) / 2))"
    totals_df = cumulative_df.groupBy(*by).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(positives) AS positives"),
        F.expr(f"sum(positives * {precision_sql}) AS precision_sum"),
        F.expr("sum((n - positives) * (caught - positives / 2)) AS ordered_pairs"),
        F.expr("sum(IF(tied, 0, (n - positives) * (positives / 2))) AS doubt"),
    )

    def pair_fraction(count_sql: str) -> Column:
        return F.coalesce(F.expr(f"try_divide({count_sql}, pairs)"), F.lit(math.nan))

    return (
        totals_df.filter("n > 0")
        .withColumn("pairs", F.expr("double(positives) * (n - positives)"))
        .select(
            *by,
            "n",
            "positives",
            F.expr("precision_sum / greatest(positives, 1) AS pr_auc"),
            pair_fraction("ordered_pairs").alias("roc_auc"),
            pair_fraction(
                f"greatest(ordered_pairs - doubt - {ROUNDING_TOLERANCE} * pairs, 0)"
            ).alias("roc_auc_low"),
            pair_fraction(
                f"least(ordered_pairs + doubt + {ROUNDING_TOLERANCE} * pairs, pairs)"
            ).alias("roc_auc_high"),
        )
    )

"""Compare metrics between models, or for one model across customer segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.metrics import (
    classification_report,
    curve_metrics,
    top_by_score,
)
from lapsewatch.functions.arrays import GROUP_KEY_COL, group_key
from lapsewatch.functions.numbers import finite
from lapsewatch.functions.text import category
from lapsewatch.operators.execution import run_concurrently, materialize
from lapsewatch.operators.ranking import with_running_totals

SEGMENT_COLUMNS = ("gender", "underwriting_age", "living_place")

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964


def compare_models(
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    baseline: str,
    challenger: str,
) -> DataFrame:
    """Compute challenger-minus-baseline metric differences on cases that both scored with the same label.

    Also counts the cases in both models' top deciles and the positives in each model's top decile.
    A difference is null if the metric is undefined for either model.
    """

    def metric_diff(metric: str) -> Column:
        return finite(
            _value_for_model(challenger, metric) - _value_for_model(baseline, metric)
        )

    def count_hits(model: str) -> Column:
        return F.coalesce(F.sum(f"`{model}`"), F.lit(0)).alias(f"{model}_hits")

    models = (baseline, challenger)
    common_df = _filter_common_cases(scored_df, [*by, *keys], models)
    model_group_cols = ["model_name", *by]
    report_df, top_decile_df = run_concurrently(
        scored_df.sparkSession,
        lambda: classification_report(common_df, model_group_cols, keys),
        lambda: top_by_score(common_df, model_group_cols, keys),
    )
    diffs_df = report_df.groupBy(*by).agg(
        F.max("n").alias("n"),
        metric_diff("pr_auc").alias("pr_auc_gap"),
        metric_diff("roc_auc").alias("roc_auc_gap"),
        metric_diff("brier").alias("brier_gap"),
        metric_diff("lift_at_decile").alias("lift_gap"),
    )
    overlap_df = (
        top_decile_df.groupBy(*by, *keys)
        .agg(
            F.count("*").alias("_lists"),
            *(_value_for_model(model, "y_true").alias(model) for model in models),
        )
        .groupBy(group_key(by))
        .agg(
            F.count_if(F.col("_lists") == 2).alias("shared_top"),
            *map(count_hits, models),
        )
    )
    return (
        diffs_df.select("*", group_key(by))
        .join(overlap_df, GROUP_KEY_COL)
        .drop(GROUP_KEY_COL)
    )


def roc_auc_diff_interval(
    scored_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    baseline: str,
    challenger: str,
) -> DataFrame:
    """Compute the challenger-minus-baseline ROC-AUC difference, its standard error and 95% confidence interval.

    Events are rare, so a small difference may be noise. This applies the paired test of DeLong et al. (1988)
    to the cases that both models scored, estimating the variance from per-case differences in placement
    values. Cases are assumed independent. Groups with fewer than two cases of either class are omitted.
    """
    placements_df = _with_placement_values(
        _filter_common_cases(scored_df, [*by, *keys], (baseline, challenger)),
        ["model_name", *by],
        keys,
    )
    placement_diff = _value_for_model(challenger, "placement") - _value_for_model(
        baseline, "placement"
    )
    return (
        placements_df.groupBy(*by, *keys, "y_true")
        .agg(placement_diff.alias("lead"))
        .groupBy(*by)
        .agg(
            F.expr("count_if(y_true = 1) AS positives"),
            F.expr("count_if(y_true = 0) AS negatives"),
            F.expr("avg(lead) FILTER (WHERE y_true = 1) AS roc_auc_gap"),
            F.expr("var_samp(lead) FILTER (WHERE y_true = 1) AS among_positives"),
            F.expr("var_samp(lead) FILTER (WHERE y_true = 0) AS among_negatives"),
        )
        .filter("positives > 1 AND negatives > 1")
        .withColumn(
            "std_error",
            F.expr("sqrt(among_positives / positives + among_negatives / negatives)"),
        )
        .selectExpr(
            *by,
            "positives",
            "negatives",
            "roc_auc_gap",
            "std_error",
            f"roc_auc_gap - {Z_95} * std_error AS gap_low",
            f"roc_auc_gap + {Z_95} * std_error AS gap_high",
        )
    )


def segment_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute fairness metrics per `feature` and `category`, assuming the overall top decile is contacted."""
    segmented_df = scored_df.select(
        *keys,
        "y_true",
        "y_prob",
        *(category(name).alias(name) for name in segment_cols),
    )
    materialized_df = materialize(segmented_df)
    by = ["feature", "category"]

    def unpivot_segments(df: DataFrame) -> DataFrame:
        return df.unpivot(["y_true", "y_prob"], list(segment_cols), *by)

    metrics_df, top_decile_df = run_concurrently(
        scored_df.sparkSession,
        lambda: curve_metrics(unpivot_segments(materialized_df), by),
        lambda: top_by_score(materialized_df, [], keys),
    )
    stats_df = (
        unpivot_segments(materialized_df)
        .groupBy(by)
        .agg(F.avg("y_prob").alias("mean_score"), F.sum("y_true").alias("events"))
    )
    contacts_df = (
        unpivot_segments(top_decile_df)
        .groupBy(by)
        .agg(F.count("*").alias("contacts"), F.sum("y_true").alias("hits"))
    )
    return (
        metrics_df.join(stats_df, by)
        .join(contacts_df, by, "left")
        .selectExpr(
            *by,
            "n",
            "base_rate AS event_rate",
            "mean_score",
            "roc_auc",
            "coalesce(contacts, 0) / n AS contact_rate",
            "try_divide(coalesce(hits, 0), events) AS capture_rate",
        )
    )


def _value_for_model(model: str, value_col: str) -> Column:
    """Return an aggregate expression that selects `value_col` for `model`. Assumes one row per model."""
    return F.max(F.when(F.col("model_name") == model, F.col(value_col)))


def _filter_common_cases(
    scored_df: DataFrame, case_key: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Return the scores of `models` for cases that all of them scored with the same label, materialized for reuse."""
    id_cols = [*case_key, "y_true"]
    model_cols = [f"`{model}`" for model in models]
    pivoted_df = scored_df.groupBy(id_cols).agg(
        *(_value_for_model(model, "y_prob").alias(model) for model in models)
    )
    return materialize(pivoted_df.dropna(subset=model_cols)).unpivot(
        id_cols, model_cols, "model_name", "y_prob"
    )


def _with_placement_values(
    scored_df: DataFrame, by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add `placement`: the fraction of the opposite class that a case is correctly ranked against (ties count half).

    Half of each score's class counts is added to the running totals before its cases and half after. This
    avoids joining the totals back on the score, which would skew all rows of a large tie into one task.
    """
    half_counts_df = (
        scored_df.groupBy(*by, "y_prob")
        .agg(
            F.expr("count_if(y_true = 1) / 2 AS half_positives"),
            F.expr("count_if(y_true = 0) / 2 AS half_negatives"),
        )
        .transform(materialize)
        .withColumn("side", F.explode(F.lit([-1, 1])))
    )
    combined_df = scored_df.withColumn("side", F.lit(0)).unionByName(
        half_counts_df, allowMissingColumns=True
    )
    sum_exprs = {
        name: F.coalesce(f"half_{name}", F.lit(0.0))
        for name in ("positives", "negatives")
    }
    cumulative_df = with_running_totals(
        combined_df, by, ["y_prob", "side", *keys], sum_exprs
    ).filter("side = 0")
    placement_sql = "IF(y_true = 1, try_divide(negatives, negatives_total), 1 - try_divide(positives, positives_total))"
    return cumulative_df.select(
        *scored_df.columns, F.expr(placement_sql).alias("placement")
    )

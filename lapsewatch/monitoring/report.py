"""Monitoring report with one row of metrics and triggered alerts per scoring run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import CENSOR_DATE, RUN_KEY
from lapsewatch.evaluation.metrics import classification_report
from lapsewatch.features.records import (
    get_latest_scores,
    get_latest_snapshots,
    is_scorable,
    snapshot_rule_violations,
    get_effective_terminations,
)
from lapsewatch.functions.arrays import matching_condition_names
from lapsewatch.monitoring.drift import compute_feature_psi, score_drift
from lapsewatch.monitoring.runs import (
    get_due_runs,
    label_matured_cohorts,
    reconcile_scores,
    summarize_run_completeness,
)
from lapsewatch.operators.bounded import to_local_relation
from lapsewatch.operators.execution import run_concurrently, materialize

_SNAPSHOT_COLUMNS = (
    "policy_id",
    "as_of_date",
    "policy_status",
    "issue_date",
    "tenure_qtr",
    "annual_premium",
    "premium_usd",
    "paid_to_date",
)


@dataclass(frozen=True)
class AlertThresholds:
    min_completeness: float = 0.98
    max_feature_psi: float = 0.1
    max_score_psi: float = 0.1


def monitoring_report(
    score_log_df: DataFrame,
    snapshots_df: DataFrame,
    notices_df: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
    observed_until: date = CENSOR_DATE,
) -> DataFrame:
    """Report completeness, exceptions, drift and matured-cohort performance per model and run date. Nulls never trigger alerts."""
    spark = score_log_df.sparkSession
    scores_df, latest_snapshots_df, due_runs_df = run_concurrently(
        spark,
        lambda: materialize(
            get_latest_scores(score_log_df).select(*RUN_KEY, "policy_id", "lapse_risk")
        ),
        lambda: materialize(
            get_latest_snapshots(snapshots_df).select(*_SNAPSHOT_COLUMNS)
        ),
        lambda: get_due_runs(score_log_df, snapshots_df),
    )
    cohorts_df = label_matured_cohorts(
        scores_df, get_effective_terminations(notices_df), observed_until
    )
    score_drift_df, feature_psi_df, completeness_df, performance_df = run_concurrently(
        spark,
        lambda: to_local_relation(score_drift(scores_df), "runs"),
        lambda: to_local_relation(
            compute_feature_psi(latest_snapshots_df.filter(is_scorable())), "runs"
        ),
        lambda: to_local_relation(
            summarize_run_completeness(
                reconcile_scores(scores_df, latest_snapshots_df, due_runs_df),
                due_runs_df,
            ),
            "runs",
        ),
        lambda: classification_report(cohorts_df, RUN_KEY, ["policy_id"]),
    )
    # An exception is open if and only if the latest snapshot violates its rule.
    open_exceptions = F.sum(
        F.size(matching_condition_names(snapshot_rule_violations()))
    ).alias("open_exceptions")
    alert_conditions = {
        "incomplete": F.col("completeness") < thresholds.min_completeness,
        "feature_drift": F.col("max_feature_psi") > thresholds.max_feature_psi,
        "score_drift": F.col("score_psi") > thresholds.max_score_psi,
    }
    return (
        score_drift_df.join(completeness_df, list(RUN_KEY), "left")
        .join(performance_df, list(RUN_KEY), "left")
        .join(
            feature_psi_df.groupBy("as_of_date").agg(
                F.max("psi").alias("max_feature_psi")
            ),
            "as_of_date",
            "left",
        )
        .join(
            latest_snapshots_df.groupBy("as_of_date").agg(open_exceptions),
            "as_of_date",
            "left",
        )
        .fillna(0, "open_exceptions")
        .select(
            *RUN_KEY,
            "delivered",
            "completeness",
            "open_exceptions",
            "max_feature_psi",
            "mean_score",
            "score_psi",
            "pr_auc",
            "brier",
            "lift_at_decile",
            matching_condition_names(alert_conditions).alias("alerts"),
        )
    )

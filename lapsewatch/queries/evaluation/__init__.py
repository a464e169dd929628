"""Performance and calibration queries for holdout predictions and saved models."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import BASELINE_MODEL, DEFAULT_TARGET, NETWORK_MODEL, PANEL_KEY
from lapsewatch.evaluation import approximate, comparison, curves, metrics
from lapsewatch.plans import validation
from lapsewatch.queries import inputs

_GROUP_KEYS = ("model_name", "split")
_CASE_KEYS = ("case_id",)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PR-AUC, ROC-AUC, Brier score, and top-decile precision and lift per model and split."""
    return metrics.classification_report(
        inputs.load_holdout_predictions(spark, data_dir), _GROUP_KEYS, _CASE_KEYS
    )


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, captured events and lift when the top 1, 5 or 10 percent of cases are contacted."""
    return metrics.precision_at_k(
        inputs.load_holdout_predictions(spark, data_dir), _GROUP_KEYS, _CASE_KEYS
    )


def top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of cases by score per model and split."""
    return curves.select_top_percent(
        inputs.load_holdout_predictions(spark, data_dir), _GROUP_KEYS, _CASE_KEYS
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's exact risk rank and decile."""
    return curves.assign_score_deciles(
        inputs.load_holdout_predictions(spark, data_dir).drop("y_true"),
        _GROUP_KEYS,
        _CASE_KEYS,
    )


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event rate and lift in each score decile per model and split."""
    return curves.lift_table(
        inputs.load_holdout_predictions(spark, data_dir), _GROUP_KEYS, _CASE_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score per model and split."""
    return curves.pr_curve(
        inputs.load_holdout_predictions(spark, data_dir), _GROUP_KEYS
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed event rate in ten score-quantile bins per model and split."""
    return curves.calibration_table(
        inputs.load_holdout_predictions(spark, data_dir), _GROUP_KEYS
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the network and baseline on the same cases by metric differences and top-decile overlap."""
    return comparison.compare_models(
        inputs.load_holdout_predictions(spark, data_dir),
        ["split"],
        _CASE_KEYS,
        "logreg",
        "network",
    )


def roc_auc_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC-AUC difference between network and baseline, with a 95% confidence interval for significance."""
    return comparison.roc_auc_diff_interval(
        inputs.load_holdout_predictions(spark, data_dir),
        ["split"],
        _CASE_KEYS,
        "logreg",
        "network",
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PR-AUC and ROC-AUC within known error bounds, without ranking the cases."""
    return approximate.approx_ranking_metrics(
        inputs.load_holdout_predictions(spark, data_dir), _GROUP_KEYS
    )


def temperature_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply temperature scaling to each model, with and without a bias term, and report the improvement on test."""
    return validation.calibrate_by_temperature(
        inputs.load_holdout_predictions(spark, data_dir),
        inputs.resolve_output_dir(spark, out_dir),
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the test cases with scores calibrated by isotonic regression fitted on the validation split."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    return validation.calibrate_isotonically(
        inputs.load_holdout_predictions(spark, data_dir), output_dir
    ).drop("split")


def compare_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the saved baseline and network on the validation and test splits, and write the tables for plotting."""
    models = inputs.saved_models(spark, data_dir, BASELINE_MODEL, NETWORK_MODEL)
    holdout_df = inputs.panel(spark, data_dir, "val", "test")
    return validation.compare_models(
        holdout_df, models, inputs.resolve_output_dir(spark, out_dir)
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the saved network's scores, discrimination and contact rates by gender, age band and region."""
    scored = inputs.load_saved_model(spark, data_dir).score(
        inputs.panel(spark, data_dir, "test")
    )
    return comparison.segment_metrics(
        scored.withColumnRenamed(DEFAULT_TARGET, "y_true"), PANEL_KEY
    )

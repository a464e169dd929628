"""Validate and calibrate saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import DEFAULT_TARGET, PANEL_KEY
from lapsewatch.evaluation.curves import (
    calibration_table,
    calibration_from_histogram,
    pr_curve_from_histogram,
    lift_table,
)
from lapsewatch.evaluation.metrics import metrics_from_histogram, score_histogram
from lapsewatch.features.panel import filter_splits
from lapsewatch.models.isotonic import apply_isotonic, fit_isotonic
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.models.scoring import predictions
from lapsewatch.models.store import Registry
from lapsewatch.models.temperature import fit_temperatures, build_temperature_report
from lapsewatch.operators.bounded import create_local_df
from lapsewatch.operators.execution import run_concurrently, materialize
from lapsewatch.sources.tables import table_path, write_table, write_tables

SCORE_TOLERANCE = 1e-12

_PUBLICATION_SCHEMA = (
    "model_name string, model_version string, feature_version string, input_width int, layer_sizes array<int>, "
    "n_parameters bigint, n_scored bigint, mean_score double, n_changed bigint"
)


def write_test_predictions(
    panel: DataFrame, model: RiskModel, out_path: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Write the key, label and score of every test row."""
    scored = predictions(
        filter_splits(panel, "test"), {model.name: model}, target, PANEL_KEY
    )
    return write_table(scored.drop("model_name"), out_path)


def compare_models(
    panel: DataFrame,
    models: Sequence[RiskModel],
    out_dir: str,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Write metrics, precision-recall curves, lift and calibration per model for 'val' and 'test'."""
    group_cols = ["model_name", "split"]
    models_by_name = {model.name: model for model in models}
    scored = materialize(
        predictions(
            filter_splits(panel, "val", "test"),
            models_by_name,
            target,
            [*PANEL_KEY, "split"],
        )
    )
    histogram = materialize(score_histogram(scored, group_cols))
    return run_concurrently(
        panel.sparkSession,
        lambda: write_table(
            metrics_from_histogram(histogram, group_cols),
            table_path(out_dir, "metrics"),
        ),
        lambda: write_table(
            lift_table(scored, group_cols, PANEL_KEY), table_path(out_dir, "lift")
        ),
        lambda: write_table(
            pr_curve_from_histogram(histogram, group_cols),
            table_path(out_dir, "pr_curves"),
        ),
        lambda: write_table(
            calibration_from_histogram(histogram, group_cols),
            table_path(out_dir, "calibration"),
        ),
    )[0]


def publish_and_verify(
    models: Sequence[RiskModel], registry: Registry, df: DataFrame
) -> DataFrame:
    """Publish each model, summarize the reloaded copy, and count the rows of `df` that it scores differently.

    Features missing from `df` are treated as null. All models are checked in a single scan.
    """
    checks = []
    for i, original in enumerate(models):
        reloaded = registry.publish(original)
        df = df.withColumns(
            {
                name: F.lit(None)
                for name in reloaded.encoder.features
                if name not in df.columns
            }
        )
        df = reloaded.score(original.score(df, f"before_{i}"), f"after_{i}")
        checks.append(
            F.struct(
                *map(
                    F.lit, (reloaded.name, reloaded.version, reloaded.feature_version)
                ),
                *map(
                    F.lit,
                    (
                        sum(reloaded.feature_widths),
                        reloaded.layer_sizes,
                        len(reloaded.parameters.flat()),
                    ),
                ),
                F.count("*"),
                F.avg(f"after_{i}"),
                F.count_if(
                    F.abs(F.col(f"after_{i}") - F.col(f"before_{i}")) > SCORE_TOLERANCE
                ),
            ).cast(f"struct<{_PUBLICATION_SCHEMA}>")
        )
    if not checks:
        return create_local_df(df.sparkSession, [], _PUBLICATION_SCHEMA)
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def calibrate_by_temperature(scored: DataFrame, out_dir: str) -> DataFrame:
    """Fit temperature scaling on the 'val' split, save the parameters, and report the improvement on 'test'."""
    parameters = write_table(
        fit_temperatures(filter_splits(scored, "val")),
        table_path(out_dir, "temperatures"),
    )
    return build_temperature_report(scored, parameters)


def calibrate_isotonically(scored: DataFrame, out_dir: str) -> DataFrame:
    """Fit and save isotonic calibration maps on the 'val' split, and return 'test' with `calibrated_prob`.

    Also writes the test Brier scores and reliability tables, with `stage` set to 'before' or 'after' calibration.
    """
    isotonic_maps = write_table(
        fit_isotonic(filter_splits(scored, "val")), table_path(out_dir, "isotonic_maps")
    )
    calibrated = apply_isotonic(filter_splits(scored, "test"), isotonic_maps)
    group_cols = ["model_name", "stage"]
    wide_df = calibrated.selectExpr(
        "model_name", "y_true", "y_prob AS before", "calibrated_prob AS after"
    )
    long_df = wide_df.unpivot(
        ["model_name", "y_true"], ["before", "after"], "stage", "y_prob"
    )
    brier = long_df.groupBy(group_cols).agg(
        F.expr("avg(pow(y_prob - y_true, 2)) AS brier")
    )
    write_tables(
        out_dir, brier=brier, reliability=calibration_table(long_df, group_cols)
    )
    return calibrated

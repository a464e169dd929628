import numpy as np
import pytest

from lapsewatch.models import kernels
from lapsewatch.models.isotonic import apply_isotonic, fit_isotonic
from lapsewatch.models.temperature import fit_temperatures, build_temperature_report
from lapsewatch.queries import evaluation, inputs
from lapsewatch.sources.tables import table_path
from tests.brute_force import isotonic_fit
from tests.builders import frame
from tests.compare import index_by_key, to_sorted_dicts, to_sorted_tuples

SCORES_SCHEMA = "model_name string, split string, y_true int, y_prob double"


def get_labels_and_scores(holdout, model, split):
    split_rows = [
        row for row in holdout if (row["model_name"], row["split"]) == (model, split)
    ]
    return np.array([row["y_true"] for row in split_rows]), np.array(
        [row["y_prob"] for row in split_rows]
    )


def to_logits(scores):
    clipped = np.clip(scores, 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def log_loss(labels, logits, temperature, shift):
    return np.logaddexp(0, (1 - 2 * labels) * (logits / temperature + shift)).mean()


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_temperature_scaling_finds_local_minimum_of_log_loss(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    holdout = to_sorted_dicts(inputs.load_holdout_predictions(spark, data_dir))
    report = index_by_key(
        evaluation.temperature_scaling(spark, data_dir, out), "model_name", "variant"
    )
    assert len(report) == 2 * len({row["model_name"] for row in holdout})
    assert spark.read.parquet(table_path(out, "temperatures")).count() == len(report)
    for (model, variant), row in report.items():
        labels, scores = get_labels_and_scores(holdout, model, "val")
        nearby_losses = [
            log_loss(
                labels,
                to_logits(scores),
                np.clip(row.temperature * factor, 0.01, 100),
                row.shift + offset,
            )
            for factor in (0.9999, 1, 1.0001)
            for offset in ((0,) if variant == "temperature" else (-1e-4, 0, 1e-4))
        ]
        assert row.val_log_loss == pytest.approx(min(nearby_losses), abs=1e-14)
        assert variant == "temperature_shift" or str(row.shift) == "0.0"
        labels, scores = get_labels_and_scores(holdout, model, "test")
        calibrated = kernels.sigmoid(to_logits(scores) / row.temperature + row.shift)
        assert row.brier_before == pytest.approx(np.mean((scores - labels) ** 2))
        assert row.brier_after == pytest.approx(np.mean((calibrated - labels) ** 2))


def test_temperature_is_clamped_for_degenerate_scores(spark):
    cases = {
        "separable": [(0, 0.4), (1, 0.7)],
        "reversed": [(1, 0.1), (0, 0.9)],
        "constant": [(1, 0.5), (0, 0.5), (0, 0.5)],
        "one class": [(0, 0.1), (0, 0.9)],
    }
    val_df = frame(
        spark,
        SCORES_SCHEMA,
        [(model, "val", *row) for model, rows in cases.items() for row in rows],
    )
    report = index_by_key(
        build_temperature_report(val_df, fit_temperatures(val_df)),
        "model_name",
        "variant",
    )
    assert len(report) == 6
    for variant in ("temperature", "temperature_shift"):
        assert (
            report["separable", variant].temperature,
            report["reversed", variant].temperature,
        ) == (0.01, 100)
    assert report["constant", "temperature_shift"].shift == pytest.approx(np.log(1 / 2))
    assert {row.brier_after for row in report.values()} == {None}


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_isotonic_calibration_interpolates_least_squares_fit(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    holdout = to_sorted_dicts(
        inputs.load_holdout_predictions(spark, data_dir), "case_id"
    )
    calibrated = to_sorted_dicts(
        evaluation.isotonic_calibration(spark, data_dir, out), "case_id"
    )
    brier = index_by_key(
        spark.read.parquet(table_path(out, "brier")), "model_name", "stage"
    )
    for model in {row["model_name"] for row in holdout}:
        labels, scores = get_labels_and_scores(holdout, model, "test")
        expected = np.interp(
            scores, *isotonic_fit(*get_labels_and_scores(holdout, model, "val"))
        )
        assert [
            row["calibrated_prob"] for row in calibrated if row["model_name"] == model
        ] == pytest.approx(expected)
        assert brier[model, "after"].brier == pytest.approx(
            np.mean((expected - labels) ** 2)
        )
    reliability_df = spark.read.parquet(table_path(out, "reliability"))
    counts_by_stage = dict(
        to_sorted_tuples(reliability_df.groupBy("stage").sum("n_rows"))
    )
    assert counts_by_stage == {"before": len(calibrated), "after": len(calibrated)}


def test_isotonic_fit_pools_blocks_across_partitions(spark):
    rng = np.random.default_rng(4)
    scores = rng.integers(300, size=900) / 300
    labels = (rng.random(900) < 0.5 + 0.4 * np.sin(9 * scores) * scores).astype(int)
    df = frame(
        spark,
        SCORES_SCHEMA,
        [("wavy", "val", *row) for row in zip(labels.tolist(), scores.tolist())],
    )
    calibration_maps = fit_isotonic(df, range_size=16)
    fitted = to_sorted_tuples(
        apply_isotonic(df, calibration_maps)
        .select("y_prob", "calibrated_prob")
        .distinct()
    )
    np.testing.assert_allclose(np.transpose(fitted), isotonic_fit(labels, scores))


def test_single_score_fit_is_constant_and_unfitted_models_are_dropped(spark):
    calibration_maps = fit_isotonic(
        frame(spark, SCORES_SCHEMA, [("a", "val", 0, 0.5), ("a", "val", 1, 0.5)])
    )
    test_df = frame(
        spark,
        SCORES_SCHEMA,
        [(model, "test", 0, score) for model in "ab" for score in (0.0, 0.5, 1.0)],
    )
    assert (
        to_sorted_tuples(
            apply_isotonic(test_df, calibration_maps), "model_name", "calibrated_prob"
        )
        == [("a", 0.5)] * 3
    )


def test_adjacent_float_scores_are_not_pooled(spark):
    df = frame(
        spark,
        SCORES_SCHEMA,
        [("a", "val", 0, 0.5), ("a", "val", 1, float(np.nextafter(0.5, 1)))],
    )
    assert to_sorted_tuples(
        apply_isotonic(df, fit_isotonic(df)), "y_true", "calibrated_prob"
    ) == [(0, 0), (1, 1)]

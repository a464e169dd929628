import math

import numpy as np
import pytest

from lapsewatch.evaluation.approximate import approx_ranking_metrics
from lapsewatch.evaluation.curves import (
    calibration_table,
    lift_table,
    pr_curve,
    select_top_percent,
)
from lapsewatch.evaluation.metrics import (
    classification_report,
    curve_metrics,
    metrics_from_histogram,
    precision_at_k,
    score_histogram,
)
from lapsewatch.operators import selection
from lapsewatch.queries import evaluation
from lapsewatch.sources import files
from tests import brute_force
from tests.builders import frame
from tests.compare import (
    index_by_key,
    get_query_plan,
    to_sorted_dicts,
    to_sorted_tuples,
)


def scored(spark, groups):
    rows = [
        (name, key, int(label), float(score))
        for name, (labels, scores) in groups.items()
        for key, (label, score) in enumerate(zip(labels, scores))
    ]
    return frame(
        spark, "grp string, key int, y_true int, y_prob double", rows
    ).repartition(3)


@pytest.fixture
def example(spark):
    return scored(
        spark,
        {
            "all": (
                [1, 0, 1, 0, 0, 1, 0, 0, 0, 0],
                [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.4, 0.3, 0.2, 0.1],
            )
        },
    )


def test_report_matches_hand_computed_metrics(example):
    report = classification_report(example, [], ["key"]).first()
    assert list(report) == pytest.approx(
        [10, 0.3, 44 / 63, 17 / 21, 0.196, 1, 1, 10 / 3]
    )


@pytest.mark.parametrize(
    "max_cell_rows", [selection.MAX_CELL_ROWS, 0], ids=["small ties", "huge ties"]
)
def test_reports_match_brute_force_on_tied_and_single_class_groups(
    spark, monkeypatch, max_cell_rows
):
    monkeypatch.setattr(selection, "MAX_CELL_ROWS", max_cell_rows)
    rng = np.random.default_rng(5)
    groups = {
        None: ([0, 0], [0.0, -0.0]),
        "events": ([1, 1, 1], [1, 0.5, 0.5]),
        "lone": ([1], [0.2]),
    }
    for group_id in range(60):
        size = rng.integers(2, 120)
        n_levels = rng.choice([1, 3, 20, 10_000])
        groups[str(group_id)] = (
            rng.random(size) < rng.random(),
            rng.integers(n_levels, size=size) / n_levels,
        )
    df = scored(spark, groups)
    reports = index_by_key(classification_report(df, ["grp"], ["key"]), "grp")
    curves = index_by_key(curve_metrics(df, ["grp"]), "grp")
    for name, (labels, scores) in groups.items():
        expected = list(brute_force.report(np.array(labels, int), scores).values())
        assert list(reports[name])[1:] == pytest.approx(expected, nan_ok=True)
        assert list(curves[name])[1:] == pytest.approx(expected[:5], nan_ok=True)


def test_report_writes_no_files_and_shuffles_only_aggregates_to_single_partition(spark):
    df = spark.range(5000).selectExpr(
        "id", "int(id % 7 = 0) AS y_true", "id % 3 / 3 AS y_prob"
    )
    files_before = files.list_dir(spark, files.get_shared_dir(spark))
    assert classification_report(df, [], ["id"]).first().top_decile_rate == 71 / 500
    assert files.list_dir(spark, files.get_shared_dir(spark)) == files_before

    plan = get_query_plan(
        metrics_from_histogram(score_histogram(df, []), [])
    ).splitlines()
    exchange_inputs = [
        child for parent, child in zip(plan, plan[1:]) if "SinglePartition" in parent
    ]
    assert exchange_inputs and all(
        "Aggregate(keys=[]" in line or "Aggregate(keys=[_slice" in line
        for line in exchange_inputs
    )


def test_empty_input_returns_empty_report(example):
    assert classification_report(example.limit(0), [], ["key"]).isEmpty()


def test_top_k_rounds_half_to_even_and_breaks_ties_by_lowest_key(spark, example):
    assert to_sorted_tuples(
        precision_at_k(example, [], ["key"], [2.5, 25.0, 35.0]), "k", "hits"
    ) == [(1, 1), (2, 1), (4, 2)]
    tied_df = scored(
        spark, {str(size): ([0] * size, [0.5] * size) for size in (4, 25, 35)}
    )
    assert to_sorted_tuples(
        select_top_percent(tied_df, ["grp"], ["key"]).groupBy("grp").max("key")
    ) == [("25", 1), ("35", 3), ("4", 0)]


def test_deciles_distribute_remainder_evenly(spark):
    lift_df = lift_table(
        scored(spark, {"all": ([0] * 13, np.linspace(0, 1, 13))}), [], ["key"]
    )
    assert [row["n_rows"] for row in to_sorted_dicts(lift_df, "decile_no")] == [
        2,
        1,
        1,
        1,
        2,
        1,
        1,
        1,
        1,
        2,
    ]
    assert {row["lift"] for row in to_sorted_dicts(lift_df)} == {math.inf}


def test_calibration_bins_and_area_under_pr_curve(example):
    bins = to_sorted_tuples(calibration_table(example, [], bins=2))
    np.testing.assert_allclose(bins, [(0, 5, 0.28, 0.2), (1, 5, 0.72, 0.4)])
    _, precision, recall = np.array(
        to_sorted_tuples(pr_curve(example, []), "point_no", "precision_at", "recall_at")
    ).T
    assert np.diff(recall) @ precision[1:] == pytest.approx(44 / 63)


def test_approx_metrics_stay_within_error_bounds_across_distributions(spark):
    rng = np.random.default_rng(9)
    labels = rng.random(30_000) < 0.4
    raw_scores = rng.normal(size=len(labels)) + labels
    distributions = {
        "smooth": 1 / (1 + np.exp(-raw_scores)),
        "narrow": 0.5 + raw_scores * 1e-12,
        "tied": np.clip(raw_scores, 0.1, 0.9),
    }
    df = scored(
        spark, {name: (labels, scores) for name, scores in distributions.items()}
    )
    exact = index_by_key(curve_metrics(df, ["grp"]), "grp")
    for n_cut_points, roc_error, pr_error in ((4095, 0.0002, 0.0025), (15, 0.04, 0.25)):
        for name, estimate in index_by_key(
            approx_ranking_metrics(df, ["grp"], n_cut_points), "grp"
        ).items():
            assert estimate.roc_auc_low <= exact[name].roc_auc <= estimate.roc_auc_high
            assert estimate.roc_auc_high - estimate.roc_auc_low <= 2 * roc_error
            assert estimate.pr_auc == pytest.approx(exact[name].pr_auc, abs=pr_error)


def test_approx_metrics_are_exact_for_small_and_single_class_groups(
    spark, awkward_tables
):
    exact = index_by_key(
        evaluation.classification_report(spark, awkward_tables), "model_name", "split"
    )
    estimates = index_by_key(
        evaluation.approx_ranking_metrics(spark, awkward_tables), "model_name", "split"
    )
    assert estimates.keys() == exact.keys()
    for group, report in exact.items():
        expected = [
            report.n,
            round(report.n * report.base_rate),
            report.pr_auc,
            *[report.roc_auc] * 3,
        ]
        assert list(estimates[group])[2:] == pytest.approx(expected, nan_ok=True)

"""Check monitoring and model comparison reports against hand-calculated values."""

import math
from datetime import date, datetime

from lapsewatch.evaluation.comparison import (
    compare_models,
    roc_auc_diff_interval,
    segment_metrics,
)
from lapsewatch.features.encoding import Encoder
from lapsewatch.monitoring.drift import (
    compute_category_mix_drift,
    compute_decile_migration,
    compute_feature_psi,
    compute_training_drift,
)
from lapsewatch.monitoring.quality import quality_gates
from lapsewatch.monitoring.runs import audit_trail, compute_reporting_lag
from tests.builders import NEXT_MORNING, RUN_DATE, frame, network_model, table
from tests.compare import assert_rows, to_sorted_tuples

NEXT_RUN_DATE = date(2007, 9, 30)

# Population stability index (PSI) of two bins whose shares shift from 50/50 to 25/75.
SHIFTED_PSI = -math.log(1 / 2) / 4 + math.log(3 / 2) / 4


def make_two_run_snapshots(spark, column, first_run_values, second_run_values):
    dated_values = [(RUN_DATE, value) for value in first_run_values] + [
        (NEXT_RUN_DATE, value) for value in second_run_values
    ]
    rows = (
        {"policy_id": key, "as_of_date": run_date, column: value}
        for key, (run_date, value) in enumerate(dated_values)
    )
    return table(spark, "policy_snapshots", *rows)


def test_psi_assigns_boundary_value_to_lower_bin(spark):
    result_df = compute_feature_psi(
        make_two_run_snapshots(spark, "tenure_qtr", [1, 1, 5, 5], [1, 2, 5, 5])
    ).select("feature", "n", "psi")
    assert_rows(
        result_df,
        ("annual_premium", 4, 0),
        ("days_past_due", 4, 0),
        ("tenure_qtr", 4, SHIFTED_PSI),
    )


def test_training_drift_for_categorical_and_numeric_features(spark):
    snapshots_df = make_two_run_snapshots(
        spark, "tenure_qtr", [1, 1, 5, 5], [1, 5, 5, 5]
    ).selectExpr("*", "string(tenure_qtr) AS band")
    train_df = snapshots_df.filter(snapshots_df.as_of_date == RUN_DATE)
    result_df = compute_training_drift(
        train_df,
        snapshots_df,
        Encoder.for_embeddings(train_df, ["band"], ["tenure_qtr"]),
    )
    psi_by_date = {RUN_DATE: 0, NEXT_RUN_DATE: SHIFTED_PSI}
    expected = [
        (run_date, feature, psi)
        for run_date, psi in psi_by_date.items()
        for feature in ("band", "tenure_qtr")
    ]
    assert_rows(result_df, *expected)


def test_category_mix_drift_includes_added_and_removed_categories(spark):
    result_df = compute_category_mix_drift(
        make_two_run_snapshots(spark, "gender", ["F", "M"], ["F", "F", "F", None]),
        ["gender"],
    )
    assert to_sorted_tuples(result_df.drop("as_of_date", "feature", "prior_date")) == [
        ("F", 3, 1, 0.75, 0.5, 0.25),
        ("M", 0, 1, 0, 0.5, -0.5),
        ("__NA__", 1, 0, 0.25, 0, 0.25),
    ]


def test_decile_migration_tracks_moved_removed_and_new_policies(spark):
    risks = [
        (RUN_DATE, 1, 0.9),
        (RUN_DATE, 2, 0.1),
        (NEXT_RUN_DATE, 2, 0.8),
        (NEXT_RUN_DATE, 3, 0.2),
    ]
    score_log_df = table(
        spark,
        "score_log",
        *(dict(zip(("as_of_date", "policy_id", "lapse_risk"), row)) for row in risks)
    )
    transitions = to_sorted_tuples(
        compute_decile_migration(score_log_df),
        "prior_decile_no",
        "decile_no",
        "n",
        "share",
    )
    assert transitions == [(0, 10, 1, 1), (1, 0, 1, 1), (10, 1, 1, 1)]


def test_quality_gate_allows_one_invalid_row_in_100_but_not_in_99(spark):
    valid_rows = [
        {"policy_id": key, "admin_system": "a" if key < 99 else "b"}
        for key in range(198)
    ]
    system_a_rows = [
        {"policy_id": 500, "premium_usd": -1.0, "tenure_qtr": None},
        {"policy_id": 0, "snapshot_id": 1},
    ]
    system_a_rows += [{"policy_id": 1, "gender": "new"}]
    rows = [
        *valid_rows,
        *({**row, "admin_system": "a"} for row in system_a_rows),
        {"policy_id": None, "admin_system": "b"},
    ]
    result_df = quality_gates(
        table(spark, "policy_snapshots", *rows), network_model().encoder
    ).drop("as_of_date")
    assert to_sorted_tuples(result_df) == [
        ("a", 102, 1, 0, 1, 100, 1, 1, 0, 1, 1, True),
        ("b", 100, 0, 1, 0, 99, 0, 0, 0, 0, 0, False),
    ]


def test_audit_trail_for_run_and_partial_rerun(spark):
    corrected_at = datetime(2007, 7, 2)
    rerun_at = datetime(2007, 7, 3)
    risks = [(1, 0.1), (1, 0.1), (2, 0.2), (3, 0.3), (4, -1.0)]
    first_run_rows = [{"policy_id": key, "lapse_risk": risk} for key, risk in risks]
    score_log_df = table(
        spark,
        "score_log",
        *first_run_rows,
        {"policy_id": 3, "lapse_risk": 0.4, "run_id": 2, "scored_at": rerun_at}
    )
    snapshots_df = table(
        spark,
        "policy_snapshots",
        {},
        *({"policy_id": key, "extracted_at": corrected_at} for key in (2, 3))
    )
    result_df = audit_trail(score_log_df, snapshots_df).drop(
        "as_of_date", "model_name", "model_version", "feature_version"
    )
    assert to_sorted_tuples(result_df) == [
        (1, NEXT_MORNING, NEXT_MORNING, 5, 1, 2, 1, 1),
        (2, rerun_at, corrected_at, 1, 0, 1, 0, 0),
    ]


def test_reporting_lag_uses_first_notice_and_has_null_share_until_window_elapses(spark):
    reports = [
        (1, datetime(2007, 7, 30, 23)),
        (1, datetime(2007, 9, 1)),
        (2, datetime(2007, 7, 31)),
    ]
    notices_df = table(
        spark,
        "terminations",
        *(
            {"policy_id": key, "reported_at": reported_at}
            for key, reported_at in reports
        )
    )

    def get_lag_rows(feed_end):
        return to_sorted_tuples(
            compute_reporting_lag(notices_df, feed_end, (0, 30, 90)),
            "days_waited",
            "reported_share",
            "is_mature",
        )

    assert (
        get_lag_rows(None)
        == get_lag_rows(date(2007, 9, 27))
        == [(0, 0, False), (30, 0.5, False), (90, None, False)]
    )
    assert get_lag_rows(date(2007, 9, 28)) == [
        (0, 0, True),
        (30, 0.5, True),
        (90, 1, True),
    ]


def make_two_model_scores(spark):
    """Build scores for two models, with ROC AUC 1.0 (new) and 0.25 (old) on their four shared cases."""
    scores_by_model = {"old": (0.6, 0.2, 0.8, 0.4), "new": (1.0, 0.5, 0.0, 0.0, 0.9)}
    rows = [
        (name, case_id, int(case_id < 2), score)
        for name, scores in scores_by_model.items()
        for case_id, score in enumerate(scores)
    ]
    return frame(
        spark, "model_name string, id int, y_true int, y_prob double", rows
    ).selectExpr("*", "'val' AS split")


def test_compare_models_computes_metric_differences_on_shared_cases(spark):
    result_df = compare_models(
        make_two_model_scores(spark), ["split"], ["id"], "old", "new"
    )
    assert_rows(result_df, ("val", 4, 1 - 0.5, 1 - 0.25, 0.0625 - 0.4, 2, 0, 0, 1))


def test_paired_confidence_interval_for_roc_auc_difference(spark):
    # In each class the DeLong placement differences (new - old) are 0.5 and 1, with sample variance 1/8.
    std_error = math.sqrt(1 / 8 / 2 + 1 / 8 / 2)
    result_df = roc_auc_diff_interval(
        make_two_model_scores(spark), ["split"], ["id"], "old", "new"
    )
    assert_rows(
        result_df,
        (
            "val",
            2,
            2,
            0.75,
            std_error,
            0.75 - 1.959964 * std_error,
            0.75 + 1.959964 * std_error,
        ),
    )


def test_segment_metrics_use_one_global_contact_list(spark):
    rows = [(1, "F", 1, 0.8), (2, "F", 1, 0.2), (3, "F", 0, 0.2), (4, None, 0, 0.8)]
    result_df = segment_metrics(
        frame(spark, "id int, gender string, y_true int, y_prob double", rows),
        ["id"],
        ["gender"],
    )
    assert_rows(
        result_df.drop("feature"),
        ("F", 3, 2 / 3, 0.4, 0.75, 1 / 3, 0.5),
        ("__NA__", 1, 0, 0.8, math.nan, 0, None),
    )

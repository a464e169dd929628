"""Tests for contact rules and per-run calibration against hand-computed results."""

from datetime import date, datetime

import numpy as np
import pytest

from lapsewatch.monitoring.exposure import premium_at_risk
from lapsewatch.outreach import (
    backtest_rules,
    compute_expected_value_curve,
    select_top_k,
    with_expected_value,
    select_within_budget,
)
from lapsewatch.plans.contacts import write_calibrated_contacts
from lapsewatch.queries import inputs, outreach
from lapsewatch.sources.tables import load, table_path
from tests.brute_force import isotonic_fit
from tests.builders import RUN_DATE, table
from tests.compare import assert_rows, group_by_key, to_sorted_dicts, to_sorted_tuples

FIRST_RUN_DATE = date(2007, 3, 31)


def make_portfolio(spark):
    """Build the policies (IDs 1 to 99) and products tables.

    A contact costs $2 and saves $40 if the policy would lapse. For policy 99, it costs $0 and saves $1.
    """
    products = [("usual", 80.0, 2.0), ("cheap", 2.0, 0.0)]
    columns = ("product_code", "margin_saved", "contact_cost")
    products_df = table(
        spark,
        "products",
        *(dict(zip(columns, product), save_rate=0.5) for product in products),
    )
    return (
        table(
            spark,
            "policies",
            *[{"product_code": "usual"}] * 98,
            {"product_code": "cheap"},
        ),
        products_df,
    )


def scores(spark, risks, as_of_date=RUN_DATE):
    rows = (
        {"as_of_date": as_of_date, "policy_id": policy_id, "lapse_risk": risk}
        for policy_id, risk in risks.items()
    )
    return table(spark, "score_log", *rows)


def lapses(policy_ids, effective_date, reported_at):
    return [
        {
            "policy_id": policy_id,
            "effective_date": effective_date,
            "reported_at": reported_at,
        }
        for policy_id in policy_ids
    ]


@pytest.fixture
def valued(spark):
    return with_expected_value(
        scores(spark, {1: 0.5, 2: 0.75, 3: 0.5, 99: 0.25}), *make_portfolio(spark)
    )


def test_budget_is_inclusive_and_selection_stops_at_first_unaffordable_contact(valued):
    columns = ("contact_rank", "policy_id", "cumulative_cost", "cumulative_value")
    assert to_sorted_tuples(select_within_budget(valued), *columns) == [
        (1, 2, 2, 28),
        (2, 1, 4, 46),
    ]
    assert to_sorted_tuples(select_within_budget(valued, 0.9999), *columns) == [
        (1, 2, 2, 28)
    ]


@pytest.mark.parametrize(("k", "expected"), [(2, [2, 1]), (5000, [2, 1, 3, 99])])
def test_top_k_breaks_ties_consistently_for_small_and_large_k(valued, k, expected):
    assert to_sorted_tuples(
        select_top_k(valued, k), "contact_rank", "policy_id"
    ) == list(enumerate(expected, 1))


def test_score_equal_to_threshold_is_not_contacted(valued):
    curve_df = compute_expected_value_curve(valued).drop("model_name", "as_of_date")
    curve_df = curve_df.filter("threshold_percent IN (0, 24, 25, 50, 75)")
    assert to_sorted_tuples(curve_df) == [
        (0, 4, 6, 1, 64.25, False),
        (24, 4, 6, 1, 64.25, True),
        (25, 3, 6, 0.875, 64, False),
        (50, 1, 2, 0.375, 28, False),
        (75, 0, 0, 0, 0, False),
    ]


def test_backtest_compares_realised_and_expected_value(spark, valued):
    terminations_df = table(
        spark, "terminations", *lapses([1, 3], date(2007, 8, 1), datetime(2007, 8, 2))
    )
    result_df = backtest_rules(
        valued, terminations_df.selectExpr("*", "true AS is_lapse")
    ).drop("model_name", "as_of_date")
    assert to_sorted_tuples(result_df) == [
        ("budget", 2, 1, 4, 46, 36, 0.5),
        ("everyone", 4, 2, 6, 64.25, 74, 1),
        ("threshold", 1, 0, 2, 28, -2, 0),
        ("top_k", 4, 2, 6, 64.25, 74, 1),
    ]


@pytest.fixture
def two_runs(spark):
    """Return a score log with two runs.

    The first run scores policies 1 to 5 at 0.6 and policies 6 to 9 at 0.2. The second scores policies 11 to 14.
    """
    first_run_df = scores(
        spark,
        {policy_id: 0.6 if policy_id < 6 else 0.2 for policy_id in range(1, 10)},
        FIRST_RUN_DATE,
    )
    return first_run_df.union(scores(spark, {11: 0.7, 12: 0.9, 13: 0.4, 14: 0.1}))


# Known as of the second run date: policy 5 had already terminated by the first run,
# and one of the other four policies scored 0.6 has lapsed.
KNOWN_LAPSES = lapses([1], RUN_DATE, datetime(2007, 6, 30, 23)) + lapses(
    [5], FIRST_RUN_DATE, datetime(2007, 5, 1)
)
LATE_REPORTED_EVENTS = lapses([2, 6], date(2007, 6, 1), datetime(2007, 7, 1)) + [
    {"policy_id": 1, "cause": "rescinded"}
]


def test_calibration_uses_only_outcomes_known_as_of_run_date(spark, two_runs, out):
    decisions_df = write_calibrated_contacts(
        two_runs,
        table(spark, "terminations", *KNOWN_LAPSES, *LATE_REPORTED_EVENTS),
        *make_portfolio(spark),
        out,
    )
    assert_rows(
        decisions_df.drop("model_name", "as_of_date", "lapse_risk"),
        *((policy_id, None, None, None, None, False) for policy_id in range(1, 10)),
        (11, 0.25, 8, 2, 4, True),
        (12, 0.25, 8, 1, 2, True),
        (13, 0.125, 3, 3, 6, False),
        (14, 0, -2, None, None, False),
    )
    assert to_sorted_tuples(
        spark.read.parquet(table_path(out, "runs_without_history"))
    ) == [("model", FIRST_RUN_DATE, 9)]
    assert to_sorted_tuples(
        spark.read.parquet(table_path(out, "calibrated_contacts")), "policy_id"
    ) == [(11,), (12,)]
    best_threshold_df = spark.read.parquet(
        table_path(out, "value_by_threshold")
    ).filter("is_best")
    assert_rows(best_threshold_df.select("threshold_percent", "total_value"), (12, 19))


@pytest.mark.parametrize(("lapsing", "ratio"), [(range(11, 13), 1), (range(11, 15), 2)])
def test_later_outcomes_change_actual_to_expected_ratio_but_not_expected_lapses(
    spark, two_runs, lapsing, ratio
):
    score_log_df = two_runs.filter("policy_id < 10").union(
        scores(spark, dict.fromkeys(range(11, 19), 0.6))
    )
    outcomes = lapses(lapsing, date(2007, 8, 1), datetime(2007, 8, 2))
    notices_df = table(
        spark, "terminations", *KNOWN_LAPSES, *LATE_REPORTED_EVENTS, *outcomes
    )
    scorable_df = score_log_df.selectExpr(
        "policy_id", "as_of_date", "'usual' AS product_code", "100D AS premium_usd"
    )
    result_df = premium_at_risk(score_log_df, scorable_df, notices_df)
    assert_rows(
        result_df.select(
            "as_of_date", "expected_lapses", "premium_at_risk", "actual_to_expected"
        ),
        (FIRST_RUN_DATE, None, None, None),
        (RUN_DATE, 2, 200, ratio),
    )


def test_calibrated_outreach_matches_point_in_time_isotonic_fit(spark, awkward_tables):
    notices = to_sorted_dicts(
        load(spark, awkward_tables, "terminations"), "reported_at", "notice_id"
    )
    current_scores_df = inputs.load_current_scores(spark, awkward_tables)
    score_rows = to_sorted_dicts(
        current_scores_df.selectExpr("*", "last_day(add_months(as_of_date, 3)) AS due")
    )
    decisions = to_sorted_dicts(outreach.calibrated_outreach(spark, awkward_tables))
    assert len(decisions) == len(score_rows) and any(
        row["calibrated_risk"] for row in decisions
    )
    for (model, run_date), rows in group_by_key(
        decisions, "model_name", "as_of_date"
    ).items():
        latest_notices = {
            notice["policy_id"]: notice
            for notice in notices
            if notice["reported_at"].date() <= run_date
        }
        history = []
        for score in (
            score
            for score in score_rows
            if score["model_name"] == model and score["due"] <= run_date
        ):
            notice = latest_notices.get(score["policy_id"], {"cause": "rescinded"})
            termination_date = (
                notice["cause"] != "rescinded" and notice["effective_date"]
            ) or date.max
            if termination_date > score["as_of_date"]:
                lapsed = termination_date <= score["due"] and notice["cause"] in (
                    "lapse",
                    "surrender",
                )
                history.append((lapsed, score["lapse_risk"]))
        risks = [row["lapse_risk"] for row in rows]
        expected = (
            np.interp(risks, *isotonic_fit(*np.transpose(history)))
            if history
            else [None] * len(rows)
        )
        assert [row["calibrated_risk"] for row in rows] == pytest.approx(list(expected))

import numpy as np
import pytest

from lapsewatch.domain import (
    CATEGORICAL_FEATURES,
    DEFAULT_TARGET,
    MARKET_CHANGE_COL,
    NUMERIC_FEATURES,
    PANEL_KEY,
)
from lapsewatch.plans import experiments
from lapsewatch.queries import inputs, modelling
from lapsewatch.sources.tables import write_table
from tests import brute_force
from tests.compare import assert_metrics, index_by_key, to_sorted_dicts


@pytest.fixture(scope="module")
def panel(spark, small_tables):
    return to_sorted_dicts(
        inputs.panel(spark, small_tables, include_djia=True), *PANEL_KEY
    )


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def fit_reference_model(
    train_rows,
    target=DEFAULT_TARGET,
    cat_cols=CATEGORICAL_FEATURES,
    numbers=NUMERIC_FEATURES,
):
    design_matrix = brute_force.build_design_matrix(
        train_rows, train_rows, cat_cols, numbers
    )
    return brute_force.fit_balanced_logistic(
        design_matrix, [row[target] for row in train_rows]
    )


@pytest.fixture(scope="module")
def wide_rows():
    rng = np.random.default_rng(3)
    category_ids = rng.zipf(1.3, 12_000) % 600
    x = rng.normal(size=12_000)
    labels = rng.random(12_000) < 1 / (1 + np.exp(2.5 - x - np.sin(category_ids)))
    return [
        {"c": str(c), "x": float(value), "y": int(label)}
        for c, value, label in zip(category_ids, x, labels)
    ]


def test_rolling_backtest_trains_on_prior_years_only(spark, small_tables, panel):
    results_by_year = index_by_key(
        modelling.rolling_backtest(spark, small_tables), "test_year"
    )
    assert sorted(results_by_year) == list(range(2004, 2009))
    for year, result in results_by_year.items():
        train_rows = [
            row for row in panel if row["as_of_year"] and row["as_of_year"] < year
        ]
        test_rows = [row for row in panel if row["as_of_year"] == year]
        assert (result.train_rows, result.train_positives) == (
            len(train_rows),
            sum(row[DEFAULT_TARGET] for row in train_rows),
        )
        assert_metrics(
            result,
            brute_force.logistic_report(
                train_rows,
                test_rows,
                DEFAULT_TARGET,
                CATEGORICAL_FEATURES,
                NUMERIC_FEATURES,
            ),
            1e-3,
        )


def test_rolling_backtest_skips_years_without_train_or_test_data(spark, small_tables):
    assert experiments.run_rolling_backtest(
        inputs.panel(spark, small_tables), years=[1995, 2100]
    ).isEmpty()


def test_leakage_check_fits_with_and_without_market_column(spark, small_tables, panel):
    report = index_by_key(
        modelling.market_leakage_check(spark, small_tables), "include_djia", "split"
    )
    assert len(report) == 6
    train_rows = filter_by_split(panel, "train")
    for (include_djia, split), row in report.items():
        num_cols = (
            (*NUMERIC_FEATURES, MARKET_CHANGE_COL) if include_djia else NUMERIC_FEATURES
        )
        expected = brute_force.logistic_report(
            train_rows,
            filter_by_split(panel, split),
            DEFAULT_TARGET,
            CATEGORICAL_FEATURES,
            num_cols,
        )
        assert_metrics(row, expected, 1e-3)

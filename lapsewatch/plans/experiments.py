"""Experiments that refit the logistic baseline several times. The fits run concurrently."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import (
    DEFAULT_TARGET,
    MARKET_CHANGE_COL,
    NUMERIC_FEATURES,
    PANEL_KEY,
)
from lapsewatch.evaluation.metrics import HEADLINE_METRICS, classification_report
from lapsewatch.features.panel import filter_splits
from lapsewatch.models.logistic import fit_logistic
from lapsewatch.operators.bounded import collect_bounded, create_local_df
from lapsewatch.operators.execution import run_concurrently
from lapsewatch.plans.training import compare_by_split

BACKTEST_YEARS = range(2004, 2009)


def run_rolling_backtest(
    panel: DataFrame,
    years: Iterable[int] = BACKTEST_YEARS,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Return metrics for each `test_year`, using a baseline trained on all earlier years.

    A year is skipped if it has no rows, or if its training data does not contain both classes.
    """
    spark = panel.sparkSession
    year_col = F.col("as_of_year")
    yearly_counts_df = panel.groupBy(year_col).agg(
        F.count("*").alias("rows"), F.sum(target).alias("positives")
    )
    counts_by_year = {
        row["as_of_year"]: row
        for row in collect_bounded(yearly_counts_df.dropna(), "years")
    }

    def count_before(year: int, count_col: str) -> int:
        return sum(
            row[count_col]
            for row_year, row in counts_by_year.items()
            if row_year < year
        )

    def backtest_year(year: int) -> DataFrame:
        model = fit_logistic(panel.filter(year_col < year), target)
        fold_cols = [
            F.lit(year),
            F.lit(count_before(year, "rows")),
            F.lit(count_before(year, "positives")),
        ]
        return model.score(panel.filter(year_col == year)).select(
            *fold_cols, *PANEL_KEY, target, "y_prob"
        )

    test_years = [
        year
        for year in years
        if year in counts_by_year
        and 0 < count_before(year, "positives") < count_before(year, "rows")
    ]
    empty_df = create_local_df(
        spark,
        [],
        "test_year int, train_rows bigint, train_positives bigint, "
        "policy_id bigint, tenure_qtr bigint, y_true int, y_prob double",
    )
    scored = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(backtest_year, year) for year in test_years)),
        empty_df,
    )
    group_cols = ["test_year", "train_rows", "train_positives"]
    return classification_report(scored, group_cols, PANEL_KEY).select(
        *group_cols, *HEADLINE_METRICS
    )


def check_market_leakage(panel: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Compare the baseline's metrics per split with and without the market column, which `panel` must have.

    That column is measured in a policy's last quarter, so any improvement from it is target leakage.
    """
    fit = partial(fit_logistic, filter_splits(panel, "train"), target)
    baseline_model, leaky_model = run_concurrently(
        panel.sparkSession,
        fit,
        partial(fit, numbers=(*NUMERIC_FEATURES, MARKET_CHANGE_COL)),
    )
    report = compare_by_split(
        panel, {"honest": baseline_model, "leaky": leaky_model}, target
    )
    return report.select(
        (F.col("model_name") == "leaky").alias("include_djia"),
        "split",
        *HEADLINE_METRICS
    )

"""Check that refitting the baseline model has a low cost per panel row."""

from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
from pyspark.sql import functions as F

from lapsewatch.features.panel import PanelSettings, build_panel
from lapsewatch.functions.dates import time_split
from lapsewatch.models import kernels
from tests.builders import table
from tests.compare import assert_same_rows, get_query_plan


def test_year_quarter_and_split_match_as_of_date_without_computing_it(spark):
    issue_dates = [
        None,
        *(date(2003, 8, 1) + timedelta(offset) for offset in range(500)),
    ]
    policies = table(
        spark,
        "policies",
        *({"issue_date": issue_date, "duration": 9.0} for issue_date in issue_dates)
    )
    settings = PanelSettings(
        train_end=date(2004, 2, 28), val_end=date(2004, 11, 30), duration_scale=1
    )
    panel = build_panel(policies, settings)
    as_of_date = F.col("as_of_date")
    actual_df = panel.select(
        "policy_id", "tenure_qtr", "as_of_year", "as_of_quarter", "split"
    )
    calendar_cols = F.year(as_of_date).cast("bigint"), F.quarter(as_of_date).cast(
        "bigint"
    )
    expected_df = panel.select(
        "policy_id",
        "tenure_qtr",
        *calendar_cols,
        time_split(as_of_date, settings.train_end, settings.val_end)
    )
    assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))
    assert "add_months" not in get_query_plan(actual_df).split("Generate")[0]


def test_logistic_terms_use_four_passes_regardless_of_category_count(monkeypatch):
    rng = np.random.default_rng(4)
    cardinalities = [2, 3, 4, 3]
    n = 500
    category_ids = rng.integers(0, cardinalities, (n, 4))
    numeric_feature = rng.normal(size=n)
    labels = rng.integers(0, 2, n)
    design = np.column_stack(
        [
            *(np.eye(size)[ids] for size, ids in zip(cardinalities, category_ids.T)),
            numeric_feature,
            np.ones(n),
        ]
    )
    coefficients = rng.normal(size=design.shape[1])
    weights = rng.random(n)
    risks = kernels.sigmoid(design @ coefficients)
    bincount_spy = Mock(wraps=np.bincount)
    monkeypatch.setattr(np, "bincount", bincount_spy)
    _, gradient, hessian_upper = kernels.compute_logistic_terms(
        coefficients,
        cardinalities,
        np.column_stack([category_ids, numeric_feature]),
        labels,
        weights,
    )
    np.testing.assert_allclose(gradient, design.T @ (weights * (risks - labels)))
    np.testing.assert_allclose(
        hessian_upper, np.triu(design.T * (weights * risks * (1 - risks)) @ design)
    )
    assert sum(len(call.args[0]) == n for call in bincount_spy.call_args_list) == 4

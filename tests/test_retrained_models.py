"""Tests for scoring and explanations with retrained models, model selection, and forecasting."""

import math
from datetime import date

import numpy as np
import pytest

from lapsewatch.domain import TERMINATION_CAUSES
from lapsewatch.errors import ModelError
from lapsewatch.features.encoding import Encoder
from lapsewatch.models.competing_risks import OUTCOMES
from lapsewatch.models.kernels import Parameters
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.plans.forecast import write_forecast
from lapsewatch.plans.scoring import run_view_scoring
from lapsewatch.queries import inputs
from lapsewatch.sources.tables import load, table_path
from tests.builders import linear_model, table
from tests.compare import assert_rows, to_sorted_tuples

VERSIONS = {"logreg": "1", "network": "1"}
LAST_RUN_DATE = date(2008, 12, 31)


def score_view(spark, data_dir, registry, versions, out, run_dates=None):
    snapshots = load(spark, data_dir, "policy_snapshots")
    sources = inputs.load_view_sources(spark, data_dir)
    return run_view_scoring(snapshots, sources, registry, versions, out, run_dates)


def test_forecast_compounds_hazards_for_in_force_policies(spark, out):
    # Relative outcome odds: 2 ** tenure for surrender, 1 each for death and other exits, and 4 for staying in force.
    params = Parameters(
        [], [np.array([[math.log(2)], [0], [0], [0]])], [np.log([1, 1, 1, 4])]
    )
    model = RiskModel(
        Encoder([], [], ["tenure_qtr"], [0.0], [1.0]), params, outcomes=OUTCOMES
    )
    in_force = [{"issue_date": date(2008, 10, 1), "allcause": flag} for flag in (0, 1)]
    not_in_force = [
        {"duration": 9.0},
        {"issue_date": date(2009, 1, 1)},
        {"issue_date": None},
    ]
    policies = table(spark, "policies", *in_force, *not_in_force)
    assert_rows(
        write_forecast(policies, model, out, quarters=2).filter("policy_id != 2"),
        (1, 1, 1, 0.25, 0.125, 0.125, 0.5, 0.5, 0.25, 0.125, 0.125),
        (1, 2, 2, 0.4, 0.1, 0.1, 0.4, 0.2, 0.45, 0.175, 0.175),
    )
    totals = spark.read.parquet(table_path(out, "portfolio_forecast"))
    assert totals.columns[2:] == [f"expected_{cause}" for cause in TERMINATION_CAUSES]
    assert_rows(totals, (1, 1, 0.5, 0.25, 0.25), (2, 0.4, 0.4, 0.1, 0.1))
    with pytest.raises(ModelError, match="does not predict"):
        write_forecast(policies, linear_model(), out)

"""Check that per-run calibration never broadcasts a policy-level table, regardless of its size on disk."""

import re

from lapsewatch.models import run_calibration
from lapsewatch.queries import inputs
from lapsewatch.sources.tables import load
from tests.compare import get_query_plan

BROADCAST_BY_POLICY = re.compile(r"BroadcastHashJoin \[[^]]*policy_id")


def test_per_run_notices_are_not_broadcast(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(
        run_calibration, "fit_to_histogram", lambda histogram, by: histogram
    )
    scores = inputs.load_current_risks(spark, awkward_tables)
    notices = load(spark, awkward_tables, "terminations")
    assert not BROADCAST_BY_POLICY.search(
        get_query_plan(run_calibration.fit_run_calibration_maps(scores, notices))
    )


def test_policy_product_mapping_is_not_broadcast(spark, awkward_tables):
    assert not BROADCAST_BY_POLICY.search(
        get_query_plan(inputs.load_scores_with_expected_value(spark, awkward_tables))
    )

"""The feature view and its contract avoid broadcast joins, even when column pruning makes a table look small."""

import re
from lapsewatch.queries import inputs
from tests.compare import get_query_plan


def test_feature_view_has_no_broadcast_join_on_policy_id(spark, awkward_tables):
    assert not re.search(
        r"BroadcastHashJoin \[[^]]*policy_id",
        get_query_plan(inputs.feature_view(spark, awkward_tables)),
    )

"""Check features against hand-calculated values, with rows on both sides of each boundary."""

from datetime import date, datetime, time, timedelta
from lapsewatch.features.panel import PanelSettings, build_panel
from lapsewatch.features.profiles import hazard_table
from tests.builders import RUN_DATE, table
from tests.compare import assert_rows, to_sorted_tuples


def days_ago(days):
    """Return 23:59:59 on the date `days` days before RUN_DATE."""
    return datetime.combine(RUN_DATE - timedelta(days), time(23, 59, 59))


def test_hazard_table_for_four_policies(spark):
    terminated_rows = [
        {"duration": 2.0, "death": 1, "allcause": 1},
        {"duration": 3.0, "surrender": 1, "allcause": 1},
    ]
    policies_df = table(
        spark,
        "policies",
        *terminated_rows,
        {"duration": 3.0},
        {"duration": 4.0, "surrender": 1, "allcause": 1}
    )
    result_df = hazard_table(
        build_panel(policies_df, PanelSettings(duration_scale=1))
    ).drop("premium_frequency")
    assert_rows(
        result_df,
        (1, 4, 0, 1 / 4, 0, 1 / 4, 3 / 4, 0),
        (2, 3, 1 / 3, 0, 0, 1 / 3, 1 / 2, 1 / 4),
        (3, 1, 1, 0, 0, 1, 0, 3 / 4),
    )

import json
import math
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from lapsewatch.errors import InputError
from lapsewatch.features.panel import (
    PanelSettings,
    build_panel,
    detect_duration_scale,
    duration_percentile,
    filter_splits,
)
from lapsewatch.features.profiles import split_profile, split_summary
from lapsewatch.plans.portfolio import build_policy_panel, read_manifest, read_panel
from lapsewatch.queries import portfolio
from lapsewatch.sources.tables import load
from tests.builders import frame, table, write_parquet_file
from tests.compare import (
    assert_same_rows,
    get_query_plan,
    run_sql_file,
    to_sorted_tuples,
)

SURRENDERED = {"surrender": 1, "allcause": 1}


@pytest.mark.parametrize(
    ("issued", "duration", "horizon", "rows_per_split", "positive"),
    [
        (date(2000, 1, 1), 10, 1, (9, 0, 0), (9, date(2002, 1, 1))),
        (date(2000, 1, 1), 10, 4, (6, 0, 0), (6, date(2001, 4, 1))),
        (date(2000, 1, 1), 2.5, 1, (2, 0, 0), (2, date(2000, 4, 1))),
        (date(2000, 1, 1), None, 1, (28, 4, 3), None),
        (date(2000, 1, 1), -1e300, 1, (0, 0, 0), None),
        (date(2000, 11, 30), 4, 1, (3, 0, 0), (3, date(2001, 5, 30))),
        (date(2000, 11, 30), 4, 4, (0, 0, 0), None),
        (date(2006, 12, 31), 7, 1, (1, 4, 1), (6, date(2008, 3, 31))),
        (date(2008, 9, 30), None, 1, (0, 0, 1), None),
        (date(2008, 10, 1), None, 1, (0, 0, 0), None),
        (date(2008, 7, 1), 6, 1, (0, 0, 5), (5, date(2009, 7, 1))),
        (None, 3, 1, (0, 0, 2), (2, None)),
    ],
)
def test_single_policy_split_counts_and_label(
    spark, issued, duration, horizon, rows_per_split, positive
):
    policy = table(
        spark, "policies", {"issue_date": issued, "duration": duration, **SURRENDERED}
    )
    rows = build_panel(
        policy, PanelSettings(horizon_qtrs=horizon, duration_scale=1)
    ).collect()
    counts = Counter(row.split for row in rows)
    assert (counts["train"], counts["val"], counts["test"]) == rows_per_split
    events = [(row.tenure_qtr, row.as_of_date) for row in rows if row.y_surrender_next]
    assert events == ([positive] if positive else [])


def test_detects_durations_in_hundredths(spark):
    policies = table(
        spark, "policies", {"duration": 0.10, **SURRENDERED}, {"duration": None}
    )
    assert to_sorted_tuples(split_summary(build_panel(policies))) == [
        ("test", 3, 0),
        ("train", 37, 1 / 37),
        ("val", 4, 0),
    ]


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.integers(0, 220),
    st.lists(st.sampled_from([4.0, 4.99, 5.0, 5.02, 60.0, math.nan, None]), max_size=4),
)
def test_duration_scale_uses_interpolated_percentile(spark, n_short, other_durations):
    durations = [1.0] * n_short + other_durations
    finite_durations = [
        value for value in durations if value is not None and math.isfinite(value)
    ]
    percentile = np.quantile(finite_durations, 0.99) if finite_durations else None
    policies = table(spark, "policies", *({"duration": value} for value in durations))
    assert duration_percentile(policies) == pytest.approx(percentile)
    assert detect_duration_scale(policies) == (
        100 if finite_durations and percentile < 5 else 1
    )


def test_duration_above_max_quarters_raises(spark):
    policies = table(spark, "policies", {"duration": 500.0})
    with pytest.raises(SparkRuntimeException, match="Policy 1 lasts 500 quarters"):
        build_panel(policies, PanelSettings(max_quarters=400)).collect()


def test_duration_overflowing_int32_raises_instead_of_truncating(spark):
    with pytest.raises(SparkRuntimeException, match="Policy 1 lasts 1.0E12 quarters"):
        build_panel(table(spark, "policies", {"duration": 1e12})).collect()


def test_long_policy_is_fully_exploded_in_chunks(spark):
    panel = build_panel(table(spark, "policies", {"duration": 2050.0}))
    assert to_sorted_tuples(panel, "tenure_qtr") == [
        (tenure,) for tenure in range(1, 2050)
    ]
    assert get_query_plan(panel).count("Generate") == 2


@pytest.mark.parametrize("missing", ["duration", "allcause"])
def test_missing_column_error_includes_column_name(spark, missing):
    with pytest.raises(InputError, match=missing):
        build_panel(table(spark, "policies", {}).drop(missing))


@pytest.mark.parametrize(
    "changes", [{"horizon_qtrs": 0}, {"val_end": date(2000, 1, 1)}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(InputError):
        PanelSettings(**changes)


def test_split_profile_distinguishes_null_split_from_total(spark):
    panel = frame(
        spark, "policy_id int, split string, y int", [(1, "train", 1), (1, None, 0)]
    )
    profile = to_sorted_tuples(split_profile(panel, ["y"]), "split", "n", "n_policies")
    assert profile == [(None, 1, 1), ("all", 2, 1), ("train", 1, 1)]


@pytest.mark.parametrize("name", ["panel.parquet", "panel.csv"])
def test_rerun_overwrites_panel_and_manifest(spark, tmp_path, name):
    raw_path = write_parquet_file(
        tmp_path / "policies.PARQUET", "policies", [{"duration": 10.0, **SURRENDERED}]
    )
    out_path = str(tmp_path / "new" / "folder" / name)
    build_policy_panel(spark, raw_path, out_path)
    rebuilt = build_policy_panel(
        spark,
        raw_path,
        out_path,
        PanelSettings(4, include_djia=True, train_end=date(2000, 6, 30)),
    )

    assert "djia" in rebuilt.columns
    assert_same_rows(read_panel(spark, out_path).select(rebuilt.columns), rebuilt)
    manifest = json.loads((Path(out_path).parent / "manifest.json").read_text())
    assert (
        manifest["horizon_qtrs"],
        manifest["duration_scale"],
        manifest["raw_path"],
    ) == (4, 1, raw_path)
    assert to_sorted_tuples(
        read_manifest(spark, out_path), "split", "n", "surrender_rate"
    ) == [("train", 2, 0), ("val", 4, 0.25)]


def test_manifest_matches_written_panel(spark, small_tables):
    manifest = portfolio.panel_manifest(spark, small_tables)
    assert_same_rows(
        manifest.select("split", "n", "surrender_rate"),
        run_sql_file("split_summary", small_tables),
    )
    recorded_settings = manifest.drop(
        "split", "n", "surrender_rate", "raw_path", "out_path"
    ).distinct()
    assert to_sorted_tuples(recorded_settings) == [
        (1, False, date(2008, 12, 31), date(2006, 12, 31), date(2007, 12, 31), 1)
    ]


def test_reading_missing_or_empty_panel_raises(spark, tmp_path):
    out_path = str(tmp_path / "panel.parquet")
    with pytest.raises(InputError, match="no table"):
        read_panel(spark, out_path)
    assert build_policy_panel(
        spark, write_parquet_file(tmp_path / "none.parquet", "policies", []), out_path
    ).isEmpty()
    with pytest.raises(InputError, match="empty"):
        read_panel(spark, out_path)


@pytest.mark.parametrize(
    "splits",
    [
        ["train"],
        ["val"],
        ["test"],
        ["val", "test"],
        ["train", "val"],
        ["train", "test"],
    ],
)
def test_building_selected_splits_matches_filtering_full_panel(
    spark, awkward_tables, splits
):
    policies = load(spark, awkward_tables, "policies")
    mid_month_settings = PanelSettings(
        train_end=date(2004, 2, 14), val_end=date(2005, 11, 1), duration_scale=1
    )
    assert_same_rows(
        build_panel(policies, mid_month_settings, splits),
        filter_splits(build_panel(policies, mid_month_settings), *splits),
    )

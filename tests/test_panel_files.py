"""Each CSV panel file is read by a single task, so the file count must grow with the number of policies."""

from lapsewatch.features import panel
from lapsewatch.queries import portfolio
from tests.compare import assert_same_rows


def test_csv_panel_file_count_scales_with_policy_count(
    spark, awkward_tables, monkeypatch, tmp_path
):
    default_df = portfolio.build_panel_from_csv(
        spark, awkward_tables, str(tmp_path / "usual")
    )
    monkeypatch.setattr(panel, "POLICIES_PER_TASK", 2)
    repartitioned_df = portfolio.build_panel_from_csv(
        spark, awkward_tables, str(tmp_path / "finer")
    )
    assert len(repartitioned_df.inputFiles()) > len(default_df.inputFiles())
    assert_same_rows(repartitioned_df, default_df)

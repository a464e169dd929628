"""Queries that export and ingest raw policy files, and build and summarize the policy-quarter panel."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features import panel, profiles
from lapsewatch.plans import portfolio
from lapsewatch.queries import inputs
from lapsewatch.sources.files import join
from lapsewatch.sources.tables import load, table_path


def export_policies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the portfolio as raw Parquet and CSV with new sequential ids, and read the CSV back."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    policies = load(spark, data_dir, "policies")
    return portfolio.export_policies(
        policies,
        join(output_dir, "raw_policies.parquet"),
        join(output_dir, "raw_policies.csv"),
    )


def ingest_policy_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into a typed policy table, filling missing ids and quarantining malformed lines."""
    lines_path = table_path(data_dir, "policy_csv_lines")
    return portfolio.ingest_policy_csv(
        spark, lines_path, inputs.resolve_output_dir(spark, out_dir)
    )


def build_policy_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per policy and quarter at risk, with its time split and next-quarter labels."""
    out_path = join(inputs.resolve_output_dir(spark, out_dir), "panel.parquet")
    return portfolio.build_policy_panel(
        spark, table_path(data_dir, "policies"), out_path
    )


def build_panel_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV panel with a one-year horizon and the market column, directly from raw CSV lines."""
    out_path = join(inputs.resolve_output_dir(spark, out_dir), "panel.csv")
    settings = panel.PanelSettings(horizon_qtrs=4, include_djia=True)
    return portfolio.build_panel_from_csv(
        spark, table_path(data_dir, "policy_csv_lines"), out_path, settings
    )


def panel_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panel and return the settings and split sizes recorded in its manifest."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    build_policy_panel(spark, data_dir, output_dir)
    return portfolio.read_manifest(spark, join(output_dir, "panel.parquet"))


def survival_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's event time and observed time in quarters, and whether it is included in the panel."""
    return panel.build_survival_base(load(spark, data_dir, "policies"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the policy-quarter count and next-quarter surrender rate of each time split."""
    return profiles.split_summary(inputs.panel(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, policies and events for each target, per split and overall."""
    return profiles.split_profile(inputs.panel(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that offset each target's class imbalance in the training split."""
    return profiles.class_weights(inputs.panel(spark, data_dir, "train"))


def hazard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cause-specific hazards, persistency and cumulative surrender by premium frequency and tenure."""
    return profiles.hazard_table(inputs.panel(spark, data_dir))

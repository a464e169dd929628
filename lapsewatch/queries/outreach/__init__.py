"""Queries that select policies for outreach after each scoring run."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import outreach
from lapsewatch.plans import contacts
from lapsewatch.queries import inputs
from lapsewatch.sources.tables import load


def outreach_top_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 1,000 highest-risk policies per run, with agent and channel."""
    scores = inputs.load_current_scores(spark, data_dir)
    policies = load(spark, data_dir, "policies")
    return contacts.write_top_k(
        scores, policies, inputs.resolve_output_dir(spark, out_dir)
    )


def outreach_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all high-risk policies per run, with agent and channel."""
    scores = inputs.load_current_scores(spark, data_dir)
    policies = load(spark, data_dir, "policies")
    return contacts.write_high_risk(
        scores, policies, inputs.resolve_output_dir(spark, out_dir)
    )


def outreach_budget(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the contacts with the highest expected value that fit within each run's budget."""
    return contacts.write_budgeted_contacts(
        inputs.load_scores_with_expected_value(spark, data_dir),
        inputs.resolve_output_dir(spark, out_dir),
    )


def calibrated_outreach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate each run on the outcomes known as of its run date, then select contacts within its budget."""
    tables = (
        load(spark, data_dir, table)
        for table in ("terminations", "policies", "products")
    )
    scores = inputs.load_current_risks(spark, data_dir)
    return contacts.write_calibrated_contacts(
        scores, *tables, inputs.resolve_output_dir(spark, out_dir)
    )


def expected_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contacts, cost and expected value at each risk threshold, with the optimal threshold per run."""
    return outreach.compute_expected_value_curve(
        inputs.load_scores_with_expected_value(spark, data_dir)
    )


def outreach_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each contact rule on past runs, reporting lapses captured and expected versus realised value."""
    return outreach.backtest_rules(
        inputs.load_scores_with_expected_value(spark, data_dir),
        inputs.terminations(spark, data_dir),
    )

"""Queries that score the panel, requests and policy snapshots with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import (
    BASELINE_MODEL,
    DEFAULT_TARGET,
    NETWORK_MODEL,
    PANEL_KEY,
    TERM_MODEL,
)
from lapsewatch.features.records import get_latest_scorable_run
from lapsewatch.models.routing import with_route
from lapsewatch.models.store import Registry
from lapsewatch.plans import scoring, validation
from lapsewatch.queries import inputs
from lapsewatch.sources.files import join
from lapsewatch.sources.tables import load


def logreg_panel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's label and its score from the saved baseline."""
    scored_df = inputs.load_saved_model(spark, data_dir, BASELINE_MODEL).score(
        inputs.panel(spark, data_dir)
    )
    return scored_df.selectExpr(
        *PANEL_KEY, "split", f"{DEFAULT_TARGET} AS y_true", "y_prob"
    )


def network_test_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each test row's label and its score from the saved network."""
    out_path = join(
        inputs.resolve_output_dir(spark, out_dir), "test_predictions.parquet"
    )
    model = inputs.load_saved_model(spark, data_dir)
    return validation.write_test_predictions(
        inputs.panel(spark, data_dir, "test"), model, out_path
    )


def model_registry_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all saved models to a registry and verify that the reloaded models reproduce the panel scores."""
    registry = Registry(
        spark, join(inputs.resolve_output_dir(spark, out_dir), "registry")
    )
    return validation.publish_and_verify(
        inputs.saved_models(spark, data_dir), registry, inputs.panel(spark, data_dir)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the eight fields of each scoring request and report every validation error."""
    return scoring.validate_requests(
        load(spark, data_dir, "score_requests"),
        inputs.resolve_output_dir(spark, out_dir),
    )


def score_request_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score valid requests with the saved network and quarantine invalid ones."""
    requests = load(spark, data_dir, "score_requests")
    return scoring.score_requests(
        requests,
        inputs.load_saved_model(spark, data_dir),
        inputs.resolve_output_dir(spark, out_dir),
    )


def batch_scoring_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch score every run date with both models, writing versioned scores, outreach lists, drift and audit output."""
    models = inputs.saved_models(spark, data_dir, BASELINE_MODEL, NETWORK_MODEL)
    snapshots = load(spark, data_dir, "policy_snapshots")
    return scoring.run_batch_scoring(
        snapshots, models, inputs.resolve_output_dir(spark, out_dir)
    )


def refreshed_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain both models, load them from the registry, and score the feature view for every run date."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    snapshots = load(spark, data_dir, "policy_snapshots")
    registry, versions = inputs.retrain_models(spark, data_dir, output_dir)
    return scoring.run_view_scoring(
        snapshots,
        inputs.load_view_sources(spark, data_dir),
        registry,
        versions,
        output_dir,
    )

"""Shared input loaders for the query modules."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import NETWORK_MODEL
from lapsewatch.evaluation.metrics import filter_valid_scores
from lapsewatch.features import records, view
from lapsewatch.features.outcomes import labelled_history
from lapsewatch.features.panel import PanelSettings, build_panel, repartition_policies
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.models.store import Registry, models_from_table
from lapsewatch.operators.execution import materialize
from lapsewatch.outreach import with_expected_value
from lapsewatch.plans import refresh
from lapsewatch.sources.files import make_temp_path, join
from lapsewatch.sources.tables import load, read_table, table_path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or make_temp_path(spark, "output")


def panel(
    spark: SparkSession, data_dir: str, *splits: str, include_djia: bool = False
) -> DataFrame:
    """Build the default panel, or only the given splits. Recomputing it is cheaper than reading it from storage."""
    policies = load(spark, data_dir, "policies")
    settings = PanelSettings(include_djia=include_djia).with_scale_of(policies)
    return build_panel(repartition_policies(policies), settings, splits)


def saved_models(spark: SparkSession, data_dir: str, *names: str) -> list[RiskModel]:
    return models_from_table(
        read_table(spark, table_path(data_dir, "saved_models")), *names
    )


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = NETWORK_MODEL
) -> RiskModel:
    return saved_models(spark, data_dir, name)[0]


def load_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(load(spark, data_dir, "holdout_predictions"))


def load_current_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_latest_snapshots(load(spark, data_dir, "policy_snapshots"))


def load_scorable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_scorable_snapshots(load(spark, data_dir, "policy_snapshots"))


def load_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_latest_scores(load(spark, data_dir, "score_log"))


def load_current_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the key and `lapse_risk` of the current scores, materialized for jobs that read them repeatedly."""
    return materialize(
        load_current_scores(spark, data_dir).select(*records.SCORE_KEY, "lapse_risk")
    )


def load_scores_with_expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = load(spark, data_dir, "policies")
    products = load(spark, data_dir, "products")
    return with_expected_value(load_current_scores(spark, data_dir), policies, products)


def terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_effective_terminations(load(spark, data_dir, "terminations"))


def load_labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_history(
        load_scorable_snapshots(spark, data_dir), terminations(spark, data_dir)
    )


def load_view_sources(spark: SparkSession, data_dir: str) -> view.Sources:
    return view.Sources(
        *(load(spark, data_dir, source.name) for source in fields(view.Sources))
    )


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return view.feature_view(
        load_scorable_snapshots(spark, data_dir), load_view_sources(spark, data_dir)
    )


def retrain_models(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[Registry, dict[str, str]]:
    """Retrain and publish the baseline and network; return the registry under `output_dir` and their new versions."""
    registry = Registry(spark, join(output_dir, "registry"))
    train_df = refresh.training_rows(
        feature_view(spark, data_dir), terminations(spark, data_dir)
    )
    return registry, {
        name: model.version
        for name, model in refresh.publish_new_models(train_df, registry).items()
    }

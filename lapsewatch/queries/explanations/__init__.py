"""Model explainability queries."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import (
    BASELINE_MODEL,
    DEFAULT_TARGET,
    NETWORK_MODEL,
    SNAPSHOT_KEY,
)
from lapsewatch.explain import coefficients, dependence, importance
from lapsewatch.features import records
from lapsewatch.queries import inputs
from lapsewatch.sources.files import join
from lapsewatch.sources.tables import load, read_table, table_path


def sampled_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved network's permutation importance on a validation sample with a row limit per class."""
    val_df = inputs.panel(spark, data_dir, "val")
    return importance.sampled_permutation_importance(
        val_df, inputs.load_saved_model(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved network's mean test score while varying one feature at a time over a grid."""
    test_df = inputs.panel(spark, data_dir, "test")
    return dependence.partial_dependence(
        test_df, inputs.load_saved_model(spark, data_dir)
    )

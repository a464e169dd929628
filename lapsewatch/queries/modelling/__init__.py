"""Feature encoding and model training queries on the panel."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import MARKET_CHANGE_COL, NUMERIC_FEATURES, PANEL_KEY
from lapsewatch.features import encoding
from lapsewatch.features.panel import filter_splits
from lapsewatch.models.store import Registry
from lapsewatch.operators.bounded import create_local_df
from lapsewatch.plans import end_to_end, experiments, forecast, portfolio
from lapsewatch.queries import inputs
from lapsewatch.sources.files import join
from lapsewatch.sources.tables import load, table_path


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of each category value in the training split, with cardinalities and embedding dimensions."""
    return encoding.category_vocabulary(inputs.panel(spark, data_dir, "train"))


def numeric_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training mean and standard deviation of each numeric feature, including the market column."""
    train_df = inputs.panel(spark, data_dir, "train", include_djia=True)
    return encoding.numeric_moments(train_df, (*NUMERIC_FEATURES, MARKET_CHANGE_COL))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistic model's design matrix: one-hot categories followed by standardised numeric features."""
    panel = inputs.panel(spark, data_dir)
    encoder = encoding.Encoder.for_indicators(filter_splits(panel, "train"))
    return encoder.encode(panel).select(
        *PANEL_KEY, "split", encoder.indicator_vector().alias("features")
    )


def embed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each panel row as the saved network's dense input vector."""
    model = inputs.load_saved_model(spark, data_dir)
    encoded_df = model.encoder.encode(inputs.panel(spark, data_dir))
    return encoded_df.select(*PANEL_KEY, model.input_vector().alias("input_vector"))


def end_to_end_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the export, panel build and both trainers, resuming from any output in `out_dir`; return the metrics."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    end_to_end.run_stages(spark, table_path(data_dir, "policies"), output_dir)
    return end_to_end.read_results(spark, output_dir)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the baseline at the start of each of the last five years and evaluate it on that year."""
    return experiments.run_rolling_backtest(inputs.panel(spark, data_dir))


def market_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much leakage from the last-observed market column inflates the baseline's metrics."""
    return experiments.check_market_leakage(
        inputs.panel(spark, data_dir, include_djia=True)
    )


def _write_panel(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    path = join(output_dir, "panel.parquet")
    portfolio.build_policy_panel(spark, table_path(data_dir, "policies"), path)
    return path

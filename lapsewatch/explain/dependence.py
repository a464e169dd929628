"""Partial dependence: the mean score when one feature is set to a grid value in every row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features.encoding import Encoder, encoded_name
from lapsewatch.functions.arrays import constant_array
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.execution import get_shuffle_partitions

# Grid values for numeric features, before standardisation.
NUMERIC_GRIDS = {
    "tenure_qtr": (1, 4, 8, 16, 32, 48),
    "annual_premium": (-1, -0.5, 0, 1, 2, 4),
}

# Fallback grid for other numeric features, in standard deviations from the mean.
DEFAULT_GRID = (-2, -1, 0, 1, 2)

_GRID_POINT_TYPE = "struct<feature: string, point_no: int, category: string, grid_value: double, encoded: double>"


def partial_dependence(
    df: DataFrame,
    model: RiskModel,
    numeric_grids: Mapping[str, Sequence[float]] = NUMERIC_GRIDS,
) -> DataFrame:
    """Compute the mean score per feature and grid point. Categorical features use the model's vocabulary as their grid.

    Rows with identical encoded features are scored once and weighted by their count.
    """
    encoder = model.encoder
    grid = constant_array(_build_grid_points(encoder, numeric_grids), _GRID_POINT_TYPE)
    distinct_inputs_df = (
        encoder.encode(df).groupBy(encoder.columns).agg(F.count("*").alias("n"))
    )
    # Use a fixed partition count, because the rows are about to be exploded and scored.
    exploded_df = (
        distinct_inputs_df.repartition(get_shuffle_partitions(df.sparkSession))
        .select("*", F.posexplode(grid).alias("_at", "_point"))
        .withColumns(
            {
                encoded_name(name): F.when(
                    F.col("_point.feature") == name, F.col("_point.encoded")
                ).otherwise(F.col(encoded_name(name)))
                for name in encoder.features
            }
        )
    )
    mean_scores_df = (
        exploded_df.withColumn("y_prob", model.risk())
        .groupBy("_at")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(n * y_prob) / sum(n) AS mean_score"))
    )
    return (
        mean_scores_df.withColumn("_point", F.get(grid, "_at"))
        .select("_point.*", "n", "mean_score")
        .drop("encoded")
    )


def _build_grid_points(
    encoder: Encoder, numeric_grids: Mapping[str, Sequence[float]]
) -> list[dict]:
    categorical_points = [
        {"feature": name, "point_no": point_no, "category": value, "encoded": point_no}
        for name, values in zip(encoder.cat_cols, encoder.cat_values)
        for point_no, value in enumerate(values, 1)
    ]
    numeric_points = [
        {
            "feature": name,
            "point_no": point_no,
            "grid_value": value,
            "encoded": (value - mean) / std,
        }
        for name, mean, std in zip(encoder.num_cols, encoder.num_mean, encoder.num_std)
        for point_no, value in enumerate(
            numeric_grids.get(name) or [mean + z * std for z in DEFAULT_GRID], 1
        )
    ]
    return categorical_points + numeric_points

"""Extract the coefficients of a logistic regression model with their feature names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.errors import ModelError
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.bounded import create_local_df

TOP_COEFFICIENTS = 25

_SAVED_MODEL_SCHEMA = (
    "model_name string, cat_cols array<string>, cat_values array<array<string>>, num_cols array<string>, "
    "embedding_tables array<array<array<double>>>, layer_weights array<array<array<double>>>, "
    "layer_biases array<array<double>>"
)


def coefficient_table(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return one row per model input, in input order. Numeric feature coefficients are per standard deviation."""
    return saved_coefficient_table(
        create_local_df(spark, [model.to_record()], _SAVED_MODEL_SCHEMA), model.name
    )


def saved_coefficient_table(saved_models_df: DataFrame, model_name: str) -> DataFrame:
    """Build `coefficient_table` from a row of a saved-models table without collecting the model to the driver."""
    one_hot_names_sql = "zip_with(cat_cols, cat_values, (c, known) -> transform(known, v -> c || '_' || ifnull(v, 'None')))"
    model_df = saved_models_df.filter(F.col("model_name") == model_name).selectExpr(
        f"concat(flatten({one_hot_names_sql}), num_cols) AS names",
        "get(get(layer_weights, 0), 0) AS coefs",
        "get(get(layer_biases, 0), 0) AS intercept",
        "size(embedding_tables) = 0 AND size(flatten(layer_weights)) = 1 AS is_linear",
    )
    shape = model_df.selectExpr(
        "is_linear", "size(names) AS n_names", "size(coefs) AS n_coefs"
    ).first()
    if shape is None:
        raise ModelError(f"There is no saved model named {model_name}.")
    if not shape.is_linear:
        raise ModelError(
            f"Model {model_name} is not linear, so it has no coefficient per input."
        )
    if shape.n_names != shape.n_coefs:
        raise ModelError(
            f"Model {model_name} has {shape.n_names} inputs but {shape.n_coefs} coefficients."
        )
    return model_df.selectExpr(
        "posexplode(arrays_zip(names, coefs))", "intercept"
    ).selectExpr(
        "pos + 1 AS input_no",
        "col.names AS feature",
        "col.coefs AS coef",
        "abs(col.coefs) AS abs_coef",
        "intercept",
    )


def top_coefficients(
    coefficients_df: DataFrame, top_n: int = TOP_COEFFICIENTS
) -> DataFrame:
    """Return the `top_n` inputs by signed coefficient, including negative ones if too few are positive."""
    sort_cols = [F.desc("coef"), "feature", "input_no"]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("driver_rank")
    return (
        coefficients_df.orderBy(*sort_cols)
        .limit(top_n)
        .select(rank, "feature", "coef", "abs_coef")
    )

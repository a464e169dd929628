"""Route each policy to a scoring model, either by product family or by routes learned from past outcomes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import SNAPSHOT_KEY
from lapsewatch.evaluation.metrics import curve_metrics
from lapsewatch.functions.numbers import finite
from lapsewatch.functions.text import category
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.models.scoring import predictions
from lapsewatch.operators.bounded import broadcast_if_small

# Shrinkage strength: at this many events, a product's own ROC-AUC and the portfolio's have equal weight.
PRIOR_EVENTS = 50


def score_by_route(
    df: DataFrame,
    route_col: str,
    models: Mapping[str, RiskModel],
    key_cols: Sequence[str] = SNAPSHOT_KEY,
) -> DataFrame:
    """Score each row with only the model selected by `route_col`. `df` is scanned once per model."""
    scored_dfs = (
        model.score(df.filter(F.col(route_col) == route), "lapse_risk").select(
            *key_cols,
            route_col,
            F.lit(model.name).alias("model_name"),
            F.lit(model.version).alias("model_version"),
            "lapse_risk",
        )
        for route, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def learn_routes(
    history_df: DataFrame,
    models: Sequence[RiskModel],
    label_col: str,
    default_route: str,
) -> DataFrame:
    """Select a `route` per `product_code`: the model with the best ROC-AUC outside the 'test' split.

    A product's ROC-AUC is shrunk towards the model's event-weighted mean over all products, so a product
    with few events follows the portfolio. If no ROC-AUC is available, the route is `default_route`. Test rows
    are only used to evaluate the selection: `test_roc_auc` against the default model's `default_test_roc_auc`.
    """
    group_cols = ["product_code", "held_out", "model_name"]
    prepared_df = history_df.withColumns(
        {"product_code": category("product_code"), "held_out": F.col("split") == "test"}
    )
    predictions_df = predictions(
        prepared_df, {model.name: model for model in models}, label_col, group_cols[:2]
    )
    metrics_df = curve_metrics(predictions_df, group_cols).withColumn(
        "roc_auc", finite("roc_auc")
    )
    candidates_df = metrics_df.groupBy("product_code", "model_name").agg(
        F.expr("sum(IF(held_out, 0, n)) AS fit_rows"),
        F.expr("sum(IF(held_out, 0, bigint(round(n * base_rate)))) AS fit_events"),
        F.expr("max(roc_auc) FILTER (WHERE NOT held_out) AS fit_roc_auc"),
        F.expr("sum(IF(held_out, n, 0)) AS test_rows"),
        F.expr("max(roc_auc) FILTER (WHERE held_out) AS test_roc_auc"),
    )

    # From here on there is one row per product and model.
    model_window = Window.partitionBy("model_name")
    product_window = Window.partitionBy("product_code")
    weight = F.expr("IF(fit_roc_auc IS NULL, 0, fit_events)")
    weighted_auc = weight * F.coalesce("fit_roc_auc", F.lit(0.0))
    portfolio_auc = F.try_divide(
        F.sum(weighted_auc).over(model_window), F.sum(weight).over(model_window)
    )
    is_default = F.col("model_name") == default_route
    rank_window = product_window.orderBy(
        F.desc("shrunk_roc_auc"), is_default.desc(), "model_name"
    )
    return (
        candidates_df.withColumn(
            "shrunk_roc_auc",
            (weighted_auc + PRIOR_EVENTS * portfolio_auc) / (weight + PRIOR_EVENTS),
        )
        .withColumn(
            "default_test_roc_auc",
            F.max(F.when(is_default, F.col("test_roc_auc"))).over(product_window),
        )
        .withColumn("choice", F.row_number().over(rank_window))
        .filter("choice = 1")
        .select(
            "product_code",
            F.col("model_name").alias("route"),
            "fit_rows",
            "fit_events",
            "fit_roc_auc",
            "shrunk_roc_auc",
            "test_rows",
            "test_roc_auc",
            "default_test_roc_auc",
        )
    )


def with_route(df: DataFrame, routes_df: DataFrame, default_route: str) -> DataFrame:
    """Add the learned `route` for each row's product, falling back to `default_route` for unmatched products."""
    lookup_df = broadcast_if_small(
        routes_df.select(F.col("product_code").alias("_product"), "route")
    )
    routed_df = df.join(
        lookup_df, category("product_code") == F.col("_product"), "left"
    )
    return routed_df.drop("_product").fillna(default_route, "route")

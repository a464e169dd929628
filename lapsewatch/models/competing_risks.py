"""Competing-risks model: a single neural network that predicts all policy termination causes."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import TERMINATION_CAUSES, PANEL_KEY
from lapsewatch.features.encoding import Encoder
from lapsewatch.models.network import (
    NetworkSettings,
    TrainedNetwork,
    initial_parameters,
    require_both_periods,
    stop_early,
    train_epochs,
)
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.execution import cached, run_concurrently

OUTCOMES = (*TERMINATION_CAUSES, "stay")


def fit_competing_risks(
    train_df: DataFrame,
    val_df: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
) -> TrainedNetwork:
    """Fit next-quarter probabilities for each termination cause and for staying, which sum to 1.

    Class weights are the inverse square root of class frequency, so rare causes influence the shared layers
    without the noise of full class balancing. A class weight only shifts its outcome's logit by log(weight),
    so subtracting that from the output biases recovers calibrated probabilities. Early stopping uses the
    weighted log-likelihood on `val_df`.
    """
    labels = _soft_labels()
    _, (n_rows, *counts), encoder = run_concurrently(
        train_df.sparkSession,
        lambda: require_both_periods(train_df, val_df),
        train_df.agg(F.count("*"), *map(F.sum, labels)).first,
        lambda: Encoder.for_embeddings(train_df),
    )
    # Floor the counts at 0.5 to keep the logarithms finite for a cause with no events.
    base_rates = np.maximum(counts, 0.5) / n_rows
    class_weights = 1 / np.sqrt(base_rates)
    weighted_labels = [
        label * weight for label, weight in zip(labels, class_weights.tolist())
    ]

    parameters = initial_parameters(encoder, settings, len(OUTCOMES))
    untrained = RiskModel(
        encoder, parameters, name="competing_risks", outcomes=OUTCOMES
    )
    initial_model = _shift_output_bias(untrained, np.log(class_weights * base_rates))
    holdout_df = (
        encoder.encode(val_df)
        .withColumns(dict(zip(OUTCOMES, weighted_labels)))
        .select(*encoder.columns, *OUTCOMES)
    )

    def validate(model: RiskModel) -> dict[str, Any]:
        log_likelihood = " + ".join(
            f"{name} * ln(greatest(p.p_{name}, 1e-300))" for name in OUTCOMES
        )
        scored_df = holdout_df.withColumn("p", model.outcome_probabilities())
        metrics_df = scored_df.selectExpr(
            "count(*) AS val_rows", f"avg({log_likelihood}) AS val_log_likelihood"
        )
        return metrics_df.first().asDict()

    with cached(holdout_df):
        epochs = train_epochs(
            initial_model, train_df, n_rows, PANEL_KEY, weighted_labels, settings
        )
        trained = stop_early(
            train_df.sparkSession,
            epochs,
            validate,
            "val_log_likelihood",
            settings.patience,
        )

    unweighted_model = _shift_output_bias(trained.model, -np.log(class_weights))
    # Recalibrate, since dropout and early stopping leave the mean probabilities slightly off the training base rates.
    mean_probs = (
        predict_outcomes(unweighted_model, train_df, []).groupBy().avg().first()
    )
    return replace(
        trained,
        model=_shift_output_bias(
            unweighted_model, np.log(base_rates / np.array(mean_probs))
        ),
    )


def predict_outcomes(
    model: RiskModel, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `passthrough_cols` plus one probability column per outcome."""
    scored_df = model.encoder.encode(df).withColumn(
        "_probabilities", model.outcome_probabilities()
    )
    return scored_df.select(*passthrough_cols, "_probabilities.*")


def _soft_labels() -> list[Column]:
    """Return one soft label per outcome. A row flagged with several causes is split evenly between them."""
    labels = [F.col(f"y_{cause}_next") for cause in TERMINATION_CAUSES]
    n_causes = sum(labels)
    return [
        *(label / F.greatest(n_causes, F.lit(1)) for label in labels),
        (n_causes == 0).cast("double"),
    ]


def _shift_output_bias(model: RiskModel, shift: np.ndarray) -> RiskModel:
    *hidden_biases, output_bias = model.parameters.biases
    return replace(
        model,
        parameters=model.parameters._replace(
            biases=[*hidden_biases, output_bias + shift]
        ),
    )

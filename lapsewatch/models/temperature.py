"""Temperature scaling: calibrate a model's scores by rescaling, and optionally shifting, their logits.

The calibrated score is sigmoid(logit / temperature + shift). Class weights offset all logits by a
constant, which the shift can correct but a temperature alone cannot.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import sigmoid
from lapsewatch.models import kernels
from lapsewatch.operators.bounded import broadcast_if_small

SCORE_CLIP = 1e-6
MIN_TEMPERATURE, MAX_TEMPERATURE = 0.01, 100.0

# Maximum absolute logit shift for each calibration variant.
MAX_SHIFT = {"temperature": 0.0, "temperature_shift": 20.0}

# Clipped logits span less than 28, so a model's histogram never exceeds 280,000 rows per class.
LOGIT_RESOLUTION = 1e-4


def fit_temperatures(val_df: DataFrame) -> DataFrame:
    """Fit the `temperature` and `shift` that minimize log loss per `model_name` and `variant`.

    Models without both classes are skipped. A single pass aggregates the rows into a fine-grained logit histogram.
    Each bin is represented by its mean logit, so the error is on the order of the squared resolution.
    """

    def fit_variants(histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        arrays = [
            histogram_pdf[col_name].to_numpy(np.float64)
            for col_name in ("logit", "y_true", "n")
        ]
        variants = MAX_SHIFT if histogram_pdf["y_true"].nunique() == 2 else {}
        results = []
        for variant, max_shift in variants.items():
            slope, shift = kernels.fit_platt_scaling(
                *arrays, 1 / MAX_TEMPERATURE, 1 / MIN_TEMPERATURE, max_shift
            )
            results.append(
                (histogram_pdf["model_name"].iloc[0], variant, 1 / slope, shift)
            )
        return pd.DataFrame(
            results, columns=["model_name", "variant", "temperature", "shift"]
        )

    histogram_df = (
        val_df.withColumn("logit", _clipped_logit())
        .groupBy(
            "model_name",
            "y_true",
            F.floor(F.col("logit") / LOGIT_RESOLUTION).alias("cell"),
        )
        .agg(F.avg("logit").alias("logit"), F.count("*").alias("n"))
    )
    return histogram_df.groupBy("model_name").applyInPandas(
        fit_variants,
        "model_name string, variant string, temperature double, shift double",
    )


def apply_temperatures(scored_df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Return one row per score and calibration variant of its model, with `calibrated_logit` and `calibrated_prob`."""
    return (
        scored_df.join(broadcast_if_small(params_df), "model_name")
        .withColumn(
            "calibrated_logit", _clipped_logit() / F.col("temperature") + F.col("shift")
        )
        .withColumn("calibrated_prob", sigmoid(F.col("calibrated_logit")))
    )


def build_temperature_report(scored_df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Report the fitted parameters with their 'val' log loss and the 'test' Brier score before and after calibration."""
    margin_sql = "IF(y_true = 1, calibrated_logit, -calibrated_logit)"
    log_loss_sql = f"greatest(-{margin_sql}, 0) + log1p(exp(-abs({margin_sql})))"
    return (
        apply_temperatures(scored_df.where("split IN ('val', 'test')"), params_df)
        .groupBy(params_df.columns)
        .agg(
            F.expr(f"avg({log_loss_sql}) FILTER (WHERE split = 'val') AS val_log_loss"),
            F.expr(
                "avg(pow(y_prob - y_true, 2)) FILTER (WHERE split = 'test') AS brier_before"
            ),
            F.expr(
                "avg(pow(calibrated_prob - y_true, 2)) FILTER (WHERE split = 'test') AS brier_after"
            ),
        )
    )


def _clipped_logit() -> Column:
    clipped_prob = F.least(
        F.greatest("y_prob", F.lit(SCORE_CLIP)), F.lit(1 - SCORE_CLIP)
    )
    return F.ln(clipped_prob / (1 - clipped_prob))

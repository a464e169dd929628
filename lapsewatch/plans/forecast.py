"""Forecast the persistency of in-force policies by chaining a competing-risks model's quarterly hazards."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import TERMINATION_CAUSES, CENSOR_DATE
from lapsewatch.errors import InputError, ModelError
from lapsewatch.features.panel import PanelSettings, with_survival_times
from lapsewatch.models.competing_risks import OUTCOMES, predict_outcomes
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.execution import get_shuffle_partitions
from lapsewatch.sources.tables import table_path, write_table

FORECAST_QUARTERS = 8


def forecast_persistency(
    policies: DataFrame,
    model: RiskModel,
    censor_date: date = CENSOR_DATE,
    quarters: int = FORECAST_QUARTERS,
) -> DataFrame:
    """Return one row per forecast quarter for each policy in force on `censor_date`.

    All features except tenure are held constant. Each row has the quarter's outcome probabilities, the
    survival probability `p_in_force` at quarter end, and the cumulative incidence of each termination cause.
    """
    if tuple(model.outcomes) != OUTCOMES:
        raise ModelError(
            f"Model {model.name} does not predict the outcomes {', '.join(OUTCOMES)}."
        )
    if quarters < 1:
        raise InputError("A forecast must reach at least one quarter ahead.")
    survival_df = with_survival_times(
        policies, PanelSettings(censor_date=censor_date, duration_scale=1)
    )
    future_quarters = (
        survival_df.filter("duration_qtr IS NULL AND duration_obs_qtr >= 1")
        # Repartition before the explode to shuffle fewer rows; the windows below reuse this partitioning.
        .repartition(get_shuffle_partitions(policies.sparkSession), "policy_id")
        .withColumn("quarters_ahead", F.explode(F.sequence(F.lit(1), F.lit(quarters))))
        .withColumn(
            "tenure_qtr", F.expr("bigint(duration_obs_qtr) + quarters_ahead - 1")
        )
    )
    hazards = predict_outcomes(
        model, future_quarters, ["policy_id", "quarters_ahead", "tenure_qtr"]
    )
    policy_window = Window.partitionBy("policy_id").orderBy("quarters_ahead")
    incidence_cols = {
        f"cumulative_{cause}": F.sum(F.col(f"p_{cause}") * F.col("entering")).over(
            policy_window
        )
        for cause in TERMINATION_CAUSES
    }
    return (
        hazards.withColumn("p_in_force", F.product("p_stay").over(policy_window))
        .withColumn("entering", F.lag("p_in_force", default=1.0).over(policy_window))
        .withColumns(incidence_cols)
        .drop("entering")
    )


def write_forecast(
    policies: DataFrame,
    model: RiskModel,
    out_dir: str,
    censor_date: date = CENSOR_DATE,
    quarters: int = FORECAST_QUARTERS,
) -> DataFrame:
    """Write and return the per-policy forecast, and write expected termination and in-force counts per quarter."""
    forecast = forecast_persistency(policies, model, censor_date, quarters)
    written_df = write_table(forecast, table_path(out_dir, "policy_forecast"))
    totals = written_df.groupBy("quarters_ahead").agg(
        F.sum("p_in_force").alias("expected_in_force"),
        *(F.sum(f"cumulative_{cause}").alias(cause) for cause in TERMINATION_CAUSES),
    )
    quarter_window = Window.orderBy("quarters_ahead")
    termination_cols = {
        f"expected_{cause}": F.col(cause)
        - F.lag(cause, default=0.0).over(quarter_window)
        for cause in TERMINATION_CAUSES
    }
    write_table(
        totals.withColumns(termination_cols).drop(*TERMINATION_CAUSES),
        table_path(out_dir, "portfolio_forecast"),
    )
    return written_df

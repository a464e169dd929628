"""Lapses and premium that the scores put at risk, against what then happened."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import CENSOR_DATE, RUN_KEY, SNAPSHOT_KEY
from lapsewatch.features.outcomes import with_outcome
from lapsewatch.features.records import get_effective_terminations
from lapsewatch.functions.dates import horizon_end
from lapsewatch.functions.numbers import indicator
from lapsewatch.functions.text import category
from lapsewatch.models.run_calibration import (
    fit_run_calibration_maps,
    with_calibrated_risk,
)


def premium_at_risk(
    scores: DataFrame,
    scorable: DataFrame,
    notices: DataFrame,
    observed_until: date = CENSOR_DATE,
) -> DataFrame:
    """Per run and product: expected lapses and yearly premium at risk, and the actual figures once known.

    Logged scores are class-weighted and overstate the risk many times over, so each run is first calibrated
    on the outcomes known by its date. Its expectation is thus a true forecast that later outcomes never
    move, and `actual_to_expected` shows when a model's level is off. A model's first run has no history,
    and so no expectation.
    """
    # Both grow with the book, however small their share of the files makes them look.
    premiums = scorable.select(
        *SNAPSHOT_KEY, category("product_code").alias("product_code"), "premium_usd"
    )
    premiums = premiums.hint("merge")
    terminations = get_effective_terminations(notices).hint("merge")
    exposed = with_calibrated_risk(
        scores, fit_run_calibration_maps(scores, notices)
    ).join(premiums, list(SNAPSHOT_KEY))
    lapsed = F.when(
        horizon_end("as_of_date") <= observed_until,
        indicator(F.col("outcome") == "lapsed"),
    )
    return (
        with_outcome(exposed, terminations, observed_until)
        .withColumn("lapsed", lapsed)
        .groupBy(*RUN_KEY, "product_code")
        .agg(
            F.expr("count(*) AS policies"),
            F.expr("sum(premium_usd) AS premium_usd"),
            F.expr("sum(calibrated_risk) AS expected_lapses"),
            F.expr("sum(calibrated_risk * premium_usd) AS premium_at_risk"),
            F.expr("sum(lapsed) AS actual_lapses"),
            F.expr("sum(lapsed * premium_usd) AS premium_lapsed"),
        )
        .withColumn(
            "actual_to_expected", F.try_divide("actual_lapses", "expected_lapses")
        )
    )

"""Point-in-time calibration of each scoring run, using only the outcomes known on its run date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import RUN_KEY
from lapsewatch.features.records import (
    NOTICE_VERSION_COLS,
    filter_effective_terminations,
)
from lapsewatch.functions.dates import horizon_end
from lapsewatch.functions.numbers import indicator
from lapsewatch.models.isotonic import apply_isotonic, fit_to_histogram
from lapsewatch.operators.bounded import (
    broadcast_if_small,
    collect_distinct_values,
    to_local_relation,
)
from lapsewatch.operators.versions import get_latest_records


def fit_run_calibration_maps(scores: DataFrame, notices: DataFrame) -> DataFrame:
    """Fit an isotonic calibration map for each run with history. `scores` is scanned three times, so materialize it.

    A run's history is its model's earlier scores whose horizon had ended by the run date, labeled from the
    notices reported by that date. Data that arrives later cannot change the map.
    """
    runs_df = to_local_relation(
        scores.select("model_name", F.col("as_of_date").alias("run_date")).distinct(),
        "scoring runs",
    )
    run_dates = F.lit(collect_distinct_values(runs_df, "run_date")).cast("array<date>")
    later_run_dates = F.filter(
        run_dates, lambda run_date: run_date >= F.col("reported_at").cast("date")
    )
    run_notices_df = notices.withColumn("run_date", F.explode(later_run_dates))
    terminations_df = filter_effective_terminations(
        get_latest_records(
            run_notices_df, ["policy_id", "run_date"], NOTICE_VERSION_COLS
        )
    )

    # Count every score as a negative first, so only the few policies with a notice need per-run corrections.
    base_counts_df = scores.groupBy(*RUN_KEY, "lapse_risk").agg(
        F.count("*").alias("n"), F.lit(0).alias("positives")
    )
    already_terminated = F.col("effective_date") <= F.col("as_of_date")
    lapsed_in_horizon = (
        ~already_terminated
        & F.col("is_lapse")
        & (F.col("effective_date") <= horizon_end("as_of_date"))
    )
    # Force a sort-merge join: Spark estimates `terminations_df` from file size, ignoring the explode, and would broadcast it.
    terminated_df = scores.join(terminations_df.hint("merge"), "policy_id").filter(
        already_terminated | lapsed_in_horizon
    )
    corrections_df = terminated_df.select(
        *RUN_KEY,
        "lapse_risk",
        (-indicator(already_terminated)).alias("n"),
        indicator(lapsed_in_horizon).alias("positives"),
        "run_date"
    )
    histogram_df = (
        base_counts_df.join(broadcast_if_small(runs_df), "model_name")
        .unionByName(
            corrections_df.join(
                broadcast_if_small(runs_df), ["model_name", "run_date"], "left_semi"
            )
        )
        .filter(horizon_end("as_of_date") <= F.col("run_date"))
        .groupBy(
            "model_name",
            F.col("run_date").alias("as_of_date"),
            F.col("lapse_risk").alias("y_prob"),
        )
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    )
    return fit_to_histogram(histogram_df.filter("n > 0"), RUN_KEY)


def with_calibrated_risk(
    scores: DataFrame, calibration_maps_df: DataFrame
) -> DataFrame:
    """Add `calibrated_risk`, which is null for runs without a calibration map."""
    return apply_isotonic(
        scores, calibration_maps_df, "left", "lapse_risk"
    ).withColumnRenamed("calibrated_prob", "calibrated_risk")

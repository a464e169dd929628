"""Completeness checks, outcome metrics and audit trail for scoring runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import CENSOR_DATE, LAPSE_TARGET, RUN_KEY, SNAPSHOT_KEY
from lapsewatch.evaluation.metrics import HEADLINE_METRICS, classification_report
from lapsewatch.features.outcomes import matured
from lapsewatch.features.records import (
    get_latest_scores,
    is_in_force,
    is_lapse,
    is_valid_score,
    get_effective_terminations,
)
from lapsewatch.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    to_local_relation,
)
from lapsewatch.operators.search import with_upper_bound_index

AUDIT_KEY = ("run_id", "as_of_date", "model_name", "model_version", "feature_version")

REPORTING_LAG_DAYS = (0, 30, 60, 90, 180, 365)


def get_due_runs(score_log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the models `due` on each run date, i.e. those logged on or before that date."""
    run_dates = score_log.select(*RUN_KEY).unionByName(
        snapshots.select("as_of_date"), allowMissingColumns=True
    )
    seen_models, models_by_date = set(), {}
    for row in collect_bounded(
        run_dates.distinct().orderBy("as_of_date"), "scoring runs"
    ):
        seen_models |= {row["model_name"]} - {None}
        models_by_date[row["as_of_date"]] = sorted(seen_models)
    records = (
        {"as_of_date": run_date, "due": models}
        for run_date, models in models_by_date.items()
        if models
    )
    return create_local_df(
        score_log.sparkSession, records, "as_of_date date, due array<string>"
    )


def reconcile_scores(
    scores: DataFrame, current_snapshots: DataFrame, due_runs: DataFrame
) -> DataFrame:
    """Return one row per due run and policy that is in force (`expected`) or was scored (`delivered`)."""
    in_force = current_snapshots.filter(is_in_force()).select(*SNAPSHOT_KEY)
    # A policy has at most one current score per model, so collect_list is bounded by the number of models.
    per_policy = (
        scores.select(*SNAPSHOT_KEY, "model_name")
        .unionByName(in_force, allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.bool_or(F.isnull("model_name")).alias("expected"),
            F.collect_list("model_name").alias("scored_by"),
        )
    )
    return (
        per_policy.join(broadcast_if_small(due_runs), "as_of_date")
        .withColumn("model_name", F.explode(F.expr("IF(expected, due, scored_by)")))
        .select(
            *RUN_KEY,
            "policy_id",
            "expected",
            F.expr("array_contains(scored_by, model_name) AS delivered"),
        )
    )


def summarize_run_completeness(reconciled: DataFrame, due_runs: DataFrame) -> DataFrame:
    """Count expected, delivered, missing and unexpected policies per due run, including runs that never executed."""
    runs = due_runs.select(F.explode("due").alias("model_name"), "as_of_date")
    return (
        reconciled.unionByName(runs, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count_if(expected) AS expected"),
            F.expr("count_if(delivered) AS delivered"),
            F.expr("count_if(NOT delivered) AS missing"),
            F.expr("count_if(NOT expected) AS unexpected"),
        )
        .withColumn("completeness", F.expr("try_divide(expected - missing, expected)"))
    )


def completeness_exceptions(reconciled: DataFrame) -> DataFrame:
    mismatched = reconciled.filter("expected != delivered")
    return mismatched.selectExpr(
        *RUN_KEY, "policy_id", "IF(expected, 'missing', 'unexpected') AS problem"
    )


def label_matured_cohorts(
    scores: DataFrame, terminations: DataFrame, observed_until: date = CENSOR_DATE
) -> DataFrame:
    """Label the scores whose prediction horizon has passed, returning `y_true` and `y_prob` for evaluation."""
    labelled = matured(scores, terminations, observed_until)
    return labelled.selectExpr(
        *RUN_KEY, "policy_id", f"{LAPSE_TARGET} AS y_true", "lapse_risk AS y_prob"
    )


def cohort_metrics(cohorts: DataFrame) -> DataFrame:
    """Compute ranking and calibration metrics for each matured run."""
    run_stats = cohorts.groupBy(*RUN_KEY).agg(
        F.sum("y_true").alias("lapses"), F.avg("y_prob").alias("mean_score")
    )
    report = classification_report(cohorts, RUN_KEY, ["policy_id"]).select(
        *RUN_KEY, *HEADLINE_METRICS
    )
    return run_stats.join(report, list(RUN_KEY))


def compute_reporting_lag(
    notices: DataFrame,
    feed_end: date | None = None,
    lag_days: Sequence[int] = REPORTING_LAG_DAYS,
) -> DataFrame:
    """Compute the share of each quarter's effective lapses first reported within `days_waited` of quarter end.

    Notices arrive late, so measuring a cohort too early undercounts lapses. `feed_end` is the last date the
    feed covers and defaults to the date of its latest notice. Lags that extend past it yield nulls. `is_mature`
    is false until the longest lag has elapsed: late notices are still missing, so the shares are overstated.
    """
    reported_on = F.col("reported_at").cast("date")
    feed_end = F.lit(feed_end or notices.agg(F.max(reported_on)).first()[0]).cast(
        "date"
    )
    notices = notices.filter(reported_on <= feed_end)
    first_notices = (
        notices.filter(is_lapse())
        .groupBy("policy_id")
        .agg(F.min(reported_on).alias("first_reported"))
    )
    quarter_end = F.last_day(F.add_months(F.trunc("effective_date", "quarter"), 2))
    lapses = (
        get_effective_terminations(notices)
        .filter("is_lapse")
        .join(first_notices, "policy_id")
    )
    days_covered = F.datediff(feed_end, "quarter_end")
    reported_count = F.when(
        F.col("days_waited") <= days_covered,
        F.expr("sum(IF(lag <= days_waited, count, 0))"),
    )
    return (
        lapses.groupBy(
            quarter_end.alias("quarter_end"),
            F.datediff("first_reported", quarter_end).alias("lag"),
        )
        .count()
        .withColumn("days_waited", F.explode(F.lit(list(lag_days))))
        .groupBy("quarter_end", "days_waited")
        .agg(F.expr("sum(count) AS lapses"), reported_count.alias("reported"))
        .withColumns(
            {
                "reported_share": F.expr("reported / lapses"),
                "is_mature": days_covered >= max(lag_days),
            }
        )
    )


def audit_trail(score_log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count each run's logged rows and its invalid, current, superseded and stale scores.

    A current score is stale if its snapshot was corrected after scoring. `input_version` is the latest
    extract for the run date that existed when the run finished.
    """
    per_run = (
        score_log.groupBy(
            *AUDIT_KEY, "policy_id", "scored_at", is_valid_score().alias("valid")
        )
        .count()
        .groupBy(*AUDIT_KEY)
        .agg(
            F.expr("max(scored_at) AS finished_at"),
            F.expr("sum(count) AS rows_logged"),
            F.expr("count_if(NOT valid) AS invalid_scores"),
            F.expr("count_if(valid) AS valid_scores"),
        )
    )
    run_stats = to_local_relation(per_run, "scoring runs")
    input_versions = _get_input_versions(
        run_stats.select("as_of_date", "finished_at").distinct(), snapshots
    )
    latest_extracts = snapshots.groupBy(*SNAPSHOT_KEY).agg(
        F.max("extracted_at").alias("extracted_at")
    )
    current_counts = (
        get_latest_scores(score_log)
        .join(latest_extracts, list(SNAPSHOT_KEY), "left")
        .groupBy(*AUDIT_KEY)
        .agg(
            F.expr("count(*) AS standing_scores"),
            F.expr("count_if(extracted_at > scored_at) AS stale_scores"),
        )
    )
    return (
        run_stats.join(input_versions, ["as_of_date", "finished_at"], "left")
        .join(current_counts, list(AUDIT_KEY), "left")
        .fillna(0, ["standing_scores", "stale_scores"])
        .selectExpr(
            *AUDIT_KEY,
            "finished_at",
            "input_version",
            "rows_logged",
            "invalid_scores",
            "standing_scores",
            "valid_scores - standing_scores AS replaced_scores",
            "stale_scores",
        )
    )


def _get_input_versions(finish_times: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest `extracted_at` as of each run date and finish time.

    Each extract is assigned only to the first run that finished at or after it, then carried forward
    to later runs with a running maximum.
    """
    times_by_date = finish_times.groupBy("as_of_date").agg(
        F.sort_array(F.collect_list("finished_at")).alias("times")
    )
    snapshots_with_times = snapshots.join(
        broadcast_if_small(times_by_date), "as_of_date"
    )
    just_before_extract = F.expr("extracted_at - INTERVAL 1 MICROSECOND")
    assigned_extracts = with_upper_bound_index(
        snapshots_with_times,
        "earlier",
        just_before_extract,
        F.col("times"),
        finish_times.count(),
    ).selectExpr("as_of_date", "get(times, earlier) AS finished_at", "extracted_at")
    running_window = Window.partitionBy("as_of_date").orderBy(
        F.asc_nulls_last("finished_at")
    )
    return (
        assigned_extracts.unionByName(finish_times, allowMissingColumns=True)
        .groupBy("as_of_date", "finished_at")
        .agg(F.max("extracted_at").alias("newest"))
        .select(
            "as_of_date",
            "finished_at",
            F.max("newest").over(running_window).alias("input_version"),
        )
    )

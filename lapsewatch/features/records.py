"""Deduplication and validation rules for snapshots, termination notices and logged scores.

Feeds contain duplicates, late corrections and out-of-order records. These rules select the same record
regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import SNAPSHOT_KEY
from lapsewatch.functions.arrays import matching_condition_names
from lapsewatch.functions.numbers import finite, holds, is_probability
from lapsewatch.operators.bounded import collect_distinct_values
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.versions import get_latest_records

SCORE_KEY = ("policy_id", "as_of_date", "model_name")

# Ordering columns for deduplication: the version with the highest values is kept.
SNAPSHOT_VERSION_COLS = ("extracted_at", "snapshot_id")
NOTICE_VERSION_COLS = ("reported_at", "notice_id")
SCORE_VERSION_COLS = ("scored_at", "run_id")

LAPSE_CAUSES = ("lapse", "surrender")


def get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot per policy and run date, even if it fails validation."""
    return get_latest_records(
        snapshots_df.filter("policy_id IS NOT NULL"),
        SNAPSHOT_KEY,
        SNAPSHOT_VERSION_COLS,
    )


def snapshot_rule_violations() -> dict[str, Column]:
    """Map each validation rule name to a condition that is true on violation. Nulls count as violations."""
    return {
        "bad_premium": ~holds(finite("premium_usd") >= 0),
        "bad_tenure": ~holds(F.expr("tenure_qtr >= 0")),
        "bad_dates": ~holds(F.expr("issue_date <= as_of_date")),
    }


def rejection_reasons() -> Column:
    """Return the names of the rules a snapshot violates, preceded by 'missing_id' if `policy_id` is null."""
    return matching_condition_names(
        {"missing_id": F.isnull("policy_id"), **snapshot_rule_violations()}
    )


def is_invalid_snapshot() -> Column:
    return F.greatest(*snapshot_rule_violations().values())


def is_in_force() -> Column:
    return F.col("policy_status").eqNullSafe("in_force")


def is_scorable() -> Column:
    """Check that a snapshot is in force and valid. Missing or unknown features do not block scoring."""
    return is_in_force() & ~is_invalid_snapshot()


def get_scorable_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshots that are scorable, with non-finite `annual_premium` values set to null."""
    return (
        get_latest_snapshots(snapshots_df)
        .filter(is_scorable())
        .withColumn("annual_premium", finite("annual_premium"))
    )


def get_latest_scorable_run(snapshots_df: DataFrame) -> DataFrame:
    """Return the scorable snapshots of the latest run date that has any. Earlier dates are never shuffled."""
    for run_date in reversed(collect_distinct_values(snapshots_df, "as_of_date")):
        scorable_df = materialize(
            get_scorable_snapshots(snapshots_df.filter(F.col("as_of_date") == run_date))
        )
        if not scorable_df.isEmpty():
            return scorable_df
    return snapshots_df.limit(0)


def is_lapse() -> Column:
    return holds(F.col("cause").isin(*LAPSE_CAUSES))


def filter_effective_terminations(latest_notices_df: DataFrame) -> DataFrame:
    """Keep the notices that terminate their policy and add `is_lapse`. Expects one notice per policy."""
    is_effective = F.expr("effective_date IS NOT NULL AND NOT cause <=> 'rescinded'")
    return latest_notices_df.filter(is_effective).withColumn("is_lapse", is_lapse())


def get_effective_terminations(notices_df: DataFrame) -> DataFrame:
    """Return each policy's latest notice, unless it rescinds the termination or has no effective date."""
    return filter_effective_terminations(
        get_latest_records(notices_df, ["policy_id"], NOTICE_VERSION_COLS)
    )


def is_valid_score() -> Column:
    return is_probability("lapse_risk")


def get_latest_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the latest valid score per policy, run date and model. An invalid score never replaces a valid one."""
    return get_latest_records(
        score_log_df.filter(is_valid_score()), SCORE_KEY, SCORE_VERSION_COLS
    )

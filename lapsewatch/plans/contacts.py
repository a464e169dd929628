"""Writing the contact lists of the scoring runs, by one of four rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch import outreach
from lapsewatch.domain import HIGH_RISK, RUN_KEY
from lapsewatch.models.run_calibration import fit_run_maps, with_calibrated_risk
from lapsewatch.operators.execution import concurrently, materialize
from lapsewatch.sources.tables import table_path, write_table, write_tables


def write_top_k(
    scores: DataFrame, policies: DataFrame, out_dir: str, k: int = outreach.TOP_K
) -> DataFrame:
    """For a team with a fixed capacity: each run's `k` riskiest policies, with agent and channel."""
    contacts = outreach.riskiest(scores, k)
    return write_contact_lists(
        outreach.with_contact_route(contacts, policies),
        table_path(out_dir, "top_k_contacts"),
    )


def write_high_risk(
    scores: DataFrame, policies: DataFrame, out_dir: str, threshold: float = HIGH_RISK
) -> DataFrame:
    """For a channel without a limit, such as mail: all policies above `threshold`, with agent and channel."""
    contacts = outreach.with_contact_route(
        outreach.above_threshold(scores, threshold), policies
    )
    return write_contact_lists(contacts, table_path(out_dir, "high_risk_contacts"))


def write_budgeted(
    valued: DataFrame,
    out_dir: str,
    dollars_per_score: float = outreach.DOLLARS_PER_SCORE,
) -> DataFrame:
    """For a fixed budget: the contacts of highest expected value that it pays for."""
    contacts = outreach.within_budget(valued, dollars_per_score)
    return write_contact_lists(contacts, table_path(out_dir, "budgeted_contacts"))


def write_calibrated(
    scores: DataFrame,
    notices: DataFrame,
    policies: DataFrame,
    products: DataFrame,
    out_dir: str,
    dollars_per_score: float = outreach.DOLLARS_PER_SCORE,
) -> DataFrame:
    """The budget rule on real probabilities: each run is first calibrated on the outcomes known by its date.

    Returns the decision on every score. Also writes the maps, the runs without a history to calibrate on,
    the contact lists, and what contacting everyone above each calibrated risk would cost and earn.
    """
    maps = write_table(
        fit_run_maps(scores, notices), table_path(out_dir, "calibration_maps")
    )
    calibrated = with_calibrated_risk(scores, maps)
    valued = materialize(
        outreach.with_expected_value(calibrated, policies, products, "calibrated_risk")
    )

    def write_decisions() -> DataFrame:
        measures = (
            "lapse_risk",
            "calibrated_risk",
            "expected_value",
            "contact_rank",
            "cumulative_cost",
            "contacted",
        )
        decided = outreach.contact_decisions(valued, dollars_per_score).select(
            *RUN_KEY, "policy_id", *measures
        )
        written = write_table(decided, table_path(out_dir, "decisions"))
        write_contact_lists(
            written.filter("contacted").drop("contacted"),
            table_path(out_dir, "calibrated_contacts"),
        )
        return written

    reports = {
        "runs_without_history": valued.filter("calibrated_risk IS NULL")
        .groupBy(*RUN_KEY)
        .count(),
        "value_by_threshold": outreach.expected_value_curve(
            valued.withColumn("lapse_risk", F.col("calibrated_risk"))
        ),
    }
    return concurrently(
        scores.sparkSession, write_decisions, lambda: write_tables(out_dir, **reports)
    )[0]


def write_contact_lists(contacts: DataFrame, out_path: str) -> DataFrame:
    """Write one folder per model and run date. Each list names its run, so it can be handed on by itself."""
    folders = {"model": F.url_encode("model_name"), "run_date": F.col("as_of_date")}
    return write_table(contacts.withColumns(folders), out_path, list(folders)).drop(
        *folders
    )

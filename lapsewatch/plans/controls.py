"""Write data quality, completeness and monitoring reports for production scoring."""

from datetime import date

from pyspark.sql import DataFrame

from lapsewatch.domain import CENSOR_DATE, RUN_KEY
from lapsewatch.evaluation.curves import calibration_table
from lapsewatch.features.encoding import Encoder
from lapsewatch.features.records import (
    get_latest_scores,
    get_latest_snapshots,
    get_effective_terminations,
)
from lapsewatch.monitoring import quality, runs
from lapsewatch.monitoring.report import AlertThresholds, monitoring_report
from lapsewatch.operators.execution import run_concurrently, materialize
from lapsewatch.sources.schemas import enforce_schema
from lapsewatch.sources.tables import table_path, write_table


def write_quality_gates(
    snapshots: DataFrame, encoder: Encoder, out_dir: str
) -> DataFrame:
    """Validate the snapshot schema and write the quality gate report."""
    gate_results = quality.quality_gates(
        enforce_schema(snapshots, "policy_snapshots"), encoder
    )
    return write_table(gate_results, table_path(out_dir, "quality_gates"))


def write_exceptions(snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Write the exception report, and its open and resolved counts per run date and rule."""
    exceptions = write_table(
        quality.find_snapshot_exceptions(snapshots), table_path(out_dir, "exceptions")
    )
    write_table(
        quality.exception_counts(exceptions), table_path(out_dir, "exception_counts")
    )
    return exceptions


def check_completeness(
    score_log: DataFrame, snapshots: DataFrame, out_dir: str
) -> DataFrame:
    """Write the missing and unexpected policies of every run, and return the counts per run."""
    due_runs = runs.get_due_runs(score_log, snapshots)
    reconciled = materialize(
        runs.reconcile_scores(
            get_latest_scores(score_log), get_latest_snapshots(snapshots), due_runs
        )
    )
    write_table(
        runs.completeness_exceptions(reconciled),
        table_path(out_dir, "completeness_exceptions"),
    )
    return runs.summarize_run_completeness(reconciled, due_runs)


def write_cohort_metrics(
    score_log: DataFrame,
    notices: DataFrame,
    out_dir: str,
    observed_until: date = CENSOR_DATE,
) -> DataFrame:
    """Write performance metrics and a calibration table for every run whose labels have matured."""
    terminations = get_effective_terminations(notices)
    cohorts = materialize(
        runs.label_matured_cohorts(
            get_latest_scores(score_log), terminations, observed_until
        )
    )
    return run_concurrently(
        score_log.sparkSession,
        lambda: write_table(
            runs.cohort_metrics(cohorts), table_path(out_dir, "cohort_metrics")
        ),
        lambda: write_table(
            calibration_table(cohorts, RUN_KEY),
            table_path(out_dir, "cohort_reliability"),
        ),
    )[0]


def write_monitoring_report(
    score_log: DataFrame,
    snapshots: DataFrame,
    notices: DataFrame,
    out_dir: str,
    thresholds: AlertThresholds = AlertThresholds(),
    observed_until: date = CENSOR_DATE,
) -> DataFrame:
    """Overwrite the monitoring report and the escalations table, which holds the report rows with alerts."""
    report = monitoring_report(
        score_log, snapshots, notices, thresholds, observed_until
    )
    report = write_table(report, table_path(out_dir, "monitoring_report"))
    write_table(report.filter("size(alerts) > 0"), table_path(out_dir, "escalations"))
    return report

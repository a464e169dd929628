"""Data quality, drift, completeness and audit queries for production scoring."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.monitoring import drift, exposure, ledger, quality, runs
from lapsewatch.plans import controls
from lapsewatch.queries import inputs
from lapsewatch.sources.tables import load, table_path, write_table


def snapshot_quality_gates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count data quality violations per source system and run date, and mark each extract as passed or failed."""
    snapshots = load(spark, data_dir, "policy_snapshots")
    model = inputs.load_saved_model(spark, data_dir)
    return controls.write_quality_gates(
        snapshots, model.encoder, inputs.resolve_output_dir(spark, out_dir)
    )


def snapshot_exceptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rule violations of each policy snapshot, flagging those resolved by a correction."""
    return controls.write_exceptions(
        load(spark, data_dir, "policy_snapshots"),
        inputs.resolve_output_dir(spark, out_dir),
    )


def join_explosion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot rows that a naive join to each source would leave unmatched or fan out."""
    join_keys = {
        **dict.fromkeys(
            ("policies", "payments", "service_events", "terminations"), "policy_id"
        ),
        "products": "product_code",
        "macro_releases": "quarter_end AS as_of_date",
    }
    sources = {
        table: load(spark, data_dir, table).selectExpr(key_expr)
        for table, key_expr in join_keys.items()
    }
    return quality.check_join_cardinality(
        load(spark, data_dir, "policy_snapshots"), sources
    )


def unknown_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the production category values that are missing from the saved network's vocabulary."""
    encoder = inputs.load_saved_model(spark, data_dir).encoder
    return quality.find_unknown_categories(
        inputs.load_scorable_snapshots(spark, data_dir), encoder
    )


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of tenure, premium and delinquency between consecutive run dates."""
    return drift.compute_feature_psi(inputs.load_scorable_snapshots(spark, data_dir))


def training_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each of the saved network's features from the training period, per run date."""
    train_df = inputs.panel(spark, data_dir, "train")
    encoder = inputs.load_saved_model(spark, data_dir).encoder
    return drift.compute_training_drift(
        train_df, inputs.load_scorable_snapshots(spark, data_dir), encoder
    )


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the product, channel and policyholder mix between consecutive run dates."""
    channels = load(spark, data_dir, "policies").select("policy_id", "channel")
    return drift.compute_category_mix_drift(
        inputs.load_scorable_snapshots(spark, data_dir).join(
            channels, "policy_id", "left"
        )
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's score distribution and its drift from the model's previous run."""
    return drift.score_drift(inputs.load_current_risks(spark, data_dir))


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute policy migration between risk deciles across consecutive runs of each model."""
    return drift.compute_decile_migration(inputs.load_current_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per run, for sanity checks and outreach thresholds."""
    return drift.approx_score_quantiles(inputs.load_current_scores(spark, data_dir))


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate monthly profile of the payment ledger to detect duplicate loads."""
    return ledger.approx_ledger_profile(load(spark, data_dir, "payments"))


def matured_cohort_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ranking and calibration metrics for past runs whose outcomes are known."""
    score_log = load(spark, data_dir, "score_log")
    termination_notices = load(spark, data_dir, "terminations")
    return controls.write_cohort_metrics(
        score_log, termination_notices, inputs.resolve_output_dir(spark, out_dir)
    )


def lapse_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's lapse reporting lag, which determines how long to wait before evaluating a run."""
    return runs.compute_reporting_lag(load(spark, data_dir, "terminations"))


def premium_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time forecasts of lapses and premium at risk with actuals, per run and product."""
    scores = inputs.load_current_risks(spark, data_dir)
    snapshots = inputs.load_scorable_snapshots(spark, data_dir)
    return exposure.premium_at_risk(
        scores, snapshots, load(spark, data_dir, "terminations")
    )


def run_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the policies each run should have scored with the scores it wrote."""
    score_log = load(spark, data_dir, "score_log")
    snapshots = load(spark, data_dir, "policy_snapshots")
    return controls.check_completeness(
        score_log, snapshots, inputs.resolve_output_dir(spark, out_dir)
    )


def scoring_audit_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's audit trail: versions, scores written, scores still current and scores on corrected snapshots."""
    audit_df = runs.audit_trail(
        load(spark, data_dir, "score_log"), load(spark, data_dir, "policy_snapshots")
    )
    return write_table(
        audit_df, table_path(inputs.resolve_output_dir(spark, out_dir), "audit_trail")
    )


def monitoring_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per run with completeness, exceptions, drift, matured cohort metrics and alerts."""
    sources = (
        load(spark, data_dir, table)
        for table in ("score_log", "policy_snapshots", "terminations")
    )
    return controls.write_monitoring_report(
        *sources, inputs.resolve_output_dir(spark, out_dir)
    )

"""Production scoring of request tables and policy snapshots."""

from bisect import bisect
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.domain import FEATURES, RUN_KEY, SNAPSHOT_KEY
from lapsewatch.features.records import (
    get_latest_snapshots,
    is_invalid_snapshot,
    is_in_force,
    rejection_reasons,
)
from lapsewatch.features.view import Sources, feature_view
from lapsewatch.functions.arrays import constant_array
from lapsewatch.models.risk_model import RiskModel, get_required_features
from lapsewatch.models.routing import score_by_route
from lapsewatch.models.scoring import score_with_each
from lapsewatch.models.store import Registry
from lapsewatch.monitoring.drift import score_drift
from lapsewatch.operators.bounded import (
    collect_bounded,
    collect_distinct_values,
    to_local_relation,
)
from lapsewatch.operators.execution import (
    run_concurrently,
    materialize,
    repartition_for_parallelism,
)
from lapsewatch.outreach import TOP_K, select_top_k
from lapsewatch.sources import files
from lapsewatch.sources.requests import (
    decode_requests,
    get_rejected_requests,
    get_valid_requests,
)
from lapsewatch.sources.schemas import enforce_schema, require_columns
from lapsewatch.sources.tables import (
    read_table,
    overwrite_run_date_partitions,
    table_path,
    write_table,
    write_tables,
)


def validate_requests(requests: DataFrame, out_dir: str) -> DataFrame:
    """Write valid requests as a typed table and rejected ones with their errors; return all validation results."""
    decoded = _decode_and_materialize(requests)
    write_tables(
        out_dir,
        valid=get_valid_requests(decoded),
        rejected=get_rejected_requests(decoded),
    )
    return decoded.select("request_id", "is_valid", "faults")


def score_requests(requests: DataFrame, model: RiskModel, out_dir: str) -> DataFrame:
    """Write valid requests with their `lapse_prob` and rejected ones with their errors; return the scored rows."""
    decoded = _decode_and_materialize(requests)
    scored = model.score(get_valid_requests(decoded), "lapse_prob")
    return write_tables(
        out_dir, scored=scored, rejected=get_rejected_requests(decoded)
    )["scored"]


def write_routed_scores(
    df: DataFrame, route_col: str, models: Mapping[str, RiskModel], out_path: str
) -> DataFrame:
    """Write one versioned score per snapshot, using the model selected by `route_col`."""
    input_df = materialize(
        df.select(*SNAPSHOT_KEY, route_col, *get_required_features(models.values()))
    )
    return write_table(score_by_route(input_df, route_col, models), out_path)


def run_batch_scoring(
    snapshots: DataFrame,
    models: Sequence[RiskModel],
    out_dir: str,
    run_dates: Collection[date] | None = None,
    top_k: int = TOP_K,
) -> DataFrame:
    """Score the valid in-force snapshots for `run_dates` (default: all) with every model and return the scores.

    Writes the tables `scores`, `quarantine`, `outreach`, `distribution`, `drift` and, last, `audit` to
    `out_dir`. All are partitioned by run date, and a run overwrites only its own partitions.
    """
    snapshots = enforce_schema(snapshots, "policy_snapshots")
    features = get_required_features(models)
    require_columns(snapshots, features, "policy_snapshots")
    return _score_and_publish(
        snapshots, features, lambda df: df, models, out_dir, run_dates, top_k
    )


def run_view_scoring(
    snapshots: DataFrame,
    sources: Sources,
    registry: Registry,
    versions: Mapping[str, str],
    out_dir: str,
    run_dates: Collection[date] | None = None,
    top_k: int = TOP_K,
) -> DataFrame:
    """Like `run_batch_scoring`, but score the feature view with models loaded from the registry by name and version.

    Nothing is written unless the view's columns and types satisfy every model's feature contract.
    """
    snapshots = enforce_schema(snapshots, "policy_snapshots")
    sources = sources.for_run_dates(run_dates or ())
    models = [registry.load(name, version) for name, version in versions.items()]
    view_df = feature_view(snapshots, sources)
    for name, version in versions.items():
        registry.contract(name, version).require_in(view_df, "the feature view")
    input_cols = [*FEATURES, "product_code", "issue_date", "paid_to_date"]
    build_features = partial(feature_view, sources=sources)
    return _score_and_publish(
        snapshots, input_cols, build_features, models, out_dir, run_dates, top_k
    )


def _score_and_publish(
    snapshots: DataFrame,
    input_cols: Sequence[str],
    build_features: Callable[[DataFrame], DataFrame],
    models: Sequence[RiskModel],
    out_dir: str,
    run_dates: Collection[date] | None,
    top_k: int,
) -> DataFrame:
    """Score and write all outputs. `build_features` derives features from the snapshot key and `input_cols`."""
    spark = snapshots.sparkSession
    run_dates = (
        collect_distinct_values(snapshots, "as_of_date")
        if run_dates is None
        else sorted(run_dates)
    )
    run_date_filter = F.col("as_of_date").isin(run_dates)

    def publish(table_name: str, df: DataFrame) -> DataFrame:
        return overwrite_run_date_partitions(
            df.filter(run_date_filter), table_path(out_dir, table_name), run_dates
        )

    status_col = (
        F.when(~is_in_force(), "not_in_force")
        .when(is_invalid_snapshot(), "failing")
        .otherwise("scorable")
    )
    validated_df = snapshots.filter(run_date_filter).withColumns(
        {"verdict": status_col, "reasons": rejection_reasons()}
    )
    quarantine_cols = [*SNAPSHOT_KEY, "snapshot_id", "admin_system", "reasons"]
    latest_snapshots = materialize(
        get_latest_snapshots(validated_df).select(
            *quarantine_cols, "extracted_at", "verdict", *input_cols
        )
    )
    invalid_df = latest_snapshots.filter("verdict = 'failing'")
    missing_id_df = validated_df.filter("policy_id IS NULL")
    quarantine_df = invalid_df.select(quarantine_cols).union(
        missing_id_df.select(quarantine_cols)
    )

    run_metadata = _build_run_metadata(models)
    features_df = build_features(latest_snapshots.filter("verdict = 'scorable'"))
    scored = score_with_each(
        features_df, {model.name: model for model in models}, SNAPSHOT_KEY, "lapse_risk"
    )
    model_metadata = F.map_from_arrays(run_metadata["model_name"], run_metadata)[
        F.col("model_name")
    ].dropFields("model_name")
    versioned_scores = scored.withColumn("stamp", model_metadata).select(
        *scored.columns, "stamp.*"
    )
    score_history, _ = run_concurrently(
        spark,
        lambda: publish("scores", versioned_scores),
        lambda: publish("quarantine", quarantine_df),
    )
    scores = score_history.filter(run_date_filter)

    def publish_drift() -> None:
        drift_input = score_history.filter(
            F.col("as_of_date").isin(
                [*_get_prior_run_dates(spark, out_dir, run_dates), *run_dates]
            )
        )
        drift = to_local_relation(score_drift(drift_input), "scoring runs")
        run_concurrently(
            spark,
            lambda: publish("distribution", drift.drop("prior_date", "score_psi")),
            lambda: publish("drift", drift.select(*RUN_KEY, "prior_date", "score_psi")),
        )

    run_concurrently(
        spark, publish_drift, lambda: publish("outreach", select_top_k(scores, top_k))
    )
    publish("audit", _build_audit_records(latest_snapshots, scores, run_metadata))
    return scores


def _decode_and_materialize(requests: DataFrame) -> DataFrame:
    """Parse each payload once and materialize the result, keeping the raw payload only for rejected requests."""
    decoded = decode_requests(
        repartition_for_parallelism(
            enforce_schema(requests, "score_requests"), "request_id"
        )
    )
    return materialize(
        decoded.withColumn("payload", F.expr("IF(is_valid, NULL, payload)"))
    )


def _build_run_metadata(models: Sequence[RiskModel]) -> Column:
    """Return an array column with each model's name, versions and the run timestamp."""
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    records = [
        {
            "model_name": model.name,
            "model_version": model.version,
            "feature_version": model.feature_version,
            "scored_at": now,
        }
        for model in models
    ]
    return constant_array(
        records,
        "struct<model_name string, model_version string, feature_version string, scored_at timestamp_ntz>",
    )


def _get_prior_run_dates(
    spark: SparkSession, out_dir: str, run_dates: Sequence[date]
) -> list[date]:
    """Look up each model's previous run date in the audit table for each of `run_dates`, which must be sorted."""
    date_col = F.col("as_of_date")
    audit_path = table_path(out_dir, "audit")
    if not files.exists(spark, audit_path):
        return []
    audit = read_table(
        spark, audit_path, "model_name string, delivered bigint, as_of_date date"
    )
    earlier_runs = audit.filter(
        (F.col("delivered") > 0)
        & ~date_col.isin(run_dates)
        & (date_col < max(run_dates, default=None))
    )
    stored_runs = collect_bounded(earlier_runs.orderBy(date_col), "scoring runs")
    # Keep only the latest stored run for each model and next run date.
    prior_dates = {
        (run["model_name"], bisect(run_dates, run["as_of_date"])): run["as_of_date"]
        for run in stored_runs
    }
    return list(prior_dates.values())


def _build_audit_records(
    latest_snapshots: DataFrame, scores: DataFrame, run_metadata: Column
) -> DataFrame:
    """Return one audit row per run with its versions, snapshot counts by status and number of scores written."""
    input_stats = latest_snapshots.groupBy("as_of_date").agg(
        F.expr("max(extracted_at) AS input_version"),
        F.expr("count(*) AS n_current"),
        F.expr("count_if(verdict = 'not_in_force') AS not_in_force"),
        F.expr("count_if(verdict = 'failing') AS failing"),
        F.expr("count_if(verdict = 'scorable') AS expected"),
    )
    score_counts = scores.groupBy(*RUN_KEY).agg(F.count("*").alias("delivered"))
    return (
        input_stats.select(F.inline(run_metadata), "*")
        .join(score_counts, list(RUN_KEY), "left")
        .fillna(0, "delivered")
    )

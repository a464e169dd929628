"""Backfill queries that replay a table's full history through an upsert or stream and return the stored result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans import upserts
from lapsewatch.queries import inputs
from lapsewatch.sources.files import join
from lapsewatch.sources.tables import load, table_path
from lapsewatch.streaming import backfill, payments, requests, scores, snapshots
from lapsewatch.streaming.runner import Inbox


def snapshot_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert duplicate and corrected extracts, keeping the latest snapshot per policy and run date."""
    output_dir = _merge_in_batches(
        upserts.merge_snapshots,
        load(spark, data_dir, "policy_snapshots"),
        "snapshot_id",
        out_dir,
    )
    return upserts.get_snapshot_table(spark, output_dir).read()


def termination_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late, corrected and rescinded notices, and return the effective terminations."""
    output_dir = _merge_in_batches(
        upserts.merge_notices,
        load(spark, data_dir, "terminations"),
        "notice_id",
        out_dir,
    )
    return upserts.stored_terminations(spark, output_dir)


def score_log_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert scoring runs and partial reruns, keeping the latest score per policy, run date and model."""
    output_dir = _merge_in_batches(
        upserts.merge_scores, load(spark, data_dir, "score_log"), "run_id", out_dir
    )
    return upserts.get_score_table(spark, output_dir).read()


def score_request_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process a stream of scoring requests, responding to each exactly once."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    inbox = _create_inbox(spark, data_dir, "score_requests", output_dir)
    requests.start_answering(
        spark, inbox, inputs.load_saved_model(spark, data_dir), output_dir
    ).awaitTermination()
    return requests.answers(spark, output_dir)


def stream_request_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly traffic, rejections and score level per caller from a stream of requests."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    inbox = _create_inbox(spark, data_dir, "score_requests", output_dir)
    requests.start_monitor(
        spark, inbox, inputs.load_saved_model(spark, data_dir), output_dir
    ).awaitTermination()
    return requests.hourly_traffic(spark, output_dir)


def stream_snapshot_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest risk score of each in-force policy from a stream of snapshots and corrections."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    inbox = _create_inbox(spark, data_dir, "policy_snapshots", output_dir)
    snapshots.start_scoring(
        spark, inbox, inputs.load_saved_model(spark, data_dir), output_dir
    ).awaitTermination()
    return snapshots.latest_risks(spark, output_dir)


def stream_payment_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each policy's delinquency state from a stream of ledger entries, including late and duplicate ones."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    payments.start_tracking(
        spark, _create_inbox(spark, data_dir, "payments", output_dir), output_dir
    ).awaitTermination()
    return payments.payment_states(spark, output_dir)


def stream_score_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each run's score distribution from a stream of scores and partial reruns."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    scores.start_distributions(
        spark, _create_inbox(spark, data_dir, "score_log", output_dir), output_dir
    ).awaitTermination()
    return scores.distributions(spark, output_dir)


def stream_delayed_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the outcome label of each score from streams of scores and termination notices."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    inboxes = (
        _create_inbox(spark, data_dir, table_name, output_dir)
        for table_name in ("score_log", "terminations")
    )
    scores.start_labelling(spark, *inboxes, output_dir).awaitTermination()
    return scores.labels(spark, output_dir)


def _merge_in_batches(
    merge_fn: Callable[[DataFrame, str, str], object],
    history_df: DataFrame,
    order_col: str,
    out_dir: str | None,
) -> str:
    output_dir = inputs.resolve_output_dir(history_df.sparkSession, out_dir)
    for batch_number, batch_df in enumerate(
        backfill.split_into_batches(history_df, order_col), 1
    ):
        merge_fn(batch_df, output_dir, f"backfill-{batch_number}")
    return output_dir


def _create_inbox(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> Inbox:
    return backfill.table_to_inbox(
        spark, table_path(data_dir, table_name), join(output_dir, "inbox", table_name)
    )

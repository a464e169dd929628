"""Maintain each policy's latest risk score as snapshots and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.features.records import (
    SNAPSHOT_VERSION_COLS,
    is_invalid_snapshot,
    is_scorable,
    rejection_reasons,
)
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.execution import cached, run_concurrently
from lapsewatch.operators.versions import get_latest_records
from lapsewatch.sources import files
from lapsewatch.sources.keyed_table import BY_POLICY, KeyedTable
from lapsewatch.sources.tables import quarantine_rows
from lapsewatch.streaming.runner import Inbox, start

_RISK_VERSION_COLUMNS = ("as_of_date", *SNAPSHOT_VERSION_COLS)
_RISK_SCHEMA = {
    "policy_id": "bigint",
    "as_of_date": "date",
    "extracted_at": "timestamp_ntz",
    "snapshot_id": "bigint",
    "lapse_risk": "double",
    "model_version": "string",
}


def start_scoring(
    spark: SparkSession,
    inbox: Inbox,
    model: RiskModel,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each policy's latest snapshot and quarantine invalid rows with their rejection reasons.

    If the latest snapshot cannot be scored, the policy's risk is set to null. The row remains as a tombstone
    with the snapshot's version, so a late-arriving older snapshot cannot restore the score.
    """

    def upsert_risks(batch_df: DataFrame) -> None:
        latest_df = get_latest_records(
            batch_df.filter("policy_id IS NOT NULL"),
            ["policy_id"],
            _RISK_VERSION_COLUMNS,
        )
        risks_df = model.score(latest_df, "lapse_risk").withColumns(
            {
                "lapse_risk": F.when(is_scorable(), F.col("lapse_risk")),
                "model_version": F.lit(model.version),
            }
        )
        with cached(risks_df.select(*_RISK_SCHEMA)) as updates_df:
            _get_risk_table(updates_df.sparkSession, out_dir).upsert(updates_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(
            F.isnull("policy_id") | is_invalid_snapshot()
        ).withColumn("reasons", rejection_reasons())
        quarantine_dir = files.join(out_dir, "quarantine")
        run_concurrently(
            spark,
            lambda: upsert_risks(batch_df),
            lambda: quarantine_rows(invalid_df, quarantine_dir, batch_id),
        )

    return start(
        spark,
        inbox.stream(spark, "policy_snapshots").writeStream.foreachBatch(process_batch),
        out_dir,
        every,
    )


def latest_risks(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        _get_risk_table(spark, out_dir)
        .read()
        .filter("lapse_risk IS NOT NULL")
        .drop("extracted_at")
    )


def _get_risk_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        files.join(out_dir, "risks"),
        _RISK_SCHEMA,
        ["policy_id"],
        _RISK_VERSION_COLUMNS,
        BY_POLICY,
    )

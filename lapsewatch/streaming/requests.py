"""Respond to streaming scoring requests and monitor request traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.domain import HIGH_RISK_THRESHOLD
from lapsewatch.functions.dates import hour_start
from lapsewatch.functions.text import category
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.execution import cached
from lapsewatch.sources import files
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.requests import decode_requests
from lapsewatch.streaming.runner import Inbox, start

_RESPONSE_LOG_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, lapse_prob double, model_version string, "
    "payload string, faults array<string>, verdict string"
)
_HOURLY_STATS_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "caller": "string",
    "requests": "bigint",
    "rejected": "bigint",
    "mean_prob": "double",
    "high_risk": "bigint",
    "batch_id": "bigint",
}


def start_answering(
    spark: SparkSession,
    inbox: Inbox,
    model: RiskModel,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append exactly one response per request. Rejected requests retain their payload and validation errors.

    Accepted and rejected requests share one file sink, whose metadata log commits them atomically and hides
    uncommitted batches.
    """
    responses_df = _score_request_stream(spark, inbox, model).select(
        "request_id",
        "received_at",
        "lapse_prob",
        F.lit(model.version).alias("model_version"),
        F.expr("IF(is_valid, NULL, payload) AS payload"),
        "faults",
        F.expr("IF(is_valid, 'accepted', 'rejected') AS verdict"),
    )
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", files.join(out_dir, "answers"))
    )
    return start(spark, writer, out_dir, every)


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_response_log(spark, out_dir).selectExpr(
        "request_id",
        "received_at",
        "verdict = 'accepted' AS accepted",
        "lapse_prob",
        "model_version",
    )


def read_rejected_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        _read_response_log(spark, out_dir)
        .filter("verdict = 'rejected'")
        .select("request_id", "payload", "faults")
    )


def start_monitor(
    spark: SparkSession,
    inbox: Inbox,
    model: RiskModel,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain request, rejection and score metrics per hour and caller, with one state row per group."""
    hourly_stats_df = (
        _score_request_stream(spark, inbox, model)
        .groupBy(
            hour_start("received_at").alias("hour_start"),
            category("caller").alias("caller"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("is_valid")).alias("rejected"),
            F.avg("lapse_prob").alias("mean_prob"),
            F.count_if(F.col("lapse_prob") > HIGH_RISK_THRESHOLD).alias("high_risk"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("batch_id", F.lit(batch_id))) as updates_df:
            _get_hourly_stats_table(updates_df.sparkSession, out_dir).upsert(updates_df)

    return start(
        spark,
        hourly_stats_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        out_dir,
        every,
    )


def hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    return _get_hourly_stats_table(spark, out_dir).read().drop("batch_id")


def _score_request_stream(
    spark: SparkSession, inbox: Inbox, model: RiskModel
) -> DataFrame:
    scored_df = model.score(
        decode_requests(inbox.stream(spark, "score_requests")), "lapse_prob"
    )
    return scored_df.withColumn("lapse_prob", F.expr("IF(is_valid, lapse_prob, NULL)"))


def _read_response_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_RESPONSE_LOG_SCHEMA).parquet(
        files.join(out_dir, "answers")
    )


def _get_hourly_stats_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    month_bucket_sql = "string(trunc(date(hour_start), 'month'))"
    return KeyedTable(
        spark,
        files.join(out_dir, "hours"),
        _HOURLY_STATS_SCHEMA,
        ["hour_start", "caller"],
        ["batch_id"],
        month_bucket_sql,
    )

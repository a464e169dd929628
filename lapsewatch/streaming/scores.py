"""Incrementally update score distributions and outcome labels as scores, reruns and termination notices arrive.

Each micro-batch looks up only its own policies, reading only the buckets that contain them. Superseded scores
are retracted, and replaying a batch is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.domain import CENSOR_DATE, RUN_KEY
from lapsewatch.features.outcomes import with_outcome
from lapsewatch.features.records import (
    SCORE_KEY,
    SCORE_VERSION_COLS,
    is_valid_score,
    filter_effective_terminations,
)
from lapsewatch.operators.execution import cached
from lapsewatch.operators.versions import get_latest_records
from lapsewatch.plans.upserts import merge_scores, get_notice_table, get_score_table
from lapsewatch.sources import files
from lapsewatch.sources.keyed_table import BY_POLICY, KeyedTable
from lapsewatch.sources.schemas import TABLE_SCHEMAS
from lapsewatch.streaming.runner import Inbox, start

NUM_SCORE_BANDS = 10

# All bands of a run are stored in one row, so the next upsert removes any band that reruns have emptied.
# Sums are decimals so that retracting a score leaves no floating-point error.
_DISTRIBUTION_SCHEMA = {
    "model_name": "string",
    "as_of_date": "date",
    "bands": "array<struct<band: int, n: bigint, score_sum: decimal(38, 20)>>",
    "total": "bigint",
    "batch_id": "bigint",
}
_LABEL_SCHEMA = {
    **TABLE_SCHEMAS["score_log"],
    "outcome": "string",
    "batch_id": "bigint",
}


def start_distributions(
    spark: SparkSession, inbox: Inbox, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the count, mean and share of each run's current scores in ten equal-width bands."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distribution_table = _get_distribution_table(batch_df.sparkSession, out_dir)
        valid_df = batch_df.filter(is_valid_score())
        # Update the distributions first, while the superseded scores are still stored. A replay skips this step.
        if distribution_table.last_batch() != batch_id:
            previous_df = get_score_table(batch_df.sparkSession, out_dir).lookup(
                valid_df.select(*SCORE_KEY)
            )
            latest_df = get_latest_records(
                previous_df.unionByName(valid_df), SCORE_KEY, SCORE_VERSION_COLS
            )
            with cached(
                _update_distributions(
                    distribution_table.read(), previous_df, latest_df
                ).withColumn("batch_id", F.lit(batch_id))
            ) as updates_df:
                distribution_table.upsert(updates_df, batch_id)
        merge_scores(batch_df, out_dir, str(batch_id))

    return start(
        spark,
        inbox.stream(spark, "score_log").writeStream.foreachBatch(process_batch),
        out_dir,
        every,
    )


def distributions(spark: SparkSession, out_dir: str) -> DataFrame:
    bands_df = (
        _get_distribution_table(spark, out_dir)
        .read()
        .select(*RUN_KEY, F.inline("bands"), "total")
    )
    return bands_df.selectExpr(
        *RUN_KEY,
        "band",
        "n",
        "double(score_sum) / n AS mean_score",
        "n / total AS share",
    )


def start_labelling(
    spark: SparkSession,
    scores: Inbox,
    notices: Inbox,
    out_dir: str,
    observed_until: date = CENSOR_DATE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each current score's outcome label, updating it when a notice arrives, is corrected or is rescinded.

    A stream-stream join cannot retract an emitted label, so both streams are unioned in one query and upserted
    into tables. Each micro-batch writes only its own scores and the labels that its notices change.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label_table = _get_label_table(batch_df.sparkSession, out_dir)
        notice_table = get_notice_table(batch_df.sparkSession, out_dir)
        new_notices_df = batch_df.filter("notice_id IS NOT NULL")
        candidates_df = batch_df.filter(is_valid_score()).selectExpr(
            *TABLE_SCHEMAS["score_log"], "string(NULL) AS stored_outcome"
        )
        if notice_table.upsert(new_notices_df):
            affected_labels_df = label_table.lookup(new_notices_df.select("policy_id"))
            candidates_df = candidates_df.union(
                affected_labels_df.select(*TABLE_SCHEMAS["score_log"], "outcome")
            )
        labelled_df = with_outcome(
            candidates_df,
            filter_effective_terminations(
                notice_table.lookup(batch_df.select("policy_id"))
            ),
            observed_until,
        )
        changed_df = labelled_df.filter("outcome IS DISTINCT FROM stored_outcome")
        with cached(changed_df.withColumn("batch_id", F.lit(batch_id))) as updates_df:
            label_table.upsert(updates_df)

    score_stream = scores.stream(spark, "score_log")
    notice_stream = notices.stream(spark, "terminations")
    combined_stream = score_stream.unionByName(notice_stream, allowMissingColumns=True)
    return start(
        spark, combined_stream.writeStream.foreachBatch(process_batch), out_dir, every
    )


def labels(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        _get_label_table(spark, out_dir)
        .read()
        .select(*SCORE_KEY, "lapse_risk", "outcome")
    )


def _update_distributions(
    stored_df: DataFrame, retracted_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Subtract the retracted scores from the stored distributions and add the new ones."""

    def to_deltas(scores: DataFrame, sign: int) -> DataFrame:
        band_sql = (
            f"int(least(floor(lapse_risk * {NUM_SCORE_BANDS}), {NUM_SCORE_BANDS - 1}))"
        )
        return scores.selectExpr(
            *RUN_KEY,
            band_sql,
            str(sign),
            f"CAST({sign} * lapse_risk AS decimal(38, 20))",
        )

    return (
        stored_df.select(*RUN_KEY, F.inline("bands"))
        .union(to_deltas(retracted_df, -1))
        .union(to_deltas(added_df, 1))
        .groupBy(*RUN_KEY, "band")
        .agg(F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum"))
        .filter("n > 0")
        .groupBy(*RUN_KEY)
        .agg(
            F.collect_list(F.struct("band", "n", "score_sum")).alias("bands"),
            F.sum("n").alias("total"),
        )
    )


def _get_distribution_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        files.join(out_dir, "distributions"),
        _DISTRIBUTION_SCHEMA,
        RUN_KEY,
        ["batch_id"],
    )


def _get_label_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the label table, which keeps the latest score version per key and breaks ties by latest batch id."""
    version_cols = [*SCORE_VERSION_COLS, "batch_id"]
    return KeyedTable(
        spark,
        files.join(out_dir, "labels"),
        _LABEL_SCHEMA,
        SCORE_KEY,
        version_cols,
        BY_POLICY,
    )

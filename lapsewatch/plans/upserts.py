"""Upsert batches of snapshots, termination notices and scores into stored tables.

Merges are idempotent: a batch can be replayed, arrive late or be retried after a failure without changing
the result. Quarantined rows are stored under the batch name, so a replay overwrites them too.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.domain import SNAPSHOT_KEY
from lapsewatch.features.records import (
    NOTICE_VERSION_COLS,
    SCORE_KEY,
    SCORE_VERSION_COLS,
    SNAPSHOT_VERSION_COLS,
    is_valid_score,
    filter_effective_terminations,
)
from lapsewatch.operators.execution import run_concurrently
from lapsewatch.sources import files
from lapsewatch.sources.keyed_table import (
    BY_POLICY,
    BY_RUN_DATE,
    BY_RUN_DATE_AND_POLICY,
    KeyedTable,
)
from lapsewatch.sources.schemas import TABLE_SCHEMAS, enforce_schema
from lapsewatch.sources.tables import quarantine_rows


def get_snapshot_table(spark: SparkSession, folder: str) -> KeyedTable:
    path = files.join(folder, "snapshots")
    return KeyedTable(
        spark,
        path,
        TABLE_SCHEMAS["policy_snapshots"],
        SNAPSHOT_KEY,
        SNAPSHOT_VERSION_COLS,
        BY_RUN_DATE,
    )


def get_notice_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each policy's latest notice. Rescissions are kept so older notices cannot undo them."""
    path = files.join(folder, "notices")
    return KeyedTable(
        spark,
        path,
        TABLE_SCHEMAS["terminations"],
        ["policy_id"],
        NOTICE_VERSION_COLS,
        BY_POLICY,
    )


def stored_terminations(spark: SparkSession, folder: str) -> DataFrame:
    return filter_effective_terminations(get_notice_table(spark, folder).read())


def get_score_table(spark: SparkSession, folder: str) -> KeyedTable:
    path = files.join(folder, "scores")
    return KeyedTable(
        spark,
        path,
        TABLE_SCHEMAS["score_log"],
        SCORE_KEY,
        SCORE_VERSION_COLS,
        BY_RUN_DATE_AND_POLICY,
    )


def merge_snapshots(delivery: DataFrame, folder: str, name: str) -> set[str]:
    """Upsert new and corrected snapshots, and quarantine rows with a null policy ID."""
    spark = delivery.sparkSession
    batch_df = enforce_schema(delivery, "policy_snapshots")
    is_missing_id = F.isnull("policy_id")
    return run_concurrently(
        spark,
        lambda: get_snapshot_table(spark, folder).upsert(
            batch_df.filter(~is_missing_id)
        ),
        lambda: quarantine_rows(
            batch_df.filter(is_missing_id),
            files.join(folder, "unidentified_snapshots"),
            name,
        ),
    )[0]


def merge_notices(delivery: DataFrame, folder: str, name: str) -> set[str]:
    """Upsert new, corrected and rescinded notices. Those with no effective date are both merged and quarantined."""
    spark = delivery.sparkSession
    batch_df = enforce_schema(delivery, "terminations")
    return run_concurrently(
        spark,
        lambda: get_notice_table(spark, folder).upsert(batch_df),
        lambda: quarantine_rows(
            batch_df.filter("effective_date IS NULL"),
            files.join(folder, "undated_notices"),
            name,
        ),
    )[0]


def merge_scores(delivery: DataFrame, folder: str, name: str) -> set[str]:
    """Upsert new and recomputed scores, and quarantine those that are not valid probabilities."""
    spark = delivery.sparkSession
    batch_df = enforce_schema(delivery, "score_log")
    return run_concurrently(
        spark,
        lambda: get_score_table(spark, folder).upsert(
            batch_df.filter(is_valid_score())
        ),
        lambda: quarantine_rows(
            batch_df.filter(~is_valid_score()),
            files.join(folder, "invalid_scores"),
            name,
        ),
    )[0]

"""Track each policy's delinquency status from the stream of ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.features.behaviour import cash_cents
from lapsewatch.operators.execution import cached
from lapsewatch.operators.versions import deduplicate_stream
from lapsewatch.sources import files
from lapsewatch.sources.keyed_table import BY_POLICY, KeyedTable
from lapsewatch.sources.tables import quarantine_rows
from lapsewatch.streaming.runner import ROCKSDB_STATE_CONF, Inbox, start

# A late-arriving payment may settle only some missed payments, so outstanding ones are stored as daily counts.
_STATE_SCHEMA = {
    "policy_id": "bigint",
    "entries": "bigint",
    "net_paid_cents": "bigint",
    "last_paid_date": "date",
    "open_misses": "map<date, bigint>",
}


def start_tracking(
    spark: SparkSession, inbox: Inbox, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Apply each ledger entry to its policy's state exactly once, quarantining entries with a null policy id.

    Entries are deduplicated by payment id, so the streaming state stays evenly distributed even if the
    ledger is skewed towards one policy. The table records the last committed batch id, and that batch is
    skipped if it is replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = _get_state_table(batch_df.sparkSession, out_dir)
        with cached(batch_df):
            # This consumes the whole batch, which the deduplication state store requires even on a replay.
            quarantine_rows(
                batch_df.filter("policy_id IS NULL"),
                files.join(out_dir, "quarantine"),
                batch_id,
            )
            if state_table.last_batch() == batch_id:
                return
            entries_df = batch_df.filter("policy_id IS NOT NULL")
            with cached(
                _update_states(
                    state_table.lookup(entries_df.select("policy_id")), entries_df
                )
            ) as states_df:
                state_table.upsert(states_df, batch_id)

    deduplicated_df = deduplicate_stream(inbox.stream(spark, "payments"), "payment_id")
    return start(
        spark,
        deduplicated_df.writeStream.foreachBatch(process_batch),
        out_dir,
        every,
        ROCKSDB_STATE_CONF,
    )


def payment_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each policy's entry count, net paid, last payment date, payments missed since, and delinquency flag."""
    return (
        _get_state_table(spark, out_dir)
        .read()
        .withColumn(
            "missed_since_paid",
            F.expr("aggregate(map_values(open_misses), 0L, (sum, n) -> sum + n)"),
        )
        .withColumn("delinquent", F.col("missed_since_paid") > 0)
        .drop("open_misses")
    )


def _update_states(states_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Merge new entries into the stored states. Pre-aggregating by day bounds each policy's state size."""
    increments_df = entries_df.select(
        "policy_id",
        F.lit(1).alias("entries"),
        cash_cents().alias("net_paid_cents"),
        F.expr("IF(entry_type = 'paid', entry_date, NULL) AS last_paid_date"),
        F.expr("IF(entry_type = 'missed', entry_date, NULL) AS missed_on"),
        F.lit(1).alias("misses"),
    )
    open_misses_df = states_df.select(
        "policy_id", F.explode("open_misses").alias("missed_on", "misses")
    )
    agg_exprs = [
        F.expr("sum(entries) AS entries"),
        F.expr("sum(net_paid_cents) AS net_paid_cents"),
        F.expr("max(last_paid_date) AS last_paid_date"),
    ]
    misses_by_day_sql = "map_from_entries(collect_list(struct(missed_on, misses)) FILTER (WHERE missed_on IS NOT NULL))"
    unsettled_misses_sql = "map_filter(open_misses, (day, n) -> last_paid_date IS NULL OR day > last_paid_date)"
    return (
        states_df.drop("open_misses")
        .unionByName(open_misses_df, allowMissingColumns=True)
        .unionByName(increments_df)
        .groupBy("policy_id", "missed_on")
        .agg(*agg_exprs, F.expr("sum(misses) AS misses"))
        .groupBy("policy_id")
        .agg(*agg_exprs, F.expr(misses_by_day_sql).alias("open_misses"))
        .withColumn("open_misses", F.expr(unsettled_misses_sql))
    )


def _get_state_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the state table. `entries` increases with every update, so it also serves as the version column."""
    return KeyedTable(
        spark,
        files.join(out_dir, "states"),
        _STATE_SCHEMA,
        ["policy_id"],
        ["entries"],
        BY_POLICY,
    )

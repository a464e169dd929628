"""Check that the shuffle partition count of a micro-batch is not capped at the number of cores."""

from datetime import date

from lapsewatch.operators.versions import get_latest_records
from lapsewatch.streaming.runner import Inbox, start
from tests.builders import write_parquet_file
from tests.compare import get_query_plan


def test_micro_batch_uses_default_shuffle_partitions_with_aqe(spark, tmp_path, out):
    session, plans = spark.newSession(), []
    session.conf.unset("spark.sql.shuffle.partitions")
    write_parquet_file(
        tmp_path / "inbox" / "entries.parquet",
        "payments",
        [{"payment_id": 1, "entry_date": date(2007, 1, 1)}],
    )

    def capture_plan(batch_df, batch_id):
        plans.append(
            get_query_plan(
                get_latest_records(batch_df, ["payment_id"], ["recorded_at"])
            )
        )

    stream = Inbox(str(tmp_path / "inbox")).stream(session, "payments")
    start(
        session, stream.writeStream.foreachBatch(capture_plan), out, every=None
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0] and ", 200), ENSURE_REQUIREMENTS" in plans[0]

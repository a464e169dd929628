"""Each stream gives the same result for out-of-order files, across a restart and a replayed batch."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch.queries import incremental, inputs
from lapsewatch.sources.files import join
from lapsewatch.sources.tables import load
from lapsewatch.streaming import payments, requests, scores, snapshots
from lapsewatch.streaming.runner import Inbox
from tests.builders import network_model, write_parquet_file
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    run_sql_file,
    to_sorted_tuples,
)

# Per job: reference query name, source tables, whether it takes a model, start function and output reader.
JOBS = [
    (
        "score_request_stream",
        ["score_requests"],
        True,
        requests.start_answering,
        requests.answers,
    ),
    (
        "stream_request_monitor",
        ["score_requests"],
        True,
        requests.start_monitor,
        requests.hourly_traffic,
    ),
    (
        "stream_snapshot_scoring",
        ["policy_snapshots"],
        True,
        snapshots.start_scoring,
        snapshots.latest_risks,
    ),
    (
        "stream_payment_state",
        ["payments"],
        False,
        payments.start_tracking,
        payments.payment_states,
    ),
    (
        "stream_score_drift",
        ["score_log"],
        False,
        scores.start_distributions,
        scores.distributions,
    ),
    (
        "stream_delayed_labels",
        ["score_log", "terminations"],
        False,
        scores.start_labelling,
        scores.labels,
    ),
]


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("result", "tables", "takes_model", "start", "read"),
    JOBS,
    ids=[job[0] for job in JOBS],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_tables, tmp_path, out, result, tables, takes_model, start, read
):
    job_args = [Inbox(str(tmp_path / table), files_per_batch=1) for table in tables]
    job_args += [inputs.load_saved_model(spark, awkward_tables)] * takes_model

    def write_slices_and_run(*pct_bounds):
        for table in tables:
            rows = pq.read_table(Path(awkward_tables, f"{table}.parquet"))
            (tmp_path / table).mkdir(exist_ok=True)
            for start_pct, end_pct in zip(pct_bounds, pct_bounds[1:]):
                chunk = rows[len(rows) * start_pct // 100 : len(rows) * end_pct // 100]
                pq.write_table(chunk, tmp_path / table / f"{end_pct}.parquet")
        start(spark, *job_args, out).awaitTermination()

    write_slices_and_run(0, 50)
    delete_last_commit(out)
    write_slices_and_run(50, 99, 100)
    assert_same_rows(read(spark, out), run_sql_file(result, awkward_tables))


def test_backfill_is_idempotent_and_retains_rejected_payloads(
    spark, awkward_tables, out
):
    for _ in range(2):
        responses_df = incremental.score_request_stream(spark, awkward_tables, out)
    assert_same_rows(responses_df, run_sql_file("score_request_stream", awkward_tables))
    assert len(list(Path(out, "checkpoint", "commits").glob("[0-9]*"))) == 3
    expected_df = load(spark, awkward_tables, "score_requests").join(
        responses_df.filter("NOT accepted"), "request_id", "left_semi"
    )
    rejected_df = requests.read_rejected_requests(spark, out).filter("size(faults) > 0")
    assert_same_rows(
        rejected_df.drop("faults"), expected_df.select("request_id", "payload")
    )


def make_stream_feeder(spark, tmp_path, table_name, start_stream, *job_args):
    """Return a function that writes rows to a new input file and runs the stream to completion."""
    input_dir = tmp_path / "inbox"

    def feed_rows(*rows):
        write_parquet_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
        )
        start_stream(spark, Inbox(str(input_dir)), *job_args).awaitTermination()

    return feed_rows


def test_late_payment_settles_only_missed_payments_up_to_its_date(spark, tmp_path, out):
    feed_rows = make_stream_feeder(
        spark, tmp_path, "payments", payments.start_tracking, out
    )
    missed_payments = [
        {"entry_type": "missed", "entry_date": date(2007, month, 1)}
        for month in (1, 2, 3)
    ]
    feed_rows(*missed_payments, {"policy_id": None, "entry_date": date(2007, 1, 1)})
    feed_rows(
        {"payment_id": 9, "entry_date": date(2007, 2, 1)},
        {**missed_payments[2], "payment_id": 3},
    )
    assert to_sorted_tuples(payments.payment_states(spark, out)) == [
        (1, 4, 100, date(2007, 2, 1), 1, True)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(join(out, "quarantine")), "payment_id"
    ) == [(4,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_invalid_snapshot_deletes_risk_and_older_snapshot_does_not_restore_it(
    spark, tmp_path, out
):
    feed_rows = make_stream_feeder(
        spark,
        tmp_path,
        "policy_snapshots",
        snapshots.start_scoring,
        network_model(),
        out,
    )
    feed_rows({"snapshot_id": 1})
    assert snapshots.latest_risks(spark, out).count() == 1
    feed_rows({"snapshot_id": 3, "premium_usd": -1.0})
    feed_rows({"snapshot_id": 2}, {"snapshot_id": 4, "policy_id": None})
    assert snapshots.latest_risks(spark, out).isEmpty()
    quarantine_df = spark.read.parquet(join(out, "quarantine"))
    assert to_sorted_tuples(quarantine_df, "snapshot_id", "reasons") == [
        (3, ["bad_premium"]),
        (4, ["missing_id"]),
    ]


def test_score_band_emptied_by_rerun_is_removed(spark, tmp_path, out):
    feed_rows = make_stream_feeder(
        spark, tmp_path, "score_log", scores.start_distributions, out
    )
    feed_rows({"lapse_risk": 0.25})
    feed_rows({"lapse_risk": 1.0, "run_id": 2})
    assert to_sorted_tuples(
        scores.distributions(spark, out), "band", "n", "mean_score", "share"
    ) == [(9, 1, 1, 1)]


def test_new_run_preserves_stored_labels_and_notice_updates_them(spark, tmp_path, out):
    notices_dir = tmp_path / "notices"
    next_run_date = date(2007, 9, 30)
    notices_dir.mkdir()
    feed_rows = make_stream_feeder(
        spark,
        tmp_path,
        "score_log",
        scores.start_labelling,
        Inbox(str(notices_dir)),
        out,
    )
    feed_rows(*({"policy_id": key, "lapse_risk": 0.25} for key in range(1, 200)))
    first_run_mtimes = get_file_mtimes(join(out, "labels", "data"))
    feed_rows({"lapse_risk": 0.5, "run_id": 2, "as_of_date": next_run_date})
    assert (
        first_run_mtimes
        and first_run_mtimes.items()
        < get_file_mtimes(join(out, "labels", "data")).items()
    )

    def get_policy_labels():
        return to_sorted_tuples(
            scores.labels(spark, out).filter("policy_id = 1"), "lapse_risk", "outcome"
        )

    write_parquet_file(
        notices_dir / "lapse.parquet",
        "terminations",
        [{"effective_date": date(2007, 8, 1)}],
    )
    feed_rows({"lapse_risk": 0.9, "run_id": 0})
    assert get_policy_labels() == [(0.25, "lapsed"), (0.5, "already_ended")]
    rescission = {
        "notice_id": 2,
        "cause": "rescinded",
        "reported_at": datetime(2008, 1, 1),
    }
    write_parquet_file(notices_dir / "rescission.parquet", "terminations", [rescission])
    feed_rows()
    assert get_policy_labels() == [(0.25, "stayed"), (0.5, "stayed")]

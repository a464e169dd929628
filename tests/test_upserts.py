import random
from datetime import date, datetime
from pathlib import Path

import pytest

from lapsewatch.errors import InputError
from lapsewatch.plans import upserts
from lapsewatch.sources import files, keyed_table
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.tables import load
from tests.builders import frame, table
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    run_sql_file,
    to_sorted_tuples,
)


@pytest.fixture
def stored(spark, out):
    return KeyedTable(
        spark,
        out,
        {"id": "int", "version": "int"},
        ["id"],
        ["version"],
        "string(id DIV 100)",
    )


def upsert_rows(target_table, rows):
    return target_table.upsert(frame(target_table.spark, "id int, version int", rows))


def test_patches_and_compactions_keep_latest_version_per_key(stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 2)
    rng, expected = random.Random(1), {}
    assert stored.read().isEmpty()
    for batch_size in (300, 2, 2, 0, 3, 4, 2, 200, 4, 4):
        rows = [(rng.randrange(200), rng.randrange(1000)) for _ in range(batch_size)]
        upsert_rows(stored, rows)
        for key, version in rows:
            expected[key] = max(version, expected.get(key, 0))
        assert to_sorted_tuples(stored.read()) == sorted(expected.items())
    assert len(list(Path(stored.path).glob("data/part=0/slot=*"))) <= 4


def test_small_upsert_appends_patch_and_large_upsert_rewrites_only_its_partition(
    stored,
):
    upsert_rows(stored, [(key, 1) for key in range(200)])
    part0_mtimes, part1_mtimes = (
        get_file_mtimes(f"{stored.path}/data/part={part}") for part in (0, 1)
    )
    upsert_rows(stored, [(7, 2)])
    assert part0_mtimes.items() < get_file_mtimes(f"{stored.path}/data/part=0").items()
    assert stored.spark.read.parquet(f"{stored.path}/data/part=0/slot=1").count() == 1
    assert upsert_rows(stored, [(key, 3) for key in range(50)]) == {"0"}
    assert get_file_mtimes(f"{stored.path}/data/part=1") == part1_mtimes


def test_many_small_batches_leave_base_files_and_other_buckets_unchanged(spark, out):
    notice_table = upserts.get_notice_table(spark, out)
    notice_table.upsert(
        table(spark, "terminations", *({"policy_id": key} for key in range(5000)))
    )
    base_mtimes = get_file_mtimes(f"{notice_table.path}/data")
    for notice_id in range(10_000, 10_040):
        (bucket,) = notice_table.upsert(
            table(spark, "terminations", {"policy_id": 7, "notice_id": notice_id})
        )
    current_mtimes = get_file_mtimes(f"{notice_table.path}/data")
    assert base_mtimes.items() < current_mtimes.items() and all(
        f"/part={bucket}/" in str(path)
        for path in current_mtimes.keys() - base_mtimes.keys()
    )
    lookup_df = notice_table.lookup(frame(spark, "policy_id int", [(7,)]))
    assert (
        to_sorted_tuples(lookup_df, "notice_id") == [(10_039,)]
        and notice_table.read().count() == 5000
    )
    assert len(lookup_df.inputFiles()) < 20 and all(
        f"/part={bucket}/" in path for path in lookup_df.inputFiles()
    )


def test_merge_failure_during_state_write_leaves_table_unchanged(stored, monkeypatch):
    def write_partial_json_and_fail(spark, path, document):
        Path(path).write_text('{"merges": 9')
        raise OSError("stopped")

    for version in (1, 2):
        upsert_rows(stored, [(1, version), (101, version)])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "write_json", write_partial_json_and_fail)
        upsert_rows(stored, [(1, 3), (2, 3), (201, 3)])
    assert to_sorted_tuples(stored.read()) == [(1, 2), (101, 2)]
    upsert_rows(stored, [(1, 3), (201, 3)])
    assert to_sorted_tuples(stored.read()) == [(1, 3), (101, 2), (201, 3)]


@pytest.mark.parametrize(
    ("source", "merge", "read", "expected"),
    [
        (
            "policy_snapshots",
            upserts.merge_snapshots,
            lambda *args: upserts.get_snapshot_table(*args).read(),
            "snapshot_upsert",
        ),
        (
            "terminations",
            upserts.merge_notices,
            upserts.stored_terminations,
            "termination_upsert",
        ),
        (
            "score_log",
            upserts.merge_scores,
            lambda *args: upserts.get_score_table(*args).read(),
            "score_log_upsert",
        ),
    ],
)
def test_out_of_order_and_duplicate_batches_produce_same_table(
    spark, awkward_tables, out, source, merge, read, expected
):
    batches = load(spark, awkward_tables, source).randomSplit([0.6, 0.37, 0.03], seed=1)
    for batch_index in (1, 0, 1, 2):
        merge(batches[batch_index], out, str(batch_index))
    assert_same_rows(read(spark, out), run_sql_file(expected, awkward_tables))


def test_older_notice_does_not_undo_rescission(spark, out):
    lapse_df = table(
        spark, "terminations", {}, {"policy_id": 2, "effective_date": None}
    )
    rescission_row = {
        "notice_id": 9,
        "cause": "rescinded",
        "reported_at": datetime(2008, 1, 1),
    }
    rescission_df = table(spark, "terminations", rescission_row)
    upserts.merge_notices(lapse_df, out, "first")
    assert to_sorted_tuples(
        upserts.stored_terminations(spark, out), "policy_id", "is_lapse"
    ) == [(1, True)]
    upserts.merge_notices(rescission_df, out, "second")
    upserts.merge_notices(lapse_df, out, "first")
    assert upserts.stored_terminations(spark, out).isEmpty()
    assert to_sorted_tuples(
        spark.read.parquet(files.join(out, "undated_notices")), "policy_id", "delivery"
    ) == [(2, "first")]


def test_invalid_rows_are_quarantined_and_do_not_overwrite_stored_rows(spark, out):
    upserts.merge_scores(table(spark, "score_log", {"lapse_risk": 0.2}), out, "run 1")
    upserts.merge_scores(
        table(spark, "score_log", {"lapse_risk": -1.0, "run_id": 2}), out, "run 2"
    )
    upserts.merge_snapshots(
        table(spark, "policy_snapshots", {"policy_id": None}), out, "extract"
    )
    assert to_sorted_tuples(
        upserts.get_score_table(spark, out).read(), "lapse_risk"
    ) == [(0.2,)]
    assert to_sorted_tuples(
        spark.read.parquet(files.join(out, "invalid_scores")), "lapse_risk", "delivery"
    ) == [(-1, "run 2")]
    assert upserts.get_snapshot_table(spark, out).read().isEmpty()
    assert spark.read.parquet(files.join(out, "unidentified_snapshots")).count() == 1


def test_batch_with_wrong_column_type_is_rejected_before_any_write(spark, out):
    batch_df = table(spark, "policy_snapshots", {"as_of_date": date(2008, 3, 31)})
    with pytest.raises(InputError, match="as_of_date is string"):
        upserts.merge_snapshots(
            batch_df.withColumn("as_of_date", batch_df.as_of_date.cast("string")),
            out,
            "x",
        )
    assert not Path(out).exists()

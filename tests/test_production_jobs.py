from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.domain import RUN_KEY
from lapsewatch.errors import InputError
from lapsewatch.monitoring.report import AlertThresholds
from lapsewatch.plans.contacts import write_contact_lists
from lapsewatch.plans.controls import check_completeness, write_monitoring_report
from lapsewatch.plans.scoring import run_batch_scoring
from lapsewatch.queries import inputs, monitoring
from lapsewatch.sources import files
from lapsewatch.sources.tables import load, table_path
from tests.builders import RUN_DATE, linear_model, network_model, table
from tests.compare import (
    assert_same_rows,
    index_by_key,
    get_file_mtimes,
    to_sorted_dicts,
    to_sorted_tuples,
)

NEXT_RUN_DATE = date(2007, 9, 30)


def read_output_table(spark, out, name):
    return spark.read.parquet(table_path(out, name))


def extract(spark, **overrides):
    """Build snapshots of three policies on two run dates, applying `overrides` to policy 3 on the second date."""
    run_dates = (RUN_DATE, NEXT_RUN_DATE)
    rows = [
        {"policy_id": policy_id, "tenure_qtr": policy_id, "as_of_date": run_date}
        for run_date in run_dates
        for policy_id in (1, 2, 3)
    ]
    return table(spark, "policy_snapshots", *rows[:-1], {**rows[-1], **overrides})


def test_batch_scoring_outputs_reconcile_with_current_snapshots(
    spark, awkward_tables, out
):
    snapshots = load(spark, awkward_tables, "policy_snapshots")
    scores = run_batch_scoring(
        snapshots, [linear_model(), network_model()], out, top_k=5
    )
    audit = index_by_key(read_output_table(spark, out, "audit"), *RUN_KEY)
    snapshot_counts = dict(
        to_sorted_tuples(
            inputs.load_current_snapshots(spark, awkward_tables)
            .groupBy("as_of_date")
            .count()
        )
    )
    invalid_df = read_output_table(spark, out, "quarantine").filter(
        "policy_id IS NOT NULL AND size(reasons) > 0"
    )
    quarantine_counts = dict(to_sorted_tuples(invalid_df.groupBy("as_of_date").count()))
    distribution = index_by_key(read_output_table(spark, out, "distribution"), *RUN_KEY)
    contacts = to_sorted_dicts(
        read_output_table(spark, out, "outreach"), "contact_rank"
    )
    score_rows = to_sorted_dicts(scores, "policy_id")

    assert len(audit) == 2 * len(snapshot_counts)
    for (model, run_date), run in audit.items():
        run_scores = [
            row
            for row in score_rows
            if (row["model_name"], row["as_of_date"]) == (model, run_date)
        ]
        assert (
            run.delivered
            == run.expected
            == len(run_scores)
            == snapshot_counts[run_date] - run.failing - run.not_in_force
        )
        assert run.failing == quarantine_counts[run_date]
        assert distribution[model, run_date].median_score == pytest.approx(
            np.median([row["lapse_risk"] for row in run_scores])
        )
        contact_ids = [
            row["policy_id"]
            for row in contacts
            if (row["model_name"], row["as_of_date"]) == (model, run_date)
        ]
        assert contact_ids == [
            row["policy_id"]
            for row in sorted(run_scores, key=lambda row: -row["lapse_risk"])[:5]
        ]


def test_rerun_overwrites_only_its_partition_and_computes_drift_from_stored_run(
    spark, out
):
    run_batch_scoring(extract(spark, premium_usd=None), [linear_model()], out)
    assert to_sorted_tuples(
        read_output_table(spark, out, "quarantine"), "policy_id", "reasons"
    ) == [(3, ["bad_premium"])]
    first_run_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(out).items()
        if str(RUN_DATE) in str(path)
    }

    rescored = run_batch_scoring(extract(spark), [linear_model()], out, [NEXT_RUN_DATE])
    assert to_sorted_tuples(rescored, "as_of_date") == [(NEXT_RUN_DATE,)] * 3
    assert first_run_mtimes and first_run_mtimes.items() <= get_file_mtimes(out).items()
    assert read_output_table(spark, out, "scores").count() == 6
    assert read_output_table(spark, out, "quarantine").isEmpty()
    assert to_sorted_tuples(
        read_output_table(spark, out, "drift"), "prior_date", "score_psi"
    ) == [(None, None), (RUN_DATE, 0)]


def test_single_date_run_reads_only_current_and_prior_partitions(spark, out):
    run_dates = [date(2007, 3, 31), RUN_DATE, NEXT_RUN_DATE]
    snapshots = table(
        spark, "policy_snapshots", *({"as_of_date": run_date} for run_date in run_dates)
    )
    run_batch_scoring(snapshots, [linear_model()], out, run_dates[:2])
    # Deliberately corrupt the oldest partition so that any scan of it fails.
    (oldest_file,) = Path(table_path(out, "scores"), f"as_of_date={run_dates[0]}").glob(
        "part-*"
    )
    oldest_file.write_text("not Parquet")
    run_batch_scoring(snapshots, [linear_model()], out, run_dates[2:])
    assert to_sorted_tuples(read_output_table(spark, out, "drift"), "prior_date") == [
        (None,),
        (run_dates[0],),
        (run_dates[1],),
    ]


def test_missing_column_raises_before_writing_output(spark, out):
    with pytest.raises(InputError, match="premium_usd"):
        run_batch_scoring(extract(spark).drop("premium_usd"), [linear_model()], out)
    assert not files.exists(spark, out)


def test_completeness_reports_missing_and_unexpected_policies_including_skipped_runs(
    spark, out
):
    risks = {1: 0.1, 2: None, 9: 0.3}
    score_log = table(
        spark,
        "score_log",
        *(
            {"policy_id": policy_id, "lapse_risk": risk}
            for policy_id, risk in risks.items()
        ),
    )
    counts = check_completeness(
        score_log, extract(spark, policy_status="terminated"), out
    )
    assert to_sorted_tuples(counts.drop("model_name")) == [
        (RUN_DATE, 3, 2, 2, 1, 1 / 3),
        (NEXT_RUN_DATE, 2, 0, 2, 0, 0),
    ]
    exceptions = read_output_table(spark, out, "completeness_exceptions").filter(
        F.col("as_of_date") == RUN_DATE
    )
    assert to_sorted_tuples(exceptions, "policy_id", "problem") == [
        (2, "missing"),
        (3, "missing"),
        (9, "unexpected"),
    ]


def test_secondary_reports_reconcile_with_main_reports(spark, awkward_tables, out):
    exceptions = monitoring.snapshot_exceptions(spark, awkward_tables, out)
    counts = read_output_table(spark, out, "exception_counts").selectExpr(
        "sum(n_open)", "sum(n_resolved)"
    )
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        exceptions.selectExpr("count_if(NOT resolved)", "count_if(resolved)")
    )
    cohorts = monitoring.matured_cohort_metrics(spark, awkward_tables, out)
    reliability = (
        read_output_table(spark, out, "cohort_reliability")
        .groupBy(*RUN_KEY)
        .agg(F.sum("n_rows").alias("n"))
    )
    assert_same_rows(reliability, cohorts.select(*RUN_KEY, "n"))


def test_escalations_respect_thresholds_and_are_overwritten_on_rerun(spark, out):
    score_log = table(
        spark,
        "score_log",
        *({"policy_id": policy_id, "lapse_risk": 0.5} for policy_id in (1, 2)),
    )
    tables = (score_log, extract(spark), table(spark, "terminations"))
    write_monitoring_report(*tables, out)
    assert to_sorted_tuples(read_output_table(spark, out, "escalations"), "alerts") == [
        (["incomplete"],)
    ]
    report = write_monitoring_report(
        *tables, out, AlertThresholds(min_completeness=0.5)
    )
    assert to_sorted_tuples(report, "alerts") == [([],)]
    assert read_output_table(spark, out, "escalations").isEmpty()


def test_contact_lists_are_partitioned_by_run_for_any_model_name(spark, out):
    contacts = table(
        spark, "score_log", *({"model_name": name} for name in ("", "007", "a/b é"))
    )
    path = table_path(out, "contacts")
    assert_same_rows(write_contact_lists(contacts, path), contacts)
    assert (
        len([name for name in files.list_dir(spark, path) if name.startswith("model=")])
        == 3
    )


def test_premium_at_risk_includes_actual_lapses_for_matured_runs(spark, small_tables):
    exposure = monitoring.premium_at_risk(spark, small_tables)
    matured = exposure.filter("actual_lapses IS NOT NULL")
    assert to_sorted_tuples(
        exposure.filter("actual_lapses IS NULL").select("as_of_date").distinct()
    ) == [(date(2008, 12, 31),)]
    assert exposure.filter("NOT premium_at_risk BETWEEN 0 AND premium_usd").isEmpty()

    scored = inputs.load_labelled_snapshots(spark, small_tables).join(
        inputs.load_current_scores(spark, small_tables), ["policy_id", "as_of_date"]
    )
    actuals = (
        scored.fillna("__NA__")
        .groupBy(*RUN_KEY, "product_code")
        .agg(
            F.count("*").alias("policies"),
            F.sum(F.expr("y_lapse_next_horizon * premium_usd")).alias("premium_lapsed"),
        )
    )
    assert_same_rows(matured.select(actuals.columns), actuals)

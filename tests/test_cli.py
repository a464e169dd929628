import numpy as np
import pytest

from lapsewatch.cli import main
from lapsewatch.features.encoding import Encoder
from lapsewatch.models.competing_risks import OUTCOMES
from lapsewatch.models.kernels import Parameters
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.models.store import load_model, save_model
from lapsewatch.plans.upserts import stored_terminations
from lapsewatch.streaming.requests import answers
from tests.builders import write_parquet_file
from tests.compare import assert_same_rows, run_sql_file, to_sorted_tuples


@pytest.fixture
def lapsewatch(spark, small_tables, out):
    def run(command):
        assert main(command.format(data=small_tables, out=out).split()) == 0

    return run


def test_end_to_end_from_raw_export_to_scored_requests(spark, lapsewatch, out, capsys):
    lapsewatch("export --policies {data}/policies.parquet --out {out}/raw.csv")
    lapsewatch("ingest --raw {out}/raw.csv --out {out}/clean")
    lapsewatch(
        "panel --raw {out}/clean/policies.parquet --out {out}/panel.parquet --horizon-qtrs 2 --include-djia"
    )
    lapsewatch(
        "train-logreg --panel {out}/panel.parquet --out {out}/logreg --include-djia"
    )
    lapsewatch(
        "train-network --panel {out}/panel.parquet --out {out}/network --epochs 1 --hidden 8 4 --dropout 0.1"
    )
    lapsewatch("coefficients --model {out}/logreg --top 3 --out {out}/coefficients.csv")
    lapsewatch(
        "importance --panel {out}/panel.parquet --model {out}/logreg --repeats 1 --out {out}/importance.csv"
    )
    lapsewatch(
        "compare --panel {out}/panel.parquet --models {out}/logreg {out}/network --out {out}/comparison"
    )
    lapsewatch(
        "score-requests --requests {data}/score_requests.parquet --model {out}/network --out {out}/requests"
    )

    assert "lapse_prob" in capsys.readouterr().out
    assert load_model(spark, f"{out}/network").layer_sizes == [8, 4, 1]
    assert spark.read.csv(f"{out}/coefficients.csv", header=True).count() == 3
    assert spark.read.csv(f"{out}/importance.csv", header=True).count() == 9
    for name in ("metrics", "pr_curves", "lift", "calibration"):
        comparison_df = spark.read.parquet(f"{out}/comparison/{name}.parquet")
        assert comparison_df.select("model_name", "split").distinct().count() == 4


def test_production_commands(spark, lapsewatch, small_tables, tmp_path, out):
    write_parquet_file(
        tmp_path / "out" / "inbox" / "first.parquet",
        "score_requests",
        [{"payload": "{}"}],
    )
    lapsewatch("score-snapshots --data {data} --dates 2008-12-31 --top 7 --out {out}")
    lapsewatch("contact-lists top --top 2 --data {data} --out {out}")
    lapsewatch(
        "merge notices --delivery {data}/terminations.parquet --name all --out {out}"
    )
    lapsewatch(
        "stream answers --inbox {out}/inbox --model {data}/saved_models.parquet#network_v3 --out {out}"
    )
    lapsewatch("query split_summary --data {data} --out {out}")

    assert spark.read.parquet(f"{out}/outreach.parquet").count() == 2 * 7
    assert to_sorted_tuples(
        spark.read.parquet(f"{out}/top_k_contacts.parquet")
        .select("contact_rank")
        .distinct()
    ) == [(1,), (2,)]
    assert_same_rows(
        stored_terminations(spark, out),
        run_sql_file("termination_upsert", small_tables),
    )
    assert to_sorted_tuples(answers(spark, out), "accepted") == [(False,)]
    assert_same_rows(
        spark.read.parquet(f"{out}/result.parquet"),
        run_sql_file("split_summary", small_tables),
    )


def test_persistency_forecast_with_saved_model(spark, lapsewatch, out):
    uniform_params = Parameters([], [np.zeros((4, 1))], [np.zeros(4)])
    model = RiskModel(
        Encoder([], [], ["tenure_qtr"], [0.0], [1.0]), uniform_params, outcomes=OUTCOMES
    )
    save_model(spark, model, f"{out}/model")
    lapsewatch(
        "persistency --policies {data}/policies.parquet --model {out}/model --quarters 2 --out {out}"
    )
    forecast_df = spark.read.parquet(f"{out}/portfolio_forecast.parquet")
    in_force = dict(
        to_sorted_tuples(forecast_df, "quarters_ahead", "expected_in_force")
    )
    assert in_force[1] > 0 and in_force == {
        1: in_force[1],
        2: pytest.approx(in_force[1] / 4),
    }


def test_calibrated_contact_lists_respect_budget(spark, lapsewatch, out):
    lapsewatch(
        "contact-lists calibrated --data {data} --dollars-per-score 0 --out {out}"
    )
    decisions_df = spark.read.parquet(f"{out}/decisions.parquet")
    assert (
        not decisions_df.filter("calibrated_risk > 0").isEmpty()
        and decisions_df.filter("contacted").isEmpty()
    )


def test_missing_input_prints_error_and_returns_nonzero_exit_code(spark, out, capsys):
    assert main(["train-logreg", "--panel", f"{out}/absent.parquet", "--out", out]) == 1
    assert "no table at" in capsys.readouterr().err

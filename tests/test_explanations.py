import itertools
import json
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.domain import BASELINE_MODEL, DEFAULT_TARGET, FEATURES, PANEL_KEY
from lapsewatch.errors import ModelError
from lapsewatch.explain.coefficients import coefficient_table, saved_coefficient_table
from lapsewatch.explain.dependence import NUMERIC_GRIDS, partial_dependence
from lapsewatch.explain.importance import (
    permutation_importance,
    sampled_permutation_importance,
)
from lapsewatch.features.panel import filter_splits
from lapsewatch.features.records import get_latest_scorable_run
from lapsewatch.operators.sampling import class_capped_sample
from lapsewatch.queries import explanations, inputs
from tests import brute_force
from tests.builders import CATEGORY_VALUES, RUN_DATE, linear_model, network_model, table
from tests.compare import (
    assert_same_rows,
    index_by_key,
    to_sorted_dicts,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def saved(spark, awkward_tables):
    return inputs.load_saved_model(spark, awkward_tables).to_record()


@pytest.fixture(scope="module")
def panel(spark, awkward_tables):
    return inputs.panel(spark, awkward_tables)


def pr_auc(record, rows):
    return brute_force.model_report(record, rows, DEFAULT_TARGET)["pr_auc"]


@pytest.mark.parametrize(
    "model", [network_model(), linear_model()], ids=["network", "linear"]
)
def test_permutation_importance_matches_brute_force(panel, model):
    # Derive labels from the model's own scores so that permuting any feature it uses can lower PR AUC.
    scored_df = model.score(
        filter_splits(panel, "test").withColumn("risk_state", F.lit("Smoker"))
    )
    threshold = scored_df.agg(F.percentile("y_prob", 0.7)).first()[0]
    labelled_df = scored_df.withColumn(
        DEFAULT_TARGET, (F.col("y_prob") > threshold).cast("int")
    ).drop("y_prob")
    importance_df = permutation_importance(labelled_df, model, repeats=6)
    rows = to_sorted_dicts(labelled_df)
    record = model.to_record()
    rng = np.random.default_rng(0)

    ranked = to_sorted_dicts(importance_df, "driver_rank")
    assert [row["driver_rank"] for row in ranked] == list(range(1, 9))
    assert ranked == sorted(
        ranked, key=lambda row: (-row["pr_auc_drop_mean"], row["feature"])
    )
    for actual in ranked:
        name = actual["feature"]
        permutations = [rng.permutation(rows) for _ in range(12)]
        shuffled_datasets = (
            [{**row, name: source[name]} for row, source in zip(rows, permuted)]
            for permuted in permutations
        )
        drops = [1 - pr_auc(record, shuffled) for shuffled in shuffled_datasets]
        assert actual["baseline_pr_auc"] == 1
        assert actual["pr_auc_drop_mean"] == pytest.approx(
            np.mean(drops), abs=2.5 * np.std(drops, ddof=1)
        )
        assert (actual["pr_auc_drop_std"] == 0) == (name == "risk_state")
    assert_same_rows(
        permutation_importance(labelled_df.repartition(3), model, repeats=6),
        importance_df,
    )


def test_sampled_importance_uses_class_capped_sample(panel):
    model = network_model()
    df = panel.withColumn(DEFAULT_TARGET, F.expr("int(tenure_qtr % 5 = 0)"))
    importance_df = sampled_permutation_importance(
        filter_splits(df, "train"), model, repeats=1, max_rows=20
    )
    sample = to_sorted_dicts(
        filter_splits(
            class_capped_sample(df, ["split"], PANEL_KEY, DEFAULT_TARGET, 20), "train"
        )
    )
    summary_df = importance_df.select(
        "sample_rows", "sample_positives", "pr_auc_drop_std", "baseline_pr_auc"
    ).distinct()
    assert to_sorted_tuples(summary_df) == [
        (20, 10, 0, pytest.approx(pr_auc(model.to_record(), sample)))
    ]


def test_small_validation_split_is_not_downsampled(spark, awkward_tables, panel, saved):
    val_rows = to_sorted_dicts(filter_splits(panel, "val"))
    importance = index_by_key(
        explanations.sampled_permutation_importance(spark, awkward_tables), "feature"
    )
    assert importance.keys() == set(FEATURES)
    assert importance["gender"].sample_rows == len(val_rows)
    assert importance["gender"].baseline_pr_auc == pytest.approx(
        pr_auc(saved, val_rows)
    )


def test_coefficient_table_rejects_nonlinear_model(spark):
    with pytest.raises(ModelError, match="not linear"):
        coefficient_table(spark, network_model())


def test_saved_coefficient_table_runs_on_executors_and_validates_input_count(
    spark, awkward_tables
):
    models_df = spark.read.parquet(f"{awkward_tables}/saved_models.parquet")
    assert (
        saved_coefficient_table(models_df, BASELINE_MODEL).inputFiles()
        == models_df.inputFiles()
    )
    with pytest.raises(ModelError, match="17 inputs but 18 coefficients"):
        saved_coefficient_table(
            models_df.withColumn("num_cols", F.slice("num_cols", 1, 1)), BASELINE_MODEL
        )


def test_default_numeric_grid_is_centred_on_feature_mean(spark):
    result_df = partial_dependence(
        table(spark, "policy_snapshots", {}), linear_model(), {}
    ).filter("feature = 'tenure_qtr'")
    assert sorted(row.grid_value for row in result_df.collect()) == [-8, 3, 14, 25, 36]


def test_partial_dependence_is_mean_score_with_one_feature_replaced(
    spark, awkward_tables, panel, saved
):
    rows = to_sorted_dicts(filter_splits(panel, "test"))
    curve = index_by_key(
        explanations.partial_dependence(spark, awkward_tables), "feature", "point_no"
    )
    grids = CATEGORY_VALUES | NUMERIC_GRIDS
    grid_points = {
        (name, point_no): value
        for name, values in grids.items()
        for point_no, value in enumerate(values, 1)
    }
    assert curve.keys() == grid_points.keys()
    for (name, point_no), value in grid_points.items():
        mean_score = np.mean(
            [brute_force.score(saved, {**row, name: value}) for row in rows]
        )
        expected_values = (None, value) if name in NUMERIC_GRIDS else (value, None)
        assert curve[name, point_no][2:] == (
            *expected_values,
            len(rows),
            pytest.approx(mean_score),
        )
    assert partial_dependence(panel.limit(0), linear_model()).isEmpty()


def exact_shapley_values(record, row):
    background = dict.fromkeys(record["cat_cols"], "never seen") | dict(
        zip(record["num_cols"], record["num_mean"])
    )
    subsets = [
        frozenset(subset)
        for size in range(9)
        for subset in itertools.combinations(FEATURES, size)
    ]
    scores = {
        subset: brute_force.score(
            record, background | {name: row[name] for name in subset}
        )
        for subset in subsets
    }
    return {
        name: sum(
            (scores[subset | {name}] - scores[subset]) / 8 / math.comb(7, len(subset))
            for subset in subsets[:-1]
        )
        for name in FEATURES
    }


def test_latest_scorable_run_skips_dates_without_scorable_snapshots(spark):
    later_date = date(2008, 3, 31)
    snapshots_df = table(
        spark,
        "policy_snapshots",
        {},
        {"as_of_date": later_date},
        {"as_of_date": later_date, "tenure_qtr": -1},
    )
    assert to_sorted_tuples(get_latest_scorable_run(snapshots_df), "as_of_date") == [
        (RUN_DATE,)
    ]

"""Tests for scoring with saved models and for the model registry."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.domain import NETWORK_MODEL, TERM_MODEL
from lapsewatch.errors import InputError, ModelError
from lapsewatch.models import kernels
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.models.store import Registry
from lapsewatch.queries import inputs, scoring
from tests import brute_force
from tests.builders import linear_model, model_record, network_model, table
from tests.compare import index_by_key, get_file_mtimes, to_sorted_dicts

EDGE_CASE_ROWS = [
    {},
    {"gender": None, "risk_state": None},
    {"gender": "__NA__", "living_place": "coast"},
    {"tenure_qtr": None, "annual_premium": math.nan},
    {"annual_premium": -math.inf},
]


def make_categorical_network_record():
    record = model_record("deep", hidden=())
    return {
        **record,
        "layer_weights": [record["layer_weights"][0] * 2, [[1.0, -2.0]]],
        "layer_biases": [[0, 1], [0.5]],
    }


@pytest.mark.parametrize(
    "record",
    [
        model_record("a"),
        model_record("b", hidden=()),
        make_categorical_network_record(),
    ],
)
def test_scores_match_reference_forward_pass(spark, record):
    for row in to_sorted_dicts(
        RiskModel.from_record(record).score(
            table(spark, "policy_snapshots", *EDGE_CASE_ROWS)
        )
    ):
        assert row["y_prob"] == pytest.approx(brute_force.score(record, row), abs=1e-12)


@pytest.mark.parametrize("model", [network_model(), linear_model()])
def test_extreme_premium_saturates_score(spark, model):
    df = table(
        spark,
        "policy_snapshots",
        {"annual_premium": 1.7e308},
        {"annual_premium": -1.7e308},
    )
    assert all(0 <= row["y_prob"] <= 1 for row in to_sorted_dicts(model.score(df)))


def test_scores_are_independent_of_batch_size_and_row_position():
    parameters = RiskModel.from_record(
        model_record("wide", hidden=(128, 64))
    ).parameters
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.integers(3, size=(2000, 6)), rng.normal(size=(2000, 2)) / 9]
    )
    full_batch_scores = kernels.predict(parameters, features)
    for batch_size in (1, 2, 7, 769, 1999):
        indices = rng.choice(len(features), batch_size)
        assert np.array_equal(
            kernels.predict(parameters, features[indices]), full_batch_scores[indices]
        )


def test_missing_feature_error_includes_column_name(spark):
    with pytest.raises(InputError, match="risk_state"):
        network_model().score(table(spark, "policy_snapshots", {}).drop("risk_state"))


@pytest.mark.parametrize(
    ("field", "damage"),
    [
        ("cat_values", lambda values: values[1:]),
        ("cat_values", lambda values: [values[0] + ["more"], *values[1:]]),
        ("num_std", lambda values: [0.0, 1.0]),
        ("num_mean", lambda values: [None, 1.0]),
        ("layer_weights", lambda layers: layers[1:]),
        ("layer_weights", lambda layers: [[row[1:] for row in layers[0]], *layers[1:]]),
        (
            "layer_weights",
            lambda layers: [[[None] * len(row) for row in layers[0]], *layers[1:]],
        ),
        ("layer_biases", lambda layers: [*layers[:-1], [0.0, 0.0]]),
        ("layer_biases", lambda layers: None),
    ],
)
@pytest.mark.parametrize("hidden", [(), (4,)])
def test_malformed_model_record_is_rejected(field, damage, hidden):
    record = model_record("broken", hidden)
    with pytest.raises(ModelError, match="broken"):
        RiskModel.from_record({**record, field: damage(record[field])})


def test_unknown_model_error_includes_model_name(spark, awkward_tables):
    with pytest.raises(ModelError, match="retired"):
        inputs.saved_models(spark, awkward_tables, NETWORK_MODEL, "retired")


def test_published_versions_are_immutable(spark, out):
    registry = Registry(spark, out)
    first = network_model("a/b c")
    assert registry.publish(first).to_record() == first.to_record()
    mtimes_before = get_file_mtimes(out)
    registry.publish(first)
    second = registry.publish(
        linear_model().named(first.name, registry.next_version(first.name), "f")
    )

    assert (second.version, registry.versions(first.name)) == ("2", ["1.0", "2"])
    assert registry.load(first.name, "2").is_linear
    with pytest.raises(ModelError, match="different model"):
        registry.publish(second.named(first.name, first.version, "f"))
    assert mtimes_before.items() <= get_file_mtimes(out).items()


def test_truncated_artifact_is_rejected_and_can_be_republished(spark, out):
    registry = Registry(spark, out)
    model = network_model()
    registry.publish(model)
    artifact = Path(registry.folder(model.name, model.version), "model.json")
    artifact.write_text(artifact.read_text()[:100])
    with pytest.raises(ModelError, match="not written completely"):
        registry.load(model.name, model.version)
    assert registry.publish(model).to_record() == model.to_record()


def test_registry_rejects_path_traversal_in_model_name(spark, out):
    with pytest.raises(ModelError):
        Registry(spark, out).publish(network_model(".."))


def test_registry_roundtrip_preserves_scores(spark, awkward_tables):
    report = index_by_key(
        scoring.model_registry_roundtrip(spark, awkward_tables), "model_name"
    )
    panel = to_sorted_dicts(
        inputs.panel(spark, awkward_tables).withColumn(
            "months_to_level_end", F.lit(None).cast("int")
        )
    )
    for model in inputs.saved_models(spark, awkward_tables):
        record, result = model.to_record(), report[model.name]
        assert (result.n_scored, result.n_changed) == (len(panel), 0)
        assert result.mean_score == pytest.approx(
            np.mean([brute_force.score(record, row) for row in panel])
        )
    term_result = report[TERM_MODEL]
    assert (
        term_result.input_width,
        term_result.layer_sizes,
        term_result.n_parameters,
    ) == (15, [5, 1], 22 * 2 + 16 * 5 + 6)

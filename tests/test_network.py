import numpy as np
import pytest
from pyspark.sql import functions as F
from lapsewatch.evaluation.metrics import curve_metrics
from lapsewatch.features.encoding import Encoder
from lapsewatch.models import kernels


def make_encoder(*cardinalities):
    vocabularies = [
        list(map(str, range(cardinality - 1))) for cardinality in cardinalities
    ]
    return Encoder(
        list(map(str, cardinalities)), vocabularies, ["x", "z"], [0, 0], [1, 1]
    )


def roc_auc(model, df, target):
    return (
        curve_metrics(model.score(df).withColumn("y_true", F.col(target)), [])
        .first()
        .roc_auc
    )


@pytest.fixture(scope="module")
def crossed(spark):
    """Return rows labelled by an XOR-style interaction between a categorical feature and a numeric feature's sign."""
    return spark.range(6000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'even', NULL) AS c",
        "IF(id % 100 = 0, double('NaN'), sin(id)) AS x",
        "int((id % 2 = 0) = (sin(id) > 0)) AS y",
    )


def test_dropout_zeroes_units_at_given_rate_and_rescales_the_rest():
    n_units = 20_000
    parameters = kernels.Parameters(
        [],
        [np.ones((n_units, 1)), np.zeros((1, n_units))],
        [np.zeros(n_units), np.zeros(1)],
    )
    gradient = kernels.compute_loss_gradient(
        parameters,
        np.ones((1, 1)),
        np.array([[0.0, 2.0]]),
        0.2,
        np.random.default_rng(0),
    )
    activations = parameters.viewing(gradient).weights[1][0]
    assert set(activations) == {0, 1.25}
    assert activations.mean() == pytest.approx(1, abs=0.02)


def test_first_adamw_step_applies_weight_decay_and_moves_by_learning_rate():
    optimiser = kernels.AdamW(np.array([1.0, -2.0]), np.zeros(2), np.zeros(2))
    optimiser.step(np.array([300.0, -0.004]), rate=0.1)
    restored = kernels.AdamW.from_vector(optimiser.to_vector())
    assert list(restored.weights) == pytest.approx([0.999 - 0.1, -1.998 + 0.1])
    assert (restored.steps, list(restored.momentum)) == (
        1,
        pytest.approx([30, -0.0004]),
    )


def test_rebatch_fills_batches_across_input_matrices():
    matrices = np.split(np.arange(11), [2, 2, 9])
    assert [list(batch) for batch in kernels.rebatch(matrices, 4)] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9, 10],
    ]

"""Permuting a feature rescores only the rows whose value changes."""

from unittest.mock import Mock

import numpy as np

from lapsewatch.models import kernels


def test_feature_swaps_match_full_predictions_and_skip_duplicate_rows(monkeypatch):
    rng = np.random.default_rng(3)
    weights = [rng.normal(size=(5, 3)), rng.normal(size=(1, 5))]
    parameters = kernels.Parameters(
        [rng.normal(size=(3, 2))], weights, [np.ones(5), np.zeros(1)]
    )
    original, *donors = np.array(
        [[[1, 0.5], [2, 1.0]], [[1, 0.7], [0, 1.0]], [[2, 0.7], [0, -1.0]]]
    )
    variants = [
        original,
        *(
            np.where(np.arange(2) == column, donor, original)
            for column in range(2)
            for donor in donors
        ),
    ]
    expected = np.hstack([kernels.predict(parameters, rows) for rows in variants])
    predict_spy = Mock(wraps=kernels.predict)
    monkeypatch.setattr(kernels, "predict", predict_spy)
    np.testing.assert_array_equal(
        kernels.predict_feature_swaps(parameters, original, donors), expected
    )
    assert sum(len(call.args[1]) for call in predict_spy.call_args_list) == 6

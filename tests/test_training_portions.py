"""A multi-pass epoch partitions its rows once, and the optimiser avoids slow subnormal arithmetic."""

import numpy as np

from lapsewatch.models.kernels import AdamW


def test_momentum_reaches_zero_for_weight_with_zero_gradient():
    optimiser = AdamW(*np.ones((3, 2), np.float32))
    for _ in range(1100):
        optimiser.step(np.array([0, 1], np.float32), 0.002)
    assert list(optimiser.momentum) == [0, 1]

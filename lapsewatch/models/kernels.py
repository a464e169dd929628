"""NumPy kernels that run inside Spark tasks on batches of encoded rows.

An encoded matrix has one id column per categorical feature, followed by the standardised numeric features.
The module is pickled by value, so executors need NumPy but do not need this package installed.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a block's activations to stay in cache, and a multiple of the usual BLAS tile heights.
BLOCK_ROWS = 192

# Clipping threshold: larger inputs saturate the score anyway, but would overflow to NaN in intermediate results.
MAX_INPUT = 1e150

# Standard AdamW hyperparameters (Loshchilov and Hutter, 2019).
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-8
WEIGHT_DECAY = 0.01

# The moments of an inactive unit decay to subnormal floats and stay there, making arithmetic many times slower.
# They are flushed to zero before that happens, once they are far too small to affect a weight.
MOMENT_FLUSH_THRESHOLD = 1e-30
STEPS_PER_FLUSH = 32


class Parameters(NamedTuple):
    """One embedding table per categorical feature, plus each dense layer's weights (outputs x inputs) and biases."""

    tables: Sequence[np.ndarray]
    weights: Sequence[np.ndarray]
    biases: Sequence[np.ndarray]

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for arrays in self for array in arrays])

    def viewing(self, flat: np.ndarray) -> "Parameters":
        """Return parameters of the same shapes whose arrays are views into `flat`."""
        ends = np.cumsum([array.size for arrays in self for array in arrays])
        chunks = iter(np.split(flat, ends[:-1]))
        return Parameters(
            *(
                [next(chunks).reshape(array.shape) for array in arrays]
                for arrays in self
            )
        )


@dataclass
class AdamW:
    """Optimiser state: flattened weights, moments and step count. Worker states can be averaged as vectors."""

    weights: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray
    steps: float = 0.0

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "AdamW":
        return cls(*np.split(vector[:-1], 3), steps=float(vector[-1]))

    def to_vector(self) -> np.ndarray:
        return np.concatenate(
            [self.weights, self.momentum, self.variance, [self.steps]]
        )

    def step(self, gradient: np.ndarray, rate: float) -> None:
        """Apply one update with learning rate `rate`, in place so that views of the weights stay in sync."""
        self.steps += 1
        self.momentum += (1 - MOMENTUM_DECAY) * (gradient - self.momentum)
        self.variance += (1 - VARIANCE_DECAY) * (gradient * gradient - self.variance)
        if int(self.steps) % STEPS_PER_FLUSH == 0:
            for moment in (self.momentum, self.variance):
                moment[np.abs(moment) < MOMENT_FLUSH_THRESHOLD] = 0
        scale = np.sqrt(self.variance / (1 - VARIANCE_DECAY**self.steps)) + EPSILON
        self.weights *= 1 - rate * WEIGHT_DECAY
        self.weights -= rate / (1 - MOMENTUM_DECAY**self.steps) * self.momentum / scale


def sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities: sigmoid for a single output, softmax for mutually exclusive outcomes."""
    return sigmoid(logits) if logits.shape[1] == 1 else softmax(logits)


def embed_inputs(tables: Sequence[np.ndarray], encoded: np.ndarray) -> np.ndarray:
    """Replace each category id with its embedding vector."""
    ids = encoded[:, : len(tables)].astype(np.intp)
    embeddings = [
        table.take(ids[:, column], axis=0) for column, table in enumerate(tables)
    ]
    return np.concatenate([*embeddings, encoded[:, len(tables) :]], axis=1)


def predict_dense(parameters: Parameters, inputs: np.ndarray) -> np.ndarray:
    """Predict probabilities for dense inputs.

    Every block is padded to the same number of rows so that BLAS uses the same code path for each row.
    Identical rows then get bit-identical scores regardless of position, and ranking metrics treat them as ties.
    """
    logits = np.empty((len(inputs), len(parameters.biases[-1])), inputs.dtype)
    block = np.zeros((BLOCK_ROWS, inputs.shape[1]), inputs.dtype)
    first_weights = parameters.weights[0].T.copy()
    forward_tail = build_forward_tail(parameters)
    for start in range(0, len(inputs), BLOCK_ROWS):
        n_rows = min(BLOCK_ROWS, len(inputs) - start)
        block[:n_rows] = inputs[start : start + n_rows]
        pre_activations = block @ first_weights
        pre_activations += parameters.biases[0]
        logits[start : start + n_rows] = forward_tail(pre_activations)[:n_rows]
    return probabilities(logits)


def build_forward_tail(parameters: Parameters) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps the first layer's pre-activations to logits, overwriting its input."""
    # np.maximum is several times faster against a row of zeros than against a scalar 0.
    layers = [
        (np.zeros(weights.shape[1]), weights.T.copy(), biases)
        for weights, biases in zip(parameters.weights[1:], parameters.biases[1:])
    ]

    def forward_tail(pre_activations: np.ndarray) -> np.ndarray:
        for zeros, weights, biases in layers:
            pre_activations = (
                np.maximum(pre_activations, zeros, out=pre_activations) @ weights
            )
            pre_activations += biases
        return pre_activations

    return forward_tail


def predict(parameters: Parameters, encoded: np.ndarray) -> np.ndarray:
    return predict_dense(
        parameters, embed_inputs(parameters.tables, encoded.clip(-MAX_INPUT, MAX_INPUT))
    )


def predict_feature_swaps(
    parameters: Parameters, encoded: np.ndarray, donors: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each row's baseline risk, then one risk per column and donor with that column set to the donor's value.

    Scores are reused when a donor's value matches the row's original value or that of an earlier donor.
    """
    risks = [predict(parameters, encoded)[:, 0]]
    for column in range(encoded.shape[1]):
        cache = [(encoded[:, column], risks[0])]
        for donor in donors:
            values = donor[:, column]
            risk = np.empty(len(encoded))
            is_new = np.ones(len(encoded), bool)
            for cached_values, cached_risk in cache:
                is_cached = values == cached_values
                risk = np.where(is_cached, cached_risk, risk)
                is_new = is_new & ~is_cached
            swapped = encoded[is_new]
            swapped[:, column] = values[is_new]
            risk[is_new] = predict(parameters, swapped)[:, 0]
            cache.append((values, risk))
            risks.append(risk)
    return np.column_stack(risks)


def compute_loss_gradient(
    parameters: Parameters,
    encoded: np.ndarray,
    outcome_weights: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute the flattened gradient of a batch's mean cross-entropy, with inverted dropout on the hidden layers.

    `outcome_weights` holds each row's weight for every outcome. A single-output network predicts the
    first of two outcomes.
    """
    embeddings, indices = _flatten_embeddings(parameters.tables, encoded)
    activations = [
        np.concatenate(
            [embeddings.take(indices), encoded[:, len(parameters.tables) :]], axis=1
        )
    ]
    masks = []
    for weights, biases in zip(parameters.weights[:-1], parameters.biases):
        hidden = activations[-1] @ weights.T
        hidden += biases
        mask = ((hidden > 0) & _dropout_mask(hidden.shape, dropout, rng)).astype(
            hidden.dtype
        )
        mask *= 1 / (1 - dropout)
        hidden *= mask
        masks.append(mask)
        activations.append(hidden)
    predicted = probabilities(
        activations[-1] @ parameters.weights[-1].T + parameters.biases[-1]
    )
    targets = outcome_weights[:, : predicted.shape[1]]
    error = (predicted * outcome_weights.sum(axis=1, keepdims=True) - targets) / len(
        encoded
    )

    gradients = Parameters([], [], [])
    for weights in reversed(parameters.weights):
        gradients.weights.insert(0, error.T @ activations.pop())
        gradients.biases.insert(0, error.sum(axis=0))
        error = error.dot(weights)
        if masks:
            error *= masks.pop()
    embedding_gradient = np.bincount(
        indices.ravel(), error[:, : indices.shape[1]].ravel(), embeddings.size
    )
    gradients.tables.append(embedding_gradient.astype(embeddings.dtype))
    return gradients.flat()


def _flatten_embeddings(
    tables: Sequence[np.ndarray], encoded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all embedding tables flattened into one vector, and the indices of each row's embeddings in it."""
    columns, widths, offsets, start = [], [], [], 0
    for column, table in enumerate(tables):
        width = table.shape[1]
        columns += [column] * width
        widths += [width] * width
        offsets += range(start, start + width)
        start += table.size
    columns, widths, offsets = np.array([columns, widths, offsets], np.intp)
    embeddings = np.concatenate([np.empty(0, encoded.dtype), *tables], axis=None)
    return embeddings, encoded.take(columns, axis=1).astype(np.intp) * widths + offsets


def _dropout_mask(
    shape: tuple[int, int], dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a dropout mask. Each 64-bit random draw covers four units."""
    size = shape[0] * shape[1]
    draws = rng.bit_generator.random_raw(size // 4 + 1).view(np.uint16)
    return draws[:size].reshape(shape) >= round(dropout * 2**16)


def compute_logistic_terms(
    coefficients: np.ndarray,
    cardinalities: Sequence[int],
    encoded: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    full_hessian: bool = True,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute a batch's weighted log loss, its gradient, and the upper triangle or only the diagonal of its Hessian.

    `coefficients` has one entry per category id, then one per numeric feature, then the intercept. Products with
    one-hot columns are computed as sums grouped by id, so the cost per row does not grow with cardinality.
    """
    ids = encoded[:, : len(cardinalities)].T.astype(np.intp)
    numeric = np.vstack([encoded[:, len(cardinalities) :].T, np.ones(len(encoded))])
    starts = np.cumsum([0, *cardinalities])
    *cat_blocks, num_block = (
        slice(start, end) for start, end in zip(starts, [*starts[1:], None])
    )

    ids, inverse = _factorize_ids(ids, cardinalities)
    cat_logits = sum(
        (coefficients[block].take(col) for block, col in zip(cat_blocks, ids)),
        np.zeros(ids.shape[1]),
    )
    logits = coefficients[num_block] @ numeric + cat_logits.take(inverse)
    risks = sigmoid(logits)
    residuals = weights * (risks - labels)
    curvatures = weights * risks * (1 - risks)
    weighted_numeric = numeric * curvatures
    loss = weights @ (
        np.maximum(logits, 0) - np.log(np.maximum(risks, 1 - risks)) - labels * logits
    )

    def sum_by_id(values: np.ndarray) -> list[np.ndarray]:
        partial_sums = np.bincount(inverse, values)
        return [
            np.bincount(col, partial_sums, size)
            for col, size in zip(ids, cardinalities)
        ]

    gradient = np.concatenate([*sum_by_id(residuals), numeric @ residuals])
    if not full_hessian:
        return (
            loss,
            gradient,
            np.concatenate(
                [*sum_by_id(curvatures), (weighted_numeric * numeric).sum(axis=1)]
            ),
        )
    hessian = np.zeros((len(coefficients), len(coefficients)))
    hessian[num_block, num_block] = np.triu(weighted_numeric @ numeric.T)
    weighted_sums = [np.bincount(inverse, feature) for feature in weighted_numeric]
    for i, (block, size) in enumerate(zip(cat_blocks, cardinalities)):
        hessian[block, num_block] = np.transpose(
            [np.bincount(ids[i], sums, size) for sums in weighted_sums]
        )
        hessian[block, block] = np.diag(hessian[block, -1])
        for j in range(i + 1, len(cat_blocks)):
            pair_ids = ids[i] * cardinalities[j] + ids[j]
            hessian[block, cat_blocks[j]].flat = np.bincount(
                pair_ids, weighted_sums[-1], size * cardinalities[j]
            )
    return loss, gradient, hessian


def _factorize_ids(
    ids: np.ndarray, cardinalities: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct id combinations and each row's index into them, for pre-aggregating sums by id.

    Rows are not deduplicated when there are more possible combinations than rows.
    """
    if not 1 < math.prod(cardinalities) <= ids.shape[1]:
        return ids, np.arange(ids.shape[1])
    flat_ids = 0
    for col, size in zip(ids, cardinalities):
        flat_ids = flat_ids * size + col
    observed = np.bincount(flat_ids) > 0
    return np.array(np.unravel_index(np.flatnonzero(observed), cardinalities)), (
        observed.cumsum() - 1
    ).take(flat_ids)


def rebatch(matrices: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup a stream of matrices into batches of `size` rows. Only the last batch can be smaller."""
    buffer = None
    for matrix in matrices:
        buffer = matrix if buffer is None else np.concatenate([buffer, matrix])
        while len(buffer) >= size:
            batch, buffer = buffer[:size], buffer[size:]
            yield batch
    if buffer is not None and len(buffer):
        yield buffer


def fit_platt_scaling(
    logits: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    min_slope: float,
    max_slope: float,
    max_shift: float,
) -> tuple[float, float]:
    """Find the bounded slope and shift that minimise the log loss of sigmoid(slope * logit + shift).

    The loss is convex, so its derivative is increasing in the shift, and also in the slope when the shift is
    held at its optimum. Two nested root searches find the minimum, even when it lies on a bound.
    """
    signs = 1 - 2 * labels

    def compute_derivatives(
        slope: float, shift: float
    ) -> tuple[np.ndarray, np.ndarray]:
        abs_error = sigmoid(signs * (slope * logits + shift))
        return counts * signs * abs_error, counts * abs_error * (1 - abs_error)

    def find_best_shift(slope: float) -> float:
        return _find_increasing_root(
            lambda shift: [d.sum() for d in compute_derivatives(slope, shift)],
            -max_shift,
            max_shift,
        )

    def compute_slope_derivatives(slope: float) -> tuple[float, float]:
        shift = find_best_shift(slope)
        gradients, curvatures = compute_derivatives(slope, shift)
        is_shift_free = abs(shift) < max_shift and curvatures.any()
        centre = np.average(logits, weights=curvatures) if is_shift_free else 0.0
        return gradients @ (logits - centre), curvatures @ (logits - centre) ** 2

    slope = _find_increasing_root(compute_slope_derivatives, min_slope, max_slope)
    return slope, find_best_shift(slope)


def _find_increasing_root(
    value_and_slope: Callable[[float], Sequence[float]], low: float, high: float
) -> float:
    """Find the root of an increasing function by Newton's method with a bisection fallback.

    Return the nearest bound if the root lies outside [low, high].
    """
    if low == high or value_and_slope(high)[0] <= 0:
        return high
    if value_and_slope(low)[0] >= 0:
        return low
    x, step = (low + high) / 2, high - low
    while abs(step) > 1e-10:
        value, slope = value_and_slope(x)
        low, high = (x, high) if value < 0 else (low, x)
        use_newton = (
            abs(value) < slope * abs(step) / 2 and low <= x - value / slope <= high
        )
        step = -value / slope if use_newton else (low + high) / 2 - x
        x += step
    return float(x)

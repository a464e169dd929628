"""Brute-force reference implementations used to verify the distributed computations."""

import math
from collections.abc import Mapping, Sequence

import numpy as np


def score(record: Mapping, row: Mapping) -> float:
    """Score a single row with a saved model record."""
    activations = []
    for i, (name, vocabulary) in enumerate(
        zip(record["cat_cols"], record["cat_values"])
    ):
        value = record.get("null_as", "__NA__") if row[name] is None else row[name]
        if record["embedding_tables"]:
            activations += record["embedding_tables"][i][
                vocabulary.index(value) + 1 if value in vocabulary else 0
            ]
        else:
            activations += [float(value == category) for category in vocabulary]
    for name, mean, std in zip(
        record["num_cols"], record["num_mean"], record["num_std"]
    ):
        activations.append(
            (row[name] - mean) / std
            if row[name] is not None and math.isfinite(row[name])
            else 0.0
        )
    for layer_index, (weights, biases) in enumerate(
        zip(record["layer_weights"], record["layer_biases"])
    ):
        activations = (
            np.dot(weights, np.maximum(activations, 0) if layer_index else activations)
            + biases
        )
    return 1 / (1 + math.exp(-activations[0]))


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.array(labels), np.array(scores)
    return (
        float(
            np.mean(
                [
                    labels[scores >= threshold].mean()
                    for threshold in scores[labels == 1]
                ]
            )
        )
        if labels.any()
        else 0.0
    )


def report(labels: Sequence[int], scores: Sequence[float]) -> dict[str, float]:
    """Compute classification metrics. Inputs must be sorted by key, since input order breaks score ties."""
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    top_decile_rate = labels[
        np.argsort(-scores, kind="stable")[: max(1, round(len(labels) / 10))]
    ].mean()
    return {
        "n": len(labels),
        "base_rate": labels.mean(),
        "pr_auc": average_precision(labels, scores),
        "roc_auc": (
            (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else math.nan
        ),
        "brier": np.mean((scores - labels) ** 2),
        "precision_at_10": top_decile_rate,
        "top_decile_rate": top_decile_rate,
        "lift_at_decile": top_decile_rate / labels.mean() if labels.any() else math.inf,
    }


def model_report(
    record: Mapping, rows: Sequence[Mapping], target: str
) -> dict[str, float]:
    return report([row[target] for row in rows], [score(record, row) for row in rows])


def build_design_matrix(
    train: Sequence[Mapping], rows: Sequence[Mapping], categories, numbers
) -> np.ndarray:
    """One-hot encode and standardise `rows` using statistics from `train`, then append an intercept column."""
    columns = []
    for name in categories:
        values = sorted(
            {row[name] for row in train}, key=lambda value: (value is None, value)
        )
        columns += [[row[name] == value for row in rows] for value in values]
    for name in numbers:
        train_values = np.array(
            [row[name] for row in train if row[name] is not None], float
        )
        mean, std = train_values.mean(), train_values.std() or 1
        columns.append(
            [0 if row[name] is None else (row[name] - mean) / std for row in rows]
        )
    return np.array([*columns, np.ones(len(rows))], float).T


def fit_balanced_logistic(features: np.ndarray, labels: Sequence[int]) -> np.ndarray:
    """Fit an L2-regularised, class-balanced logistic regression on `build_design_matrix` output and assert convergence."""
    labels = np.array(labels)
    weights = (
        len(labels)
        / 2
        / np.where(labels == 1, labels.sum(), len(labels) - labels.sum())
    )
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.0])
    coefficients = np.zeros(features.shape[1])
    for _ in range(80):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (weights * (probs - labels)) + penalty @ coefficients
        coefficients -= 0.5 * np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-7
    return coefficients


def logistic_report(train, rows, target: str, categories, numbers) -> dict[str, float]:
    """Fit the reference logistic regression on `train` and return its classification metrics on `rows`."""
    coefficients = fit_balanced_logistic(
        build_design_matrix(train, train, categories, numbers),
        [row[target] for row in train],
    )
    logits = (build_design_matrix(train, rows, categories, numbers) * coefficients).sum(
        axis=1
    )
    return report([row[target] for row in rows], 1 / (1 + np.exp(-logits)))


def isotonic_fit(labels, scores):
    """Fit an isotonic regression with the max-min formula: the max over interval starts of the min mean over ends."""
    unique_scores, bin_indices = np.unique(scores, return_inverse=True)
    cum_events, cum_counts = (
        np.concatenate([[0], np.cumsum(np.bincount(bin_indices, weights))])
        for weights in (labels, None)
    )
    means = np.subtract.outer(cum_events, cum_events) / np.maximum(
        np.subtract.outer(cum_counts, cum_counts), 1
    )
    return unique_scores, [
        means[i + 1 :, : i + 1].min(axis=0).max() for i in range(len(unique_scores))
    ]

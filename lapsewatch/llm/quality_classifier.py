"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word n-grams and word-shape n-grams. Shape features let patterns
such as all caps, symbols and repeated words generalise to unseen vocabulary. Each binary feature is scaled by
its log-count ratio between the two classes. A linear SVM is trained by dual coordinate descent (Hsieh et al.,
2008), and its margins are calibrated to probabilities with a sigmoid fitted to out-of-fold margins.
"""

import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.llm.cluster import (
    Batches,
    broadcast_if_small,
    map_batches,
    prepare_workers,
    unique_column_name,
    store,
)
from lapsewatch.llm.vectors import (
    hash_strings,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)
from lapsewatch.llm.words import Words, select_id_and_text, split_batches_by_bytes

NUM_FOLDS = 3

# Byte-to-class lookup for word shapes: lowercase and non-ASCII map to "a", uppercase to "A" and digits to "0".
# All other bytes map to themselves.
_BYTE_CLASSES = np.array(
    [
        ord(
            "a"
            if char.islower() or not char.isascii()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for char in map(chr, range(256))
    ],
    np.uint64,
)
_LENGTH_BUCKETS = (4, 6, 16, 32)


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters and size limits for the quality classifier.

    The model has `2 ** hash_bits` weights regardless of corpus size, which bounds the broadcast size.
    Training runs in a single task on a uniform sample of whole labelled texts, capped at `max_examples` texts
    and `max_features` non-zero features in total. `cost` is the SVM's C parameter, which trades off hinge
    loss against L2 regularisation.
    """

    word_order: int = 2
    shape_order: int = 3
    hash_bits: int = 21
    cost: float = 0.5
    max_epochs: int = 30
    tolerance: float = 0.1
    max_examples: int = 20_000
    max_features: int = 16_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= 24 or self.max_features < 2**self.hash_bits:
            raise InputError(
                "hash_bits must lie within 1..24, and max_features must hold at least one full text."
            )


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier. A text's margin is the sum of its n-gram `weights` divided by the L2 norm of their `ratios`."""

    settings: ClassifierSettings
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the predicted probability of label 1.

        The score depends only on the full text, so identical texts get identical scores. Null and empty
        texts have no n-grams and are scored from the intercept alone.
        """
        prepare_workers(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def predict_probability(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_batches:
                batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate(
                        [
                            [],
                            *(
                                broadcast_model.value.probabilities(batch["text"])
                                for batch in batches
                            ),
                        ]
                    )
                )

        return documents.withColumn(
            output_col, predict_probability(F.col("text").cast("string"))
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least `threshold`, preserving the input schema."""
        score_col = unique_column_name(documents, "score")
        return (
            self.score(documents, score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        row_indices, features = ngram_indicators(texts, self.settings)
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.bincount(row_indices, values * values, len(texts)))
        margins = np.bincount(
            row_indices, self.weights[features], len(texts)
        ) / np.where(norms > 0, norms, 1)
        return _sigmoid(self.slope * margins + self.intercept)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train the classifier on documents labelled 0 or 1, joining `labels` on `doc_id`.

    Null and non-binary labels are ignored, as are ids that have conflicting labels or do not match exactly
    one document. With a single class or no examples, the model predicts the smoothed prior of label 1.
    """
    texts = select_id_and_text(documents)
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("bigint"),
            F.col(label_col).try_cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0.0, 1.0))
    )
    unique_ids = texts.groupBy("doc_id").count().filter("count = 1")
    sample_key = F.xxhash64("doc_id", F.lit(settings.seed))
    candidates = valid_labels.join(unique_ids, "doc_id", "left_semi").withColumn(
        "lot", sample_key
    )
    sample = texts.join(
        broadcast_if_small(
            store(candidates.orderBy("lot").limit(settings.max_examples))
        ),
        "doc_id",
    )
    examples = store(
        map_batches(
            sample,
            partial(_featurize_batches, settings),
            "lot bigint, label double, features array<int>",
        )
    )

    # The unpartitioned window is safe: it holds one value per sampled text, so at most `max_examples` rows.
    cumulative_size = (
        F.sum(F.size("features")).over(Window.orderBy("lot")).alias("spent")
    )
    cutoff_key = (
        examples.select("lot", cumulative_size)
        .filter(F.col("spent") <= settings.max_features)
        .agg(F.max("lot"))
        .first()[0]
    )
    train_df = examples.filter(F.col("lot") <= F.lit(cutoff_key)).repartition(1)
    model_rows = map_batches(
        train_df, partial(_fit_sample, settings), "model binary"
    ).collect()
    return (
        pickle.loads(zlib.decompress(model_rows[0].model))
        if model_rows
        else _fit([], np.zeros(0, bool), settings)
    )


def ngram_indicators(
    texts: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated (row index, hashed n-gram) pairs as two parallel arrays."""
    words = Words.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    repeats_previous = ~(run_start_mask(word_hashes) | run_start_mask(words.rows))
    shape_hashes = mix64(
        _word_shapes(words.vocabulary)[words.codes] << 1 | repeats_previous
    )
    pairs = [np.empty(0, np.uint64)]
    for hashes, order in (
        (word_hashes, settings.word_order),
        (shape_hashes, settings.shape_order),
    ):
        for n in range(1, order + 1):
            starts, ngrams = words.windows(hashes, n)
            pairs.append(
                words.rows[starts].astype(np.uint64) << 32
                | ngrams >> (64 - settings.hash_bits)
            )
    sorted_pairs = np.sort(np.concatenate(pairs))
    unique_pairs = sorted_pairs[run_start_mask(sorted_pairs)]
    return (unique_pairs >> 32).astype(np.int32), unique_pairs.astype(np.int32)


def log_count_ratios(
    features: Sequence[np.ndarray], is_positive: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each n-gram's log-count ratio of the positive to the negative class, or 0 if unseen.

    Smoothing splits two pseudo-counts in proportion to the class totals, so rare n-grams are not biased
    towards either class.
    """
    counts = np.zeros((2, num_features), np.float32)
    for feature_ids, label in zip(features, is_positive):
        counts[int(label), feature_ids] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_negative, log_positive = np.log(counts / totals + 2 / totals.sum())
    return log_positive - log_negative


def dual_coordinate_descent(
    features: Sequence[np.ndarray],
    ratios: np.ndarray,
    is_positive: np.ndarray,
    settings: ClassifierSettings,
) -> tuple[np.ndarray, float]:
    """Minimise `(|w|^2 + b^2) / 2 + cost * sum(hinge loss)`, and return `w * ratios` and `b`.

    Each example is its binary feature vector scaled by `ratios` and L2-normalised. Each step solves exactly
    for one example's dual variable. Training stops when every projected gradient is within the tolerance,
    or after `max_epochs`.
    """
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(features)
    squared_ratios = ratios * ratios
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    norms = [
        float(np.sqrt(squared_ratios.take(feature_ids).sum()))
        for feature_ids in features
    ]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(features)).tolist():
            active_weights = weights.take(features[i])
            norm = norms[i] or 1
            gradient = signs[i] * (float(active_weights.sum()) / norm + bias) - 1
            dual = min(
                max(duals[i] - gradient / (2 if norms[i] else 1), 0.0), settings.cost
            )
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[features[i]] = (
                    active_weights + step / norm * squared_ratios.take(features[i])
                )
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < settings.tolerance:
            break
    return weights, bias


def _featurize_batches(settings: ClassifierSettings, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        row_indices, features = ngram_indicators(batch["text"], settings)
        feature_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))), features
        )
        yield pa.record_batch(
            {"lot": batch["lot"], "label": batch["label"], "features": feature_lists}
        )


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Pack each word's length bucket and the classes of its first, middle and last bytes into one integer."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    utf8_bytes = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)
    shapes = np.searchsorted(_LENGTH_BUCKETS, lengths, "right").astype(np.uint64)
    for position in (starts, starts + lengths // 2, starts + lengths - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[utf8_bytes[position]]
    return shapes


def _fit_sample(settings: ClassifierSettings, batches: Batches) -> Batches:
    rows_by_batch = (
        zip(batch["lot"].to_pylist(), batch["label"].to_pylist(), batch["features"])
        for batch in batches
    )
    examples = sorted(
        (example for rows in rows_by_batch for example in rows),
        key=lambda example: example[0],
    )
    is_positive = np.array([label == 1 for _, label, _ in examples], bool)
    model = _fit(
        [features.values.to_numpy() for *_, features in examples], is_positive, settings
    )
    yield pa.record_batch({"model": [zlib.compress(pickle.dumps(model), 1)]})


def _fit(
    features: Sequence[np.ndarray],
    is_positive: np.ndarray,
    settings: ClassifierSettings,
) -> QualityModel:
    def fit_subset(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        train_features = [features[i] for i in indices]
        ratios = log_count_ratios(
            train_features, is_positive[indices], 2**settings.hash_bits
        )
        return ratios, *dual_coordinate_descent(
            train_features, ratios, is_positive[indices], settings
        )

    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(2**settings.hash_bits, np.float32)
        prior_odds = (is_positive.sum() + 1) / ((~is_positive).sum() + 1)
        return QualityModel(settings, zeros, zeros, 0.0, float(np.log(prior_odds)))

    indices_by_class = np.argsort(is_positive, kind="stable")
    margins = np.zeros(len(features))
    for fold in range(NUM_FOLDS):
        ratios, weights, bias = fit_subset(
            np.delete(indices_by_class, slice(fold, None, NUM_FOLDS))
        )
        for i in indices_by_class[fold::NUM_FOLDS]:
            margins[i] = (
                weights.take(features[i]).sum()
                / (np.linalg.norm(ratios.take(features[i])) or 1)
                + bias
            )
    slope, intercept = _fit_platt_scaling(margins, is_positive)
    ratios, weights, bias = fit_subset(indices_by_class)
    return QualityModel(settings, ratios, weights, slope, intercept + slope * bias)


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, num_iterations: int = 200
) -> tuple[float, float]:
    """Fit a logistic regression on the margins, using smoothed targets and damped Newton steps."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(num_iterations):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - predicted))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

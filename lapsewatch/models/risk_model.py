"""A fitted model bundled with its encoder: the common representation for scoring and persistence."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import ModelError
from lapsewatch.features.encoding import Encoder, encoded_name
from lapsewatch.functions.arrays import constant_array
from lapsewatch.functions.numbers import sigmoid
from lapsewatch.models import kernels
from lapsewatch.models.kernels import Parameters


@dataclass(frozen=True, eq=False)
class RiskModel:
    """Feed-forward ReLU network over categorical embeddings and standardised numeric features.

    Without embedding tables, categorical features are one-hot encoded over their known values; with a single
    layer this is logistic regression. A model with `outcomes` predicts one probability per outcome; otherwise
    it predicts a single risk score. `training` holds metadata about how the model was fitted.
    """

    encoder: Encoder
    parameters: Parameters
    name: str = "unnamed"
    version: str = "0"
    feature_version: str = "0"
    outcomes: Sequence[str] = ()
    training: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validation_error = self._first_fault()
        if validation_error:
            raise ModelError(f"Model {self.name} is inconsistent: {validation_error}.")

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "RiskModel":
        """Deserialise a model from a row of the saved-models table or from the output of `to_record`."""
        try:
            groups = (
                record[name]
                for name in ("embedding_tables", "layer_weights", "layer_biases")
            )
            return cls(
                Encoder.from_record(record),
                Parameters(
                    *(
                        [np.array(values, np.float64) for values in group]
                        for group in groups
                    )
                ),
                record["model_name"],
                record["model_version"],
                record["feature_version"],
                tuple(record.get("outcomes") or ()),
                record.get("training") or {},
            )
        except ModelError:
            raise
        except (KeyError, TypeError, ValueError) as error:
            raise ModelError(
                f"Model {record.get('model_name')} is incomplete: {error!r}"
            ) from error

    def to_record(self, with_values: bool = True) -> dict[str, Any]:
        tables, weights, biases = (
            [array.tolist() for array in group] for group in self.parameters
        )
        return {
            "model_name": self.name,
            "model_version": self.version,
            "feature_version": self.feature_version,
            **self.encoder.to_record(with_values),
            "outcomes": list(self.outcomes),
            "training": dict(self.training),
            "layer_sizes": self.layer_sizes,
            "embedding_tables": tables,
            "layer_weights": weights,
            "layer_biases": biases,
        }

    def named(self, name: str, version: str, feature_version: str) -> "RiskModel":
        return replace(
            self, name=name, version=version, feature_version=feature_version
        )

    @property
    def feature_widths(self) -> list[int]:
        """The number of first-layer inputs for each feature."""
        embedding_dims = [table.shape[1] for table in self.parameters.tables]
        one_hot_dims = [len(values) for values in self.encoder.cat_values]
        return (embedding_dims or one_hot_dims) + [1] * len(self.encoder.num_cols)

    @property
    def layer_sizes(self) -> list[int]:
        return [len(biases) for biases in self.parameters.biases]

    @property
    def is_linear(self) -> bool:
        return not self.parameters.tables and self.layer_sizes == [1]

    @property
    def parameters_with_tables(self) -> Parameters:
        """Equivalent parameters with an embedding table for every categorical feature."""
        if self.parameters.tables:
            return self.parameters
        # Use each id's column of first-layer weights as its embedding, so the first layer only has to sum them.
        first_layer, *other_layers = self.parameters.weights
        *cat_blocks, num_block = np.split(
            first_layer,
            np.cumsum(list(map(len, self.encoder.cat_values)), dtype=int),
            axis=1,
        )
        tables = [
            np.vstack([np.zeros(len(first_layer)), block.T]) for block in cat_blocks
        ]
        sum_layer = np.hstack(
            [*[np.eye(len(first_layer))] * len(cat_blocks), num_block]
        )
        return Parameters(tables, [sum_layer, *other_layers], self.parameters.biases)

    def score(self, df: DataFrame, output_col: str = "y_prob") -> DataFrame:
        """Add a risk score column. Supports batch and streaming DataFrames and requires no shuffle."""
        return (
            self.encoder.encode(df)
            .withColumn(output_col, self.risk())
            .drop(*self.encoder.columns)
        )

    def risk(self) -> Column:
        """Return the risk score column for encoded rows. Linear models run in the JVM; networks use an Arrow UDF."""
        self._require_single_risk()
        if self.is_linear:
            return sigmoid(self._linear_logit())
        parameters = self.parameters_with_tables

        @F.arrow_udf("double")
        def predict_risk_udf(*encoded: pa.Array) -> pa.Array:
            return pa.array(kernels.predict(parameters, np.column_stack(encoded))[:, 0])

        return predict_risk_udf(*self.encoder.columns)

    def swapped_risks(self, base_cols: Sequence[str], *donors: Sequence[str]) -> Column:
        """Return an array column with the baseline risk followed by the risk for each feature swap.

        The baseline uses the encoded columns `base_cols`. Each column is then replaced in turn by each donor's value.
        """
        self._require_single_risk()
        parameters = self.parameters_with_tables
        n_records = 1 + len(donors)

        @F.arrow_udf("array<double>")
        def predict_swaps_udf(*encoded: pa.Array) -> pa.Array:
            base_matrix, *donor_matrices = np.hsplit(
                np.column_stack(encoded), n_records
            )
            risks = kernels.predict_feature_swaps(
                parameters, np.ascontiguousarray(base_matrix), donor_matrices
            )
            return pa.ListArray.from_arrays(
                np.arange(0, risks.size + 1, risks.shape[1]), risks.ravel()
            )

        return predict_swaps_udf(
            *base_cols, *(name for donor in donors for name in donor)
        )

    def outcome_probabilities(self) -> Column:
        """Return a struct column for encoded rows, with a `p_<outcome>` probability field per outcome."""
        parameters = self.parameters_with_tables
        field_names = [f"p_{outcome}" for outcome in self.outcomes]

        @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
        def predict_outcomes_udf(*encoded: pa.Array) -> pa.Array:
            predicted = kernels.predict(parameters, np.column_stack(encoded))
            return pa.StructArray.from_arrays(list(predicted.T), field_names)

        return predict_outcomes_udf(*self.encoder.columns)

    def input_vector(self) -> Column:
        """Return the first layer's input vector as a column for encoded rows."""
        if not self.parameters.tables:
            return self.encoder.indicator_vector()
        embeddings = [
            F.get(constant_array(table.tolist(), "array<double>"), encoded_name(name))
            for name, table in zip(self.encoder.cat_cols, self.parameters.tables)
        ]
        return F.concat(*embeddings, self.encoder.number_vector())

    def _require_single_risk(self) -> None:
        if self.outcomes:
            raise ModelError(
                f"Model {self.name} predicts several outcomes, not a single risk."
            )

    def _linear_logit(self) -> Column:
        weights_by_feature = np.split(
            self.parameters.weights[0][0], np.cumsum(self.feature_widths)[:-1]
        )
        logit = F.lit(0.0)
        for name, weights in zip(self.encoder.features, weights_by_feature):
            if name in self.encoder.cat_cols:
                logit += F.get(
                    constant_array([0.0, *weights.tolist()], "double"),
                    encoded_name(name),
                )
            else:
                logit += F.col(encoded_name(name)) * float(weights[0])
        return logit + float(self.parameters.biases[0][0])

    def _first_fault(self) -> str | None:
        encoder, (tables, weights, biases) = self.encoder, self.parameters
        if len(encoder.cat_cols) != len(encoder.cat_values):
            return "categories and value lists differ in number"
        if not len(encoder.num_cols) == len(encoder.num_mean) == len(encoder.num_std):
            return "numbers, means and deviations differ in number"
        if (
            not all(map(math.isfinite, [*encoder.num_mean, *encoder.num_std]))
            or 0 in encoder.num_std
        ):
            return "means and deviations must be finite, and deviations not 0"
        if any(matrix.ndim != 2 for matrix in [*tables, *weights]) or any(
            bias.ndim != 1 for bias in biases
        ):
            return "tables and weights must be matrices, and biases vectors"
        if tables and [len(table) for table in tables] != encoder.cardinalities:
            return "each category needs a table with one vector per id"
        input_sizes = [sum(self.feature_widths), *self.layer_sizes]
        expected = list(zip(self.layer_sizes, input_sizes))
        actual = [matrix.shape for matrix in weights]
        if actual != expected:
            return f"its inputs and biases call for weights of shapes {expected}, not {actual}"
        if self.layer_sizes[-1:] != [len(self.outcomes) or 1]:
            return "the last layer needs one output per outcome"
        if not np.isfinite(self.parameters.flat()).all():
            return "a parameter is missing or not finite"
        return None


def get_required_features(models: Iterable[RiskModel]) -> list[str]:
    """Return the distinct features required by any of the models."""
    return list(
        dict.fromkeys(name for model in models for name in model.encoder.features)
    )

"""`pyspark.ml` pipeline stages for the risk models, and a scorer adapter for MLlib classifiers."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasSeed,
    HasStepSize,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import (
    CATEGORICAL_FEATURES,
    DEFAULT_TARGET,
    NUMERIC_FEATURES,
    PANEL_KEY,
)
from lapsewatch.models.logistic import MAX_ITERATIONS, fit_logistic
from lapsewatch.models.network import NetworkSettings, fit_network
from lapsewatch.models.risk_model import RiskModel


class RiskScorer(Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model that adds its risk score as `outputCol`, and is saved and loaded with its pipeline."""

    artifact = Param(
        Params._dummy(),
        "artifact",
        "the model and its encoder, as JSON",
        TypeConverters.toString,
    )

    @classmethod
    def of(cls, model: RiskModel, output_col: str = "y_prob") -> "RiskScorer":
        return cls()._set(artifact=json.dumps(model.to_record()), outputCol=output_col)

    def risk_model(self) -> RiskModel:
        return RiskModel.from_record(json.loads(self.getOrDefault(self.artifact)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.risk_model().score(dataset, self.getOutputCol())


class _RiskEstimator(
    Estimator,
    HasLabelCol,
    HasOutputCol,
    HasMaxIter,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base estimator that takes raw feature columns and fits the encoder along with the model."""

    categories = Param(
        Params._dummy(),
        "categories",
        "categorical feature columns",
        TypeConverters.toListString,
    )
    numbers = Param(
        Params._dummy(),
        "numbers",
        "numeric feature columns",
        TypeConverters.toListString,
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(
            labelCol=DEFAULT_TARGET,
            outputCol="y_prob",
            categories=CATEGORICAL_FEATURES,
            numbers=NUMERIC_FEATURES,
        )
        self._set(**params)

    def _features(self) -> dict[str, Sequence[str]]:
        return {
            param_name: self.getOrDefault(param_name)
            for param_name in ("categories", "numbers")
        }


class LogisticRisk(_RiskEstimator):
    """Estimator for the class-balanced logistic regression baseline."""

    def __init__(self, **params) -> None:
        super().__init__(**params)
        self._setDefault(maxIter=MAX_ITERATIONS)

    def _fit(self, dataset: DataFrame) -> RiskScorer:
        model = fit_logistic(
            dataset,
            self.getLabelCol(),
            **self._features(),
            max_iterations=self.getMaxIter()
        )
        return RiskScorer.of(model, self.getOutputCol())


class NetworkRisk(_RiskEstimator, HasValidationIndicatorCol, HasSeed, HasStepSize):
    """Estimator for the embedding network. `maxIter` counts epochs, and validation rows drive early stopping."""

    keys = Param(
        Params._dummy(),
        "keys",
        "columns that identify a row",
        TypeConverters.toListString,
    )
    hidden = Param(
        Params._dummy(),
        "hidden",
        "widths of the hidden layers",
        TypeConverters.toListInt,
    )
    dropout = Param(
        Params._dummy(),
        "dropout",
        "share of hidden units dropped in training",
        TypeConverters.toFloat,
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "rows per optimiser step", TypeConverters.toInt
    )

    def __init__(self, **params) -> None:
        super().__init__(**params)
        defaults = NetworkSettings()
        self._setDefault(
            keys=PANEL_KEY,
            hidden=defaults.hidden,
            dropout=defaults.dropout,
            batchSize=defaults.batch_size,
        )
        self._setDefault(
            maxIter=defaults.epochs, seed=defaults.seed, stepSize=defaults.learning_rate
        )

    def _fit(self, dataset: DataFrame) -> RiskScorer:
        settings = NetworkSettings(
            hidden=self.getOrDefault(self.hidden),
            dropout=self.getOrDefault(self.dropout),
            batch_size=self.getOrDefault(self.batchSize),
            learning_rate=self.getStepSize(),
            epochs=self.getMaxIter(),
            seed=self.getSeed(),
        )
        is_validation = F.col(self.getValidationIndicatorCol())
        train_df = dataset.filter(~is_validation)
        val_df = dataset.filter(is_validation)
        key_cols = self.getOrDefault(self.keys)
        fit_result = fit_network(
            train_df,
            val_df,
            self.getLabelCol(),
            key_cols,
            **self._features(),
            settings=settings
        )
        return RiskScorer.of(fit_result.model, self.getOutputCol())


@dataclass(frozen=True)
class ClassifierScorer:
    """Adapts a fitted MLlib classifier or pipeline to the scorer interface used by the evaluation jobs."""

    classifier: Transformer
    probability_column: str = "probability"

    def score(self, df: DataFrame, output_col: str = "y_prob") -> DataFrame:
        positive_prob = vector_to_array(F.col(self.probability_column))[1]
        return self.classifier.transform(df).select(
            *df.columns, positive_prob.alias(output_col)
        )

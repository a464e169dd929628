"""Random forest challenger model for the logistic regression baseline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.domain import CATEGORICAL_FEATURES, DEFAULT_SEED, NUMERIC_FEATURES
from lapsewatch.features.encoding import Encoder
from lapsewatch.models.logistic import require_both_classes
from lapsewatch.models.store import load_encoder, save_encoder
from lapsewatch.operators.execution import cached, run_concurrently
from lapsewatch.sources import files
from lapsewatch.sources.schemas import require_columns

TREES_FOLDER = "trees"

# Minimum expected number of events per leaf at the overall event rate; determines the minimum leaf size.
MIN_EVENTS_PER_LEAF = 10
SPLIT_CANDIDATES = 64


@dataclass(frozen=True)
class Forest:
    """Random forest regressor on a 0/1 target. A row's score is the mean event rate of the leaves it falls into."""

    encoder: Encoder
    trees: RandomForestRegressionModel

    def score(self, df: DataFrame, output_col: str = "y_prob") -> DataFrame:
        scored_df = self.trees.transform(_with_feature_vector(df, self.encoder))
        return scored_df.select(
            *df.columns, F.col(self.trees.getPredictionCol()).alias(output_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write().overwrite().save(files.join(path, TREES_FOLDER))
        save_encoder(spark, self.encoder, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        return cls(
            load_encoder(spark, path),
            RandomForestRegressionModel.load(files.join(path, TREES_FOLDER)),
        )


def fit_forest(
    train_df: DataFrame,
    target: str,
    categories: Sequence[str] = CATEGORICAL_FEATURES,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    n_trees: int = 16,
    max_depth: int = 7,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit the encoder and the random forest on `train_df`.

    Bootstrapping is disabled because events are too rare to subsample. Every tree trains on all rows and
    differs only in the random subset of features considered at each split.
    """
    require_columns(train_df, [*categories, *numbers, target], "the training rows")
    labeled_df = train_df.filter(F.col(target).isin(0, 1)).select(
        *categories, *numbers, target
    )
    (negatives, positives), encoder = run_concurrently(
        train_df.sparkSession,
        lambda: require_both_classes(labeled_df, target),
        lambda: Encoder.for_indicators(labeled_df, categories, numbers),
    )
    event_rate = positives / (negatives + positives)
    regressor = RandomForestRegressor(
        featuresCol="_features",
        labelCol=target,
        predictionCol="_event_rate",
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max([SPLIT_CANDIDATES, *encoder.cardinalities]),
        minInstancesPerNode=round(MIN_EVENTS_PER_LEAF / event_rate),
        featureSubsetStrategy="0.5",
        bootstrap=False,
        seed=seed,
    )
    with cached(
        _with_feature_vector(labeled_df, encoder).select("_features", target)
    ) as features_df:
        return Forest(encoder, regressor.fit(features_df))


def _with_feature_vector(df: DataFrame, encoder: Encoder) -> DataFrame:
    # Mark category ids as nominal so that trees split them as unordered sets rather than as continuous values.
    nominal = [
        {"idx": idx, "num_vals": cardinality}
        for idx, cardinality in enumerate(encoder.cardinalities)
    ]
    numeric = [{"idx": idx} for idx in range(len(nominal), len(encoder.features))]
    attrs_by_type = {
        attr_type: attrs
        for attr_type, attrs in (("nominal", nominal), ("numeric", numeric))
        if attrs
    }
    attributes = {"num_attrs": len(encoder.features), "attrs": attrs_by_type}
    # Unlike VectorAssembler, this allows downstream filters to be pushed down past the scoring step.
    vector = array_to_vector(F.array(*encoder.columns))
    return encoder.encode(df).select(
        "*", vector.alias("_features", metadata={"ml_attr": attributes})
    )

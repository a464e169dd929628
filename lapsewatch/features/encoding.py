"""Categorical encoding and numeric standardisation, fitted on training data and applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import (
    CATEGORICAL_FEATURES,
    MISSING_CATEGORY,
    NUMERIC_FEATURES,
    UNKNOWN_CATEGORY,
)
from lapsewatch.errors import InputError
from lapsewatch.features import vocabulary
from lapsewatch.functions.arrays import constant_array
from lapsewatch.functions.numbers import finite, is_finite
from lapsewatch.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from lapsewatch.operators.execution import run_concurrently, materialize
from lapsewatch.operators.ranking import with_rank
from lapsewatch.sources.schemas import require_columns

MIN_EMBEDDING_DIM = 2
MAX_EMBEDDING_DIM = 8


def embedding_width(cardinality: int, max_dim: int = MAX_EMBEDDING_DIM) -> int:
    """Return the embedding dimension: half the cardinality, rounded up and clamped to the allowed range."""
    return min(max(-(-cardinality // 2), MIN_EMBEDDING_DIM), max_dim)


def distinct_category_values(
    df: DataFrame, categories: Sequence[str], null_as: str | None = None
) -> DataFrame:
    """Return the distinct (`feature`, `category`) pairs of all categorical columns in a single scan."""
    require_columns(df, categories, "the rows")
    if not categories:
        return create_local_df(df.sparkSession, [], "feature string, category string")
    strings_df = df.selectExpr(
        *(f"string(`{name}`) AS `{name}`" for name in categories)
    )
    # Deduplicate before unpivoting: that takes one hash lookup per row instead of one per column.
    pairs_df = strings_df.distinct().unpivot(
        [], list(categories), "feature", "category"
    )
    return (
        pairs_df if null_as is None else pairs_df.fillna(null_as, "category")
    ).distinct()


def category_vocabulary(
    train_df: DataFrame, categories: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the embedding id of every category value, with each column's cardinality and embedding dimension.

    Values are numbered from 1 in code-point order; id 0 is reserved for unknown values.
    """
    known_df = distinct_category_values(train_df, categories, MISSING_CATEGORY).filter(
        F.col("category") != UNKNOWN_CATEGORY
    )
    reserved_df = create_local_df(
        train_df.sparkSession,
        ({"feature": name, "category": UNKNOWN_CATEGORY} for name in categories),
        known_df.schema,
    )
    values_df = materialize(known_df.unionByName(reserved_df))
    return with_rank(
        values_df, ["feature"], [F.col("category") != UNKNOWN_CATEGORY, "category"]
    ).selectExpr(
        "feature",
        "category",
        "rank - 1 AS category_id",
        "rank_total AS cardinality",
        f"int(least(greatest(ceil(rank_total / 2), {MIN_EMBEDDING_DIM}), {MAX_EMBEDDING_DIM}))"
        " AS embedding_width",
    )


def numeric_moments(
    train_df: DataFrame, numbers: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return the mean and population stddev of each column's finite values. Constant columns get a stddev of 1."""

    def aggregate_moments(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), finite(F.stddev_pop(name)))
        return F.struct(
            F.count(name).alias("n"),
            F.count_if(F.isnull(name)).alias("n_missing"),
            F.avg(name).alias("num_mean"),
            F.when(stddev > 0, stddev).otherwise(1.0).alias("num_std"),
        ).alias(name)

    finite_df = train_df.select(*(finite(name).alias(name) for name in numbers))
    summary_df = finite_df.agg(*map(aggregate_moments, numbers))
    return summary_df.unpivot([], list(numbers), "feature", "moments").select(
        "feature", "moments.*"
    )


@dataclass(frozen=True)
class Encoder:
    """Feature encoder holding fitted category vocabularies and numeric moments.

    A category's id is its 1-based position in its column's `cat_values`, or 0 if it is out of vocabulary.
    Nulls are looked up as `null_as`; if that is None, null is a separate category and is listed last.
    Numeric values are encoded as z-scores, or 0 if missing or non-finite. High-cardinality vocabularies
    are backed by a DataFrame, so their size is unbounded.
    """

    cat_cols: Sequence[str]
    cat_values: Sequence[vocabulary.VocabularyValues]
    num_cols: Sequence[str]
    num_mean: Sequence[float]
    num_std: Sequence[float]
    null_as: str | None = MISSING_CATEGORY

    @classmethod
    def for_embeddings(
        cls,
        train_df: DataFrame,
        categories: Sequence[str] = CATEGORICAL_FEATURES,
        numbers: Sequence[str] = NUMERIC_FEATURES,
    ) -> "Encoder":
        """Fit an encoder that assigns the same ids as `category_vocabulary`."""
        values_df = distinct_category_values(
            train_df, categories, MISSING_CATEGORY
        ).filter(F.col("category") != UNKNOWN_CATEGORY)
        return cls._fit(train_df, values_df, categories, numbers, MISSING_CATEGORY)

    @classmethod
    def for_indicators(
        cls,
        train_df: DataFrame,
        categories: Sequence[str] = CATEGORICAL_FEATURES,
        numbers: Sequence[str] = NUMERIC_FEATURES,
    ) -> "Encoder":
        """Fit a one-hot encoder with one id per training value, including null. No strings are reserved."""
        return cls._fit(
            train_df,
            distinct_category_values(train_df, categories),
            categories,
            numbers,
            None,
        )

    @classmethod
    def _fit(
        cls,
        train_df: DataFrame,
        values_df: DataFrame,
        categories: Sequence[str],
        numbers: Sequence[str],
        null_as: str | None,
    ) -> "Encoder":
        require_columns(train_df, numbers, "the training rows")
        vocabularies, moments = run_concurrently(
            train_df.sparkSession,
            lambda: vocabulary.build_vocabularies(values_df, categories),
            lambda: (
                collect_bounded(numeric_moments(train_df, numbers), "numbers")
                if numbers
                else []
            ),
        )
        moments_by_feature = {row["feature"]: row for row in moments}
        empty_cols = [name for name in numbers if moments_by_feature[name]["n"] == 0]
        if empty_cols:
            raise InputError(
                f"The training rows have no value for: {', '.join(empty_cols)}"
            )
        return cls(
            cat_cols=list(categories),
            cat_values=vocabularies,
            num_cols=list(numbers),
            num_mean=[moments_by_feature[name]["num_mean"] for name in numbers],
            num_std=[moments_by_feature[name]["num_std"] for name in numbers],
            null_as=null_as,
        )

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Encoder":
        field_values = (
            record[name]
            for name in ("cat_cols", "cat_values", "num_cols", "num_mean", "num_std")
        )
        return cls(*field_values, null_as=record.get("null_as", MISSING_CATEGORY))

    def to_record(self, with_values: bool = True) -> dict[str, Any]:
        """Serialise the encoder to a dict. Pass `with_values=False` if the vocabularies are stored as a table."""
        record = {
            name: value for name, value in vars(self).items() if name != "cat_values"
        }
        return (
            record | {"cat_values": list(map(list, self.cat_values))}
            if with_values
            else record
        )

    @property
    def features(self) -> list[str]:
        return [*self.cat_cols, *self.num_cols]

    @property
    def columns(self) -> list[str]:
        """The names of the columns that `encode` adds, in the order of `features`."""
        return [encoded_name(name) for name in self.features]

    @property
    def cardinalities(self) -> list[int]:
        """The number of ids per categorical column, including the unknown id."""
        return [len(values) + 1 for values in self.cat_values]

    @property
    def indicator_names(self) -> list[str]:
        """The name of each element of `indicator_vector`."""
        column_vocabularies = zip(self.cat_cols, self.cat_values)
        return [
            *(
                f"{name}_{value}"
                for name, values in column_vocabularies
                for value in values
            ),
            *self.num_cols,
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `columns` to a batch or streaming DataFrame. Shuffles only if a vocabulary is too large to broadcast."""
        require_columns(df, self.features, "the rows to encode")
        encoded_cols = {}
        for name, values in zip(self.cat_cols, self.cat_values):
            string_col = F.col(name).cast("string")
            if len(values) <= vocabulary.MAX_INLINE_VALUES:
                position = F.array_position(
                    constant_array(values, "string"), string_col
                ).cast("int")
                null_id = (
                    values.index(self.null_as) + 1 if self.null_as in values else 0
                )
                encoded_cols[encoded_name(name)] = F.when(
                    string_col.isNull(), null_id
                ).otherwise(position)
            else:
                df = _join_category_ids(
                    df, name, F.coalesce(string_col, F.lit(self.null_as)), values
                )
                encoded_cols[encoded_name(name)] = F.coalesce(
                    encoded_name(name), F.lit(0)
                )
        for name, mean, stddev in zip(self.num_cols, self.num_mean, self.num_std):
            numeric_col = F.col(name).try_cast("double")
            encoded_cols[encoded_name(name)] = F.when(
                is_finite(numeric_col), (numeric_col - mean) / stddev
            ).otherwise(0.0)
        return df.withColumns(encoded_cols)

    def id_vector(self) -> Column:
        """Return the category ids of an encoded DataFrame as an array column."""
        return F.array(*map(encoded_name, self.cat_cols)).cast("array<bigint>")

    def number_vector(self) -> Column:
        """Return the standardised numeric features of an encoded DataFrame as an array column."""
        return F.array(*map(encoded_name, self.num_cols)).cast("array<double>")

    def indicator_vector(self) -> Column:
        """Return the one-hot categories of an encoded DataFrame, followed by its standardised numeric features."""
        # Each one-hot vector is a slice of a zero array with a 1 in the middle, offset so that the 1 is at the id.
        one_hot_vectors = [
            F.slice(
                constant_array([0] * size + [1] + [0] * size, "double"),
                size + 2 - F.col(encoded_name(name)),
                size,
            )
            for name, size in zip(self.cat_cols, map(len, self.cat_values))
        ]
        return F.concat(*one_hot_vectors, self.number_vector())


def encoded_name(feature: str) -> str:
    return f"_x_{feature}"


def _join_category_ids(
    df: DataFrame, name: str, join_key: Column, values: vocabulary.VocabularyValues
) -> DataFrame:
    """Look up category ids with a left join. A value duplicated in a saved vocabulary gets its lowest id."""
    vocab_df = vocabulary.vocabularies_to_table(df.sparkSession, [name], [values])
    lookup_df = vocab_df.groupBy(F.col("category").alias("_value")).agg(
        F.min("category_id").alias(encoded_name(name))
    )
    return df.join(
        broadcast_if_small(lookup_df), join_key.eqNullSafe(F.col("_value")), "left"
    ).drop("_value")

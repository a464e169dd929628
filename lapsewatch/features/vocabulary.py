"""Category vocabularies of any size, stored as a table of `feature`, `category`, `category_id` and `n_values`."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.bounded import collect_bounded, create_local_df
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.ranking import with_rank

VOCABULARY_SCHEMA = "feature string, category string, category_id int, n_values int"

# Up to this many values, scanning an array literal is faster than a join.
MAX_INLINE_VALUES = 128


@dataclass(frozen=True, eq=False)
class TableBackedVocabulary:
    """A high-cardinality vocabulary kept in a DataFrame. Values are fetched only on iteration, in id order."""

    rows: DataFrame
    size: int

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[str | None]:
        return (
            row.category for row in self.rows.orderBy("category_id").toLocalIterator()
        )


VocabularyValues = Sequence[str | None] | TableBackedVocabulary


def build_vocabularies(
    pairs_df: DataFrame, features: Sequence[str]
) -> list[VocabularyValues]:
    """Build each feature's vocabulary from distinct (`feature`, `category`) pairs, in code-point order, nulls last."""
    head_rows = pairs_df.limit(MAX_INLINE_VALUES + 1).collect()
    if len(head_rows) <= MAX_INLINE_VALUES:
        head_rows.sort(key=lambda pair: (pair.category is None, pair.category or ""))
        return [
            [pair.category for pair in head_rows if pair.feature == name]
            for name in features
        ]
    ranked_df = with_rank(
        materialize(pairs_df),
        ["feature"],
        [F.isnull("category"), F.ifnull("category", F.lit(""))],
    )
    vocab_df = ranked_df.selectExpr(
        "feature", "category", "int(rank) AS category_id", "int(rank_total) AS n_values"
    )
    return vocabularies_from_table(materialize(vocab_df), features)


def vocabularies_from_table(
    vocab_df: DataFrame, features: Sequence[str]
) -> list[VocabularyValues]:
    """Return each feature's vocabulary as a list if it is small, otherwise as a `TableBackedVocabulary`."""
    head_df = vocab_df.filter(F.col("category_id") <= MAX_INLINE_VALUES + 1).orderBy(
        "category_id"
    )
    head_rows = collect_bounded(
        head_df, "leading category values", (MAX_INLINE_VALUES + 1) * len(features)
    )

    def get_vocabulary(name: str) -> VocabularyValues:
        feature_rows = [row for row in head_rows if row["feature"] == name]
        if len(feature_rows) > MAX_INLINE_VALUES:
            return TableBackedVocabulary(
                vocab_df.filter(F.col("feature") == name), feature_rows[0]["n_values"]
            )
        return [row["category"] for row in feature_rows]

    return list(map(get_vocabulary, features))


def vocabularies_to_table(
    spark: SparkSession,
    features: Sequence[str],
    vocabularies: Sequence[VocabularyValues],
) -> DataFrame:
    inline_rows = (
        {
            "feature": name,
            "category": value,
            "category_id": position,
            "n_values": len(values),
        }
        for name, values in zip(features, vocabularies)
        if not isinstance(values, TableBackedVocabulary)
        for position, value in enumerate(values, 1)
    )
    table_backed_dfs = (
        values.rows
        for values in vocabularies
        if isinstance(values, TableBackedVocabulary)
    )
    return reduce(
        DataFrame.unionByName,
        table_backed_dfs,
        create_local_df(spark, inline_rows, VOCABULARY_SCHEMA).coalesce(1),
    )

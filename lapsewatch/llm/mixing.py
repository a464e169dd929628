"""Mix sources to target weights by upsampling and downsampling documents, using only built-in functions.

Each source gets a target size and hence a sampling rate. A document is emitted `floor(rate)` times, plus
once more with probability equal to the fractional part of the rate. The random value is a hash of the
document id, so sampling is deterministic across reruns and task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.llm.cluster import broadcast_if_small, unique_column_name, store
from lapsewatch.llm.words import word_count

SourceWeights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `sources` holds each source's `source_size`, `weight`, `target`, `rate` and `seed`."""

    sizes: DataFrame
    sources: DataFrame

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample `documents` according to the plan, preserving the schema. Sources not in the plan are dropped."""
        plan_col = unique_column_name(documents, "plan")
        repeats = F.array_repeat(
            F.lit(0), _num_copies(F.col(plan_col)["rate"], F.col(plan_col)["seed"])
        )
        return (
            _join_plan(documents, self.sources, plan_col)
            .withColumn(plan_col, F.explode(repeats))
            .drop(plan_col)
        )

    def ledger(self) -> DataFrame:
        """Return each document's `size`, source `source_size` and `target`, sampled size (`taken`) and `copies`."""
        copies = _num_copies(F.col("plan.rate"), F.col("plan.seed"))
        return _join_plan(self.sizes, self.sources, "plan").select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            (F.col("size") * copies).alias("taken"),
            "source",
            copies.alias("copies"),
        )


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights,
    volume: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
    draws: int = 1,
) -> MixPlan:
    """Allocate a budget of `volume` times the corpus size across the values of `source` by weight.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled
    over the sources in code point order. Each source is capped at `max_rate` times its size, and the excess is
    redistributed to the others by weight. `size` is a document's token count and defaults to its word count.
    Sampling variance can make a small source miss its target; with `draws` > 1, each source uses the seed
    that comes closest.

    A null source is treated as a separate source and sorts last. A null size counts as 0, and a source of size
    0 is not sampled. Duplicate rows are counted separately; rows with the same id, or with a null id, share
    the same random value. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or draws < 1
        or not all(
            0 <= value < math.inf for value in (*weight_values, volume, max_rate)
        )
    ):
        raise InputError(
            "A mix needs weights and a draw; weights, volume and rate must be finite and not negative."
        )
    size = (
        word_count("text") if size is None else F.ifnull(size.cast("bigint"), F.lit(0))
    )
    doc_sizes = store(
        documents.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    )
    sources = store(
        _with_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
    )
    size_cap = F.col("source_size") * float(max_rate)
    sources = sources.withColumn(
        "target",
        F.least(
            size_cap,
            F.col("weight") * _solve_size_per_weight(sources, volume, size_cap),
        ),
    )
    rate = F.when(F.col("source_size") == 0, 0.0).when(
        F.col("target") == size_cap, float(max_rate)
    )
    sources = sources.withColumn(
        "rate", rate.otherwise(F.col("target") / F.col("source_size"))
    )
    return MixPlan(
        doc_sizes,
        store(
            _with_best_seed(sources, doc_sizes, range(seed * draws, (seed + 1) * draws))
        ),
    )


def _join_plan(df: DataFrame, sources: DataFrame, plan_col: str) -> DataFrame:
    """Join each row to its source's row in `sources`, added as the struct column `plan_col`."""
    plans = broadcast_if_small(sources).select(F.struct("*").alias(plan_col))
    return df.join(
        plans, F.col("source").cast("string").eqNullSafe(F.col(plan_col)["source"])
    )


def _num_copies(rate: Column, seed: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(seed.cast("bigint"), F.col("doc_id").cast("string")), 11
        )
        / 2.0**53
    )
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")).cast("int")


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(arg)
            for name, weight in weights.items()
            if name is not None
            for arg in (name, float(weight))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), "source"
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(F.ifnull(mapped_weight, F.lit(0.0)))
        return sources.withColumn("weight", weight)
    weight_cycle = F.lit([float(weight) for weight in weights])
    return (
        _with_source_index(sources)
        .withColumn("weight", weight_cycle[F.col("position") % len(weights)])
        .drop("position")
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a 0-based `position` using range partitions, so only the per-partition counts go through a single task."""
    sort_order = F.asc_nulls_last("source")
    partitioned = store(
        sources.repartitionByRange(sort_order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_rows.alias("start"))
    )
    position = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    return partitioned.join(offsets, "range").select(
        *sources.columns, position.alias("position")
    )


def _solve_size_per_weight(
    sources: DataFrame, volume: float, size_cap: Column
) -> float:
    """Find the size per unit of weight at which the targets, each capped at `size_cap`, use the whole budget."""
    size_per_weight = 0.0
    while True:
        is_capped = size_cap <= F.col("weight") * size_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - F.sum(F.when(is_capped, size_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight


def _with_best_seed(
    sources: DataFrame, doc_sizes: DataFrame, seeds: range
) -> DataFrame:
    if len(seeds) == 1:
        return sources.withColumn("seed", F.lit(seeds[0]))

    def score_seed(seed: int) -> Column:
        sampled_size = F.sum(F.col("size") * _num_copies(F.col("rate"), F.lit(seed)))
        return F.struct(
            F.abs(sampled_size - F.col("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )

    with_plan = _join_plan(doc_sizes, sources, "plan").select(
        "doc_id", "size", "plan.*"
    )
    return with_plan.groupBy(sources.columns).agg(
        F.least(*map(score_seed, seeds))["seed"].alias("seed")
    )

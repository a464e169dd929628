"""A word n-gram model of any order with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Every n-gram in the corpus is counted. For a word w with context h, where h' is h without its first word:

    log P(w | h) = log backoff(h) + log P(w | h') + log(1 + discounted_prob(h, w) / (backoff(h) * P(w | h')))

An n-gram's weight is the last term plus its own log backoff. Unrolling the recursion makes the log
probability of a text a simple sum of its n-gram weights, where n-grams missing from the model contribute 0.

The model can therefore be stored as sorted hash arrays across any number of shards and scale with the corpus.
Each shard computes its partial sum for a text independently, so frequent contexts do not cause skew. Only a
bounded number of the most frequent n-grams are broadcast.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.llm import sorted_runs as runs
from lapsewatch.llm.cluster import Batches, map_batches, store, stored_briefly
from lapsewatch.llm.ngram_counts import (
    ABSENT_KEY,
    NgramCounts,
    counted_ngrams,
    ngram_keys,
)
from lapsewatch.llm.vectors import find_sorted, mix64
from lapsewatch.llm.words import split_batches_by_bytes

SHARD_TEXT_BYTES = 24 * 2**20
BLOCKS_PER_RESPONSE = 64
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Limit on a batch's text bytes times the model order, since each word needs one n-gram lookup per order.
LOOKUP_BATCH_BYTES = 8 * 2**20

# Minimum relative frequency for an n-gram to be broadcast. At most 1 / fraction n-grams per order can qualify.
COMMON_NGRAM_FRACTION = 2.0**-20

# Hash bits kept beyond what the model size requires, so at most one lookup in 2**14 is a false positive.
EXTRA_HASH_BITS = 14

# Weights are fixed-point integers, so their sums do not depend on the order of addition.
_UNITS_PER_NAT = 2**16

_LOOKUP_SCHEMA = f"{runs.RUNS_SCHEMA}, texts array<bigint>, tokens array<bigint>, weights array<bigint>"


@dataclass(frozen=True)
class ShardLayout:
    """Maps an n-gram to a slot (the top `bits` bits of its hash) and range-partitions slots across shards."""

    bits: int
    shards: int

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys) >> (64 - self.bits)

    def shard(self, slots: np.ndarray) -> np.ndarray:
        return (slots >> (self.bits - 32)) * self.shards >> 32


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram language model.

    `common` holds the sorted hashes and weights broadcast to every task. `rare` holds one such run per shard.
    """

    order: int
    layout: ShardLayout
    common: tuple[np.ndarray, np.ndarray]
    rare: DataFrame
    unknown_log_probability: float

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Return the `perplexity` of `text` for each integer `key`, counting the end of a text as an extra token.

        Texts without words produce no row. Rows with the same key are scored together as one sample.
        """
        common = texts.sparkSession.sparkContext.broadcast(self.common)
        requests = map_batches(
            texts.select("key", "text"),
            partial(_build_lookup_requests, self.order, self.layout, common),
            _LOOKUP_SCHEMA,
        )
        sharded = self.rare.unionByName(
            requests, allowMissingColumns=True
        ).repartitionById(self.layout.shards, "shard")
        model_first = sharded.sortWithinPartitions(F.col("texts").isNotNull())
        partial_sums = map_batches(
            model_first, partial(_serve_lookups, self.layout.shards), runs.RUNS_SCHEMA
        )
        totals = runs.reduce_runs(
            partial_sums,
            self.layout.shards,
            _totals_to_batches,
            "key bigint, tokens bigint, weight bigint",
        )
        mean_log_prob = (
            F.col("weight") / F.col("tokens") / _UNITS_PER_NAT
            + self.unknown_log_probability
        )
        return totals.filter("tokens > 0").select(
            "key", F.exp(-mean_log_prob).alias("perplexity")
        )


def fit_ngram_model(
    documents: DataFrame,
    order: int = 2,
    min_count: int = 3,
    common_fraction: float = COMMON_NGRAM_FRACTION,
) -> NgramModel:
    """Fit a model on all n-grams of up to `order` words in `text`, lowercased and without trailing punctuation.

    N-grams seen fewer than `min_count` times are pruned: they still affect the discounts and lower orders,
    but their entire count goes to the backoff mass. Otherwise training texts would score well just for being
    in the corpus. Each additional order costs a pass over the texts and a shuffle larger than the input.
    Null texts have no words, and duplicate rows are counted each time. A corpus without words yields an
    empty model that assigns probability 1 to every text.
    """
    if order < 2 or min_count < 1:
        raise InputError("The order must be at least 2, and min_count at least 1.")
    texts = documents.select(F.col("text").cast("string"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # For trigrams and above, nearly every n-gram is distinct and carries two extra keys.
    effective_bytes = text_bytes * (1 if order == 2 else 4)
    shards = max(
        math.ceil(effective_bytes / SHARD_TEXT_BYTES),
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )

    with counted_ngrams(
        texts, order, min_count, shards
    ) as counts, ExitStack() as exit_stack:
        unknown_prob = _unknown_probability(counts[0])
        entries = exit_stack.enter_context(
            stored_briefly(_compute_weights(counts, unknown_prob, exit_stack))
        )
        layout = ShardLayout(
            min(max(entries.count().bit_length() + EXTRA_HASH_BITS, 36), 64), shards
        )
        is_common = F.col("count") >= counts[0].occurrences * common_fraction
        common = _sum_weights_by_slot(
            layout, entries.filter(is_common).select("key", "weight").toArrow()
        )
        sharded_runs = map_batches(
            entries.filter(~is_common),
            partial(_partition_entries, layout),
            runs.RUNS_SCHEMA,
        )
        rare = store(
            runs.reduce_runs(
                sharded_runs,
                shards,
                partial(_to_sharded_runs, layout),
                runs.RUNS_SCHEMA,
            )
        )
    return NgramModel(order, layout, common, rare, math.log(unknown_prob))


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [None, *counts_of_counts]
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _discounted_count(counts: NgramCounts) -> Column:
    """Return an unpruned n-gram's adjusted count minus its discount."""
    return (
        F.col("adjusted")
        - F.lit(list(estimate_discounts(counts.counts_of_counts)))[
            F.least("adjusted", F.lit(3)) - 1
        ]
    )


def _discounted_total(counts: NgramCounts) -> Column:
    """Sum `_discounted_count` using integer aggregates, so the result does not depend on the order of addition."""
    discounts = enumerate(estimate_discounts(counts.counts_of_counts), 1)
    return F.sum("adjusted") - sum(
        F.count_if(F.least("adjusted", F.lit(3)) == k) * discount
        for k, discount in discounts
    )


def _unknown_probability(unigrams: NgramCounts) -> float:
    """Return the unknown-word probability: the leftover unigram mass spread over the vocabulary plus one unseen word."""
    discounted_total = unigrams.kept.agg(_discounted_total(unigrams)).first()[0] or 0
    return (1 - discounted_total / max(unigrams.adjusted, 1)) / (unigrams.distinct + 1)


def _compute_weights(
    counts: Sequence[NgramCounts], unknown_prob: float, exit_stack: ExitStack
) -> DataFrame:
    """Return `key`, `count` and `weight` for all unpruned n-grams. Their contexts and suffixes are never pruned."""

    def interpolate(
        ngrams: DataFrame, discounted_prob: Column, backoff_prob: Column
    ) -> DataFrame:
        return ngrams.withColumns(
            {
                "probability": discounted_prob + backoff_prob,
                "nats": F.log1p(discounted_prob / backoff_prob),
            }
        )

    unigrams, *higher_orders = counts
    ngrams, lower_orders = (
        interpolate(
            unigrams.kept,
            _discounted_count(unigrams) / max(unigrams.adjusted, 1),
            F.lit(unknown_prob),
        ),
        [],
    )
    for order_counts in higher_orders:
        context_totals = order_counts.kept.groupBy(F.col("context").alias("key")).agg(
            _discounted_total(order_counts).alias("retained")
        )
        backoff = F.ifnull(1 - F.try_divide("retained", "followers"), F.lit(1.0))
        ngrams = ngrams.join(context_totals, "key", "left").withColumn(
            "backoff", backoff
        )
        ngrams = ngrams.selectExpr(
            "key",
            "count",
            "followers",
            "probability",
            "backoff",
            "nats + ln(backoff) AS nats",
        )
        lower_order = exit_stack.enter_context(stored_briefly(ngrams))
        lower_orders.append(lower_order)
        contexts = lower_order.selectExpr(
            "key AS context", "followers AS total", "backoff"
        )
        suffixes = lower_order.selectExpr("key AS suffix", "probability AS lower")
        joined = order_counts.kept.join(contexts, "context").join(suffixes, "suffix")
        ngrams = interpolate(
            joined,
            _discounted_count(order_counts) / F.col("total"),
            F.col("backoff") * F.col("lower"),
        )
    weight = F.rint(F.col("nats") * _UNITS_PER_NAT).cast("bigint").alias("weight")
    return reduce(
        DataFrame.union,
        (df.select("key", "count", weight) for df in (*lower_orders, ngrams)),
    )


def _totals_to_batches(texts: np.ndarray, sums: np.ndarray) -> Batches:
    yield pa.record_batch(
        {"key": texts.view(np.int64), "tokens": sums[0], "weight": sums[1]}
    )


def _sum_weights_by_slot(
    layout: ShardLayout, entries: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return runs.sum_by_key(
        layout.slot(entries["key"].to_numpy()), [entries["weight"].to_numpy()]
    )


def _partition_entries(layout: ShardLayout, batches: Batches) -> Batches:
    for batch in batches:
        yield from _to_sharded_runs(layout, *_sum_weights_by_slot(layout, batch))


def _to_sharded_runs(
    layout: ShardLayout, slots: np.ndarray, weights: np.ndarray
) -> Batches:
    yield runs.deal(slots, weights, layout.shard(slots))


def _build_lookup_requests(
    order: int, layout: ShardLayout, common: Broadcast, batches: Batches
) -> Batches:
    """Sum each text's broadcast n-gram weights map-side and emit per-shard lookup requests for the rest."""
    common_slots, (common_weights,) = common.value
    int64_list = pa.list_(pa.int64())
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "run": runs.ARROW_RUN_TYPE,
            "texts": int64_list,
            "tokens": int64_list,
            "weights": int64_list,
        }
    )
    for batch in split_batches_by_bytes(batches, max_bytes=LOOKUP_BATCH_BYTES // order):
        text_keys = batch["key"].to_numpy()
        slots, row_indices, token_counts = _sorted_ngram_slots(
            batch["text"], order, layout
        )
        found, positions = find_sorted(common_slots, slots)
        weights = np.bincount(
            row_indices[found], common_weights[positions], len(batch)
        ).astype(np.int64)
        requests = [
            {
                "shard": int(text_keys[0]) % layout.shards,
                "texts": text_keys,
                "tokens": token_counts,
                "weights": weights,
            }
        ]
        slots = slots[~found]
        row_indices = row_indices[~found]
        for shard, selection in runs.group_by_shard(layout.shard(slots)):
            needs_lookup = np.bincount(row_indices[selection], minlength=len(batch)) > 0
            run = runs.encode_run(
                slots[selection],
                [(np.cumsum(needs_lookup) - 1)[row_indices[selection]]],
            )
            requests.append(
                {"shard": shard, "run": run, "texts": text_keys[needs_lookup]}
            )
        yield pa.RecordBatch.from_pylist(requests, schema)


def _sorted_ngram_slots(
    texts: pa.Array, order: int, layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted slots of all n-grams, the source row index of each, and the token count per text."""
    keys, token_counts = ngram_keys(texts, order)
    keys = np.concatenate(keys)
    row_indices = np.tile(
        np.repeat(np.arange(len(texts), dtype=np.int32), token_counts), order
    )[keys != ABSENT_KEY]
    keys = layout.slot(keys[keys != ABSENT_KEY])
    sort_order = np.argsort(keys)
    return keys[sort_order], row_indices[sort_order], token_counts


def _serve_lookups(shards: int, batches: Batches) -> Batches:
    """Yield one shard's partial sums for each text, as sorted runs partitioned by text key."""
    partial_sums = _iter_partial_sums(batches)
    while chunk := list(islice(partial_sums, BLOCKS_PER_RESPONSE)):
        text_keys, sums = runs.merge(chunk)
        yield runs.deal(text_keys, sums, mix64(text_keys) % shards)


def _iter_partial_sums(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text keys with their token counts and partial weight sums.

    The shard's model run must arrive before any request. Sums computed map-side pass through unchanged.
    """
    model_slots = np.empty(0, np.uint64)
    model_weights = np.empty(0, np.int64)
    for batch in batches:
        for run, texts, token_counts, weights in zip(
            batch["run"], batch["texts"], batch["tokens"], batch["weights"]
        ):
            if not texts.is_valid:
                model_slots, (model_weights,) = runs.decode_run(run)
                continue
            text_keys = texts.values.to_numpy().view(np.uint64)
            if run.is_valid:
                slots, (row_indices,) = runs.decode_run(run)
                found, positions = find_sorted(model_slots, slots)
                sums = np.bincount(
                    row_indices[found], model_weights[positions], len(text_keys)
                ).astype(np.int64)
                yield text_keys[sums != 0], np.stack([np.zeros_like(sums), sums])[
                    :, sums != 0
                ]
            else:
                yield text_keys, np.stack(
                    [token_counts.values.to_numpy(), weights.values.to_numpy()]
                )

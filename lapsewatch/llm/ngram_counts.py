"""Compute the word n-gram counts of a corpus for Kneser-Ney smoothing.

The longest n-grams are counted first. Each then contributes to its context (the n-gram without its last word)
and its suffix (without its first word), so one shuffle per length yields, for every n-gram:

    count       the number of occurrences
    adjusted    the number of distinct predecessors, or `count` if it is of the highest order or starts a text
    followers   the sum of `adjusted` over the n-grams that have it as their context

N-grams are sharded by their own key and contributions are pre-aggregated per shard, so frequent words do not
cause skew.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm import sorted_runs as runs
from lapsewatch.llm.cluster import Batches, map_batches, stored_briefly
from lapsewatch.llm.vectors import hash_strings, mix64
from lapsewatch.llm.words import Words, split_batches_by_bytes

BLOCKS_PER_BATCH = 16

# Sentinel key for an n-gram that would extend past the start of its text.
ABSENT_KEY = 0

# Id of the token that marks the start and end of a text. Word ids are 32-bit hashes; a bigram key packs two ids.
_BOUNDARY_ID = 1
_WORD_ID_SPACE = 2**32

_NUM_SUMMARY_STATS = 7


@dataclass(frozen=True)
class NgramCounts:
    """Counts for the n-grams of one length. Totals cover all n-grams; `counts_of_counts` is for `adjusted` 1 to 4.

    `kept` holds the n-grams that meet the minimum count. Its columns are `key`, `count` and `adjusted`, plus
    `followers` (except at the highest order) and the `context` and `suffix` keys (except for unigrams).
    """

    kept: DataFrame
    distinct: int
    occurrences: int
    adjusted: int
    counts_of_counts: tuple[int, ...]


@contextmanager
def counted_ngrams(
    texts: DataFrame, order: int, min_count: int, shards: int
) -> Iterator[list[NgramCounts]]:
    """Yield the n-gram counts of `text` for lengths 1 to `order`. The DataFrames are valid until the context exits."""
    with ExitStack() as stack:
        counts_by_length, partial_counts = [], None
        for length in range(order, 0, -1):
            level = _NgramLevel(length, order, shards)
            if length > 1:
                raw_counts = map_batches(
                    texts, partial(_count_ngrams, level), runs.RUNS_SCHEMA
                )
                partial_counts = (
                    raw_counts
                    if partial_counts is None
                    else raw_counts.union(partial_counts)
                )
            summarise, schema = (
                partial(_summarise_shard, level, min_count),
                f"{runs.RUNS_SCHEMA}, census array<bigint>",
            )
            reduced = runs.reduce_runs(
                partial_counts, shards, summarise, schema, len(level.labels)
            )
            summaries = stack.enter_context(stored_briefly(reduced))
            counts_by_length.insert(
                0, _collect_counts(level, summaries.filter("census IS NOT NULL"))
            )
            partial_counts = summaries.filter("census IS NULL").drop("census")
        yield counts_by_length


def ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of the n-grams ending at each token for each length up to `order`, and each text's token count.

    Tokens are the lowercased words without trailing punctuation, plus an end marker for each text that has words.
    """
    words = Words.of(texts)
    hashes = hash_strings(pc.ascii_rtrim(pc.utf8_lower(words.vocabulary), ".,;:"))
    token_ids = np.maximum(hashes >> 32, _BOUNDARY_ID + 1)[words.codes]
    token_ids = np.insert(token_ids, words.offsets[1:][words.counts > 0], _BOUNDARY_ID)
    prev_ids = np.roll(token_ids, 1)
    keys = [token_ids, prev_ids << 32 | token_ids]
    while len(keys) < order:
        contexts = np.roll(keys[-1], 1)
        is_within_text = (contexts != ABSENT_KEY) & (prev_ids != _BOUNDARY_ID)
        keys.append(
            np.where(is_within_text, mix64(mix64(contexts) + token_ids), ABSENT_KEY)
        )
    return keys, words.counts + (words.counts > 0)


@dataclass(frozen=True)
class _NgramLevel:
    """Column layout and sharding for the n-grams of one `length` in a model of the given `order`."""

    length: int
    order: int
    shards: int

    @property
    def labels(self) -> tuple[str, ...]:
        """The context and suffix key columns. Only longer n-grams need them, as a bigram key encodes both words."""
        return ("context", "suffix") if self.length > 2 else ()

    @property
    def columns(self) -> tuple[str, ...]:
        lower_order_columns = (
            ("predecessors", "followers") if self.length < self.order else ()
        )
        return (*self.labels, "count", *lower_order_columns)

    def deal(self, keys: np.ndarray, **column_values: np.ndarray) -> pa.RecordBatch:
        """Partition sorted `keys` into runs by shard, filling omitted columns with 0."""
        shard_hash = (
            keys
            if self.length == 1
            else (mix64(keys) if self.length == 2 else keys) >> 32
        )
        zeros = np.zeros(len(keys), bool)
        return runs.deal(
            keys,
            [column_values.get(name, zeros) for name in self.columns],
            shard_hash * self.shards >> 32,
        )

    def describe(self, keys: np.ndarray, totals: np.ndarray) -> dict[str, np.ndarray]:
        """Build the columns of `NgramCounts.kept`."""
        ngrams = {"key": keys.view(np.int64), **dict(zip(self.columns, totals))}
        if self.length == 2:
            ngrams |= {
                "context": (keys >> 32).view(np.int64),
                "suffix": (keys % _WORD_ID_SPACE).view(np.int64),
            }
        predecessors = ngrams.pop("predecessors", 0)
        return ngrams | {
            "adjusted": np.where(predecessors, predecessors, ngrams["count"])
        }


def _count_ngrams(level: _NgramLevel, batches: Batches) -> Batches:
    def extract_ngrams(texts: pa.Array) -> list[np.ndarray]:
        *_, suffixes, keys = ngram_keys(texts, level.length)[0]
        if not level.labels:
            return [keys]
        return [
            column[keys != ABSENT_KEY]
            for column in (keys, np.roll(suffixes, 1), suffixes)
        ]

    blocks = (
        extract_ngrams(block["text"]) for block in split_batches_by_bytes(batches)
    )
    while block_group := list(
        islice(blocks, BLOCKS_PER_BATCH // (1 + len(level.labels)))
    ):
        keys, *labels = map(np.concatenate, zip(*block_group))
        keys, *first_indices, counts = np.unique(
            keys, return_index=bool(labels), return_counts=True
        )
        yield level.deal(
            keys,
            count=counts,
            **{
                name: label[first_indices[0]]
                for name, label in zip(level.labels, labels)
            },
        )


def _summarise_shard(
    level: _NgramLevel, min_count: int, keys: np.ndarray, totals: np.ndarray
) -> Batches:
    """Yield one row with the shard's frequent n-grams and overall statistics, then partial counts for shorter n-grams."""
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "run": runs.ARROW_RUN_TYPE,
            "census": pa.list_(pa.int64()),
        }
    )
    ngrams = level.describe(keys, totals)
    counts = ngrams["count"]
    adjusted = ngrams["adjusted"]
    stats = [
        len(keys),
        counts.sum(),
        adjusted.sum(),
        *((adjusted == k).sum() for k in (1, 2, 3, 4)),
    ]
    frequent_run = runs.encode_run(
        keys[counts >= min_count], totals[:, counts >= min_count]
    )
    yield pa.RecordBatch.from_pylist([{"run": frequent_run, "census": stats}], schema)
    if level.length == 1:
        return

    lower_level = replace(level, length=level.length - 1)
    # Every token ends exactly one bigram, so unigram counts need no separate pass over the texts.
    suffix_values = {"predecessors": counts > 0} | (
        {"count": counts} if lower_level.length == 1 else {}
    )
    for key_col, column_values in (
        ("context", {"followers": adjusted}),
        ("suffix", suffix_values),
    ):
        lower_keys, sums = runs.sum_by_key(
            ngrams.pop(key_col).view(np.uint64), column_values.values()
        )
        sharded_runs = lower_level.deal(lower_keys, **dict(zip(column_values, sums)))
        yield sharded_runs.append_column(
            "census", pa.nulls(len(sharded_runs), schema.field("census").type)
        )


def _collect_counts(level: _NgramLevel, shards: DataFrame) -> NgramCounts:
    def decode_batches(batches: Batches) -> Batches:
        for run in (run for batch in batches for run in batch["run"]):
            yield pa.record_batch(level.describe(*runs.decode_run(run)))

    columns = level.describe(
        np.empty(0, np.uint64), np.empty((len(level.columns), 0), np.int64)
    )
    frequent_ngrams = map_batches(
        shards.select("run"),
        decode_batches,
        ", ".join(f"{name} bigint" for name in columns),
    )
    stats = shards.agg(
        *(
            F.ifnull(F.sum(F.col("census")[i]), F.lit(0))
            for i in range(_NUM_SUMMARY_STATS)
        )
    ).first()
    return NgramCounts(frequent_ngrams, *stats[:3], counts_of_counts=stats[3:])

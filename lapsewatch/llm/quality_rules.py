"""Rule-based quality filtering of documents by length, repetition and perplexity."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.cluster import Batches, broadcast_if_small, map_batches, store
from lapsewatch.llm.language_model import NgramModel, fit_ngram_model
from lapsewatch.llm.vectors import find_sorted, run_start_mask
from lapsewatch.llm.words import Words, split_batches_by_bytes

SYMBOLS = "#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the length, repetition and perplexity filters.

    A document must have at least `min_words` words, with at most `max_repeat_percent` percent of them in
    repeated n-grams of length `repeat_window`.

    Its perplexity must also fall within the bounds for its language. `bands` sets explicit (min, max) bounds
    per language. Other languages allow `below` to `above` times the median log perplexity of their documents
    that pass the other rules, falling back to the corpus-wide median if fewer than `min_documents` pass. The
    lower bound is loose because a good document with a few dozen duplicates in the corpus also has low
    perplexity.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    below: float = 0.25
    above: float = 1.2
    min_documents: int = 10
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    order: int = 2


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Compute text statistics and apply the quality rules to each document.

    Returns `doc_id`, the statistics, `base_failed`, `kept`, `lang`, `perplexity`, `lowest` and `highest`.
    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
    earlier line) and `n_repeat_words`. `base_failed` covers only the length and repetition rules. If `model`
    is omitted, an n-gram model of order `rules.order` is fitted to the input documents.

    Null and empty texts have all-zero statistics and null perplexity, and are rejected. A null `lang` is
    treated as a separate language. Every row is evaluated, including duplicates and rows with a null id.
    Perplexity bounds are inclusive.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("lang").cast("string"),
        F.col("text").cast("string"),
    ).withColumn("key", F.xxhash64("doc_id", "text"))
    perplexities = store(
        (model or fit_ngram_model(texts, rules.order)).perplexities(texts)
    )
    schema = "doc_id bigint, lang string, key bigint, " + ", ".join(
        f"{name} bigint" for name in STATISTIC_COLUMNS
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    stats_df = store(
        map_batches(
            texts, partial(_compute_text_statistics, rules.repeat_window), schema
        )
        .withColumn("base_failed", base_failed)
        .join(broadcast_if_small(perplexities), "key", "left")
    )
    bounds_df = broadcast_if_small(
        store(perplexity_bands(stats_df, rules))
    ).withColumnRenamed("lang", "band")
    within_bounds = (
        F.col("perplexity").between(F.col("lowest"), F.col("highest")).eqNullSafe(True)
    )
    return stats_df.join(bounds_df, F.col("lang").eqNullSafe(F.col("band"))).select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        (within_bounds & ~F.col("base_failed")).alias("kept"),
        "lang",
        "perplexity",
        "lowest",
        "highest",
    )


def perplexity_bands(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `lowest` and `highest` allowed perplexity for each `lang`."""

    def compute_bound(bound_index: int, factor: float) -> Column:
        overrides = (
            F.when(F.col("lang") == lang, float(bounds[bound_index]))
            for lang, bounds in rules.bands.items()
        )
        return F.coalesce(
            *overrides, F.exp(median * factor), F.lit((0.0, math.inf)[bound_index])
        )

    # Rounding lowers the cardinality, which keeps the exact median's aggregation buffer small.
    log_perplexity = F.when(~F.col("base_failed"), F.round(F.log("perplexity"), 3))
    global_median = stats_df.agg(F.median(log_perplexity)).first()[0]
    median = F.when(
        F.count(log_perplexity) >= rules.min_documents, F.median(log_perplexity)
    ).otherwise(global_median)
    return stats_df.groupBy("lang").agg(
        compute_bound(0, rules.below).alias("lowest"),
        compute_bound(1, rules.above).alias("highest"),
    )


def _compute_text_statistics(window: int, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        words = Words.of(batch["text"])
        texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
        statistics = (
            words.counts,
            words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
            [len(text) - len(text.translate(None, SYMBOLS.encode())) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            words.totals(_repeated_window_mask(words, window)),
        )
        passthrough_columns = {name: batch[name] for name in ("doc_id", "lang", "key")}
        yield pa.record_batch(
            passthrough_columns | dict(zip(STATISTIC_COLUMNS, statistics))
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words, window_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of length `window_size` that repeats within the same text."""
    starts, window_hashes = words.windows(words.hashes(), window_size)
    window_hashes += words.rows[starts].astype(np.uint64)
    sorted_hashes = np.sort(window_hashes)
    repeat_starts = starts[
        find_sorted(sorted_hashes[~run_start_mask(sorted_hashes)], window_hashes)[0]
    ]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(window_size):
        mask[repeat_starts + offset] = True
    return mask

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.errors import InputError
from lapsewatch.llm import queries, sorted_runs
from lapsewatch.llm.language_model import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    fit_ngram_model,
)
from lapsewatch.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityRules,
    evaluate_quality,
)
from tests.compare import index_by_key, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, lang string"
BOUNDARY_TOKEN = None


def extract_ngrams(text, order):
    """Return the longest n-gram ending at each word and at the end-of-text boundary."""
    words = [word.lower().rstrip(".,;:") for word in split_words(text)]
    tokens = (BOUNDARY_TOKEN, *words, BOUNDARY_TOKEN) if words else ()
    return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following the textbook definition."""

    def __init__(self, texts, order, min_count):
        longest_ngrams = [
            ngram for text in texts for ngram in extract_ngrams(text, order)
        ]
        raw_counts = Counter(
            ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
        )
        adjusted_counts = Counter(longest_ngrams) + Counter(
            ngram[1:] for ngram in raw_counts if len(ngram) > 1
        )
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in adjusted_counts.items()
        )
        discounts = {
            n: estimate_discounts([counts_of_counts[n, k] for k in (1, 2, 3, 4)])
            for n in range(1, order + 1)
        }
        self.order = order
        self.words = [ngram[0] for ngram in raw_counts if len(ngram) == 1]
        self.own = Counter()
        self.totals = Counter()
        self.reserved = Counter()
        for ngram, count in adjusted_counts.items():
            self.own[ngram] = (
                count - discounts[len(ngram)][min(count, 3) - 1]
                if raw_counts[ngram] >= min_count
                else 0
            )
            self.totals[ngram[:-1]] += count
            self.reserved[ngram[:-1]] += count - self.own[ngram]

    def probability(self, *ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(*ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        return (
            self.own[ngram] + self.reserved[context] * lower_order_prob
        ) / self.totals[context]

    def perplexity(self, text):
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(*ngram))
                    for ngram in extract_ngrams(text, self.order)
                ]
            )
        )


def expected_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 2**64 - 1), st.integers(-(2**63), 2**63 - 1)),
        min_size=1,
    )
)
@settings(deadline=None)
def test_sorted_run_encoding_round_trips(entries):
    keys, values = map(list, zip(*sorted(entries)))
    run = sorted_runs.encode_run(
        np.array(keys, np.uint64), [np.array(values, np.int64)]
    )
    decoded_keys, decoded_values = sorted_runs.decode_run(
        pa.scalar(run, sorted_runs.ARROW_RUN_TYPE)
    )
    assert (decoded_keys.tolist(), decoded_values.tolist()) == (keys, [values])


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([100, 1, 90, 10])
        == FALLBACK_DISCOUNTS
    )


def test_sum_by_key_sums_counts_and_preserves_labels():
    keys = np.array([7, 3, 7, 7], np.uint64)
    columns = np.array([[-5, 9, 0, -5], [1, 2, 3, 4]])
    assert sorted_runs.sum_by_key(keys, columns, labels=1)[1].tolist() == [
        [9, -5],
        [2, 8],
    ]


@pytest.mark.parametrize("options", [{"order": 1}, {"min_count": 0}])
def test_rejects_invalid_model_options(spark, options):
    with pytest.raises(InputError):
        fit_ngram_model(documents(spark, []), **options)


@pytest.mark.parametrize(
    ("order", "min_count", "common_share"),
    [(2, 1, 2.0), (2, 3, 0.002), (2, 5, 0.0), (3, 1, 0.002), (5, 3, 0.0004)],
)
def test_perplexities_match_reference_model_regardless_of_ngram_storage(
    spark, order, min_count, common_share
):
    corpus = [prose(seed, 5 * seed) for seed in range(60)] + [
        "Ka lo. KA lo, ka",
        None,
        "ka",
        "ka",
        "ka",
    ]
    corpus += [
        f"{prose(seed, seed % 3)} {prose(seed % 4, 12)} {prose(seed, 2)}"
        for seed in range(20)
    ]
    reference = ReferenceKneserNeyModel(corpus, order, min_count)
    for context in (["ka"], [BOUNDARY_TOKEN], split_words(prose(1, order - 1))):
        assert sum(
            reference.probability(*context, word)
            for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)

    texts = [*corpus, prose(99, 300), "never seen ka lo"]
    model = fit_ngram_model(
        documents(spark, corpus).repartition(3), order, min_count, common_share
    )
    actual = dict(
        to_sorted_tuples(
            model.perplexities(documents(spark, texts).toDF("key", "text"))
        )
    )
    assert actual == pytest.approx(
        {i: reference.perplexity(text) for i, text in enumerate(texts) if text},
        rel=1e-4,
    )


def test_computes_statistics_for_edge_case_repetitive_and_long_texts(spark):
    phrase = "a b c d e f g h i"
    threshold_texts = [f"{phrase} x {phrase} {prose(1, length)}" for length in (41, 40)]
    multiline_text = "a\nb\na\n \n \na\r\n a\n\u00a0\n\u00a0\na #*$%&|<> !"
    texts = [
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        multiline_text,
        "z " * 8,
        "z " * 9,
        phrase,
        phrase,
    ]
    texts += [prose(2, length) for length in (19, 20, 600_000)]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [
        (None, phrase, "xx")
    ] * 2
    result_df = evaluate_quality(with_conflicting_columns(table(spark, rows, SCHEMA)))
    actual = to_sorted_tuples(result_df, "doc_id", *STATISTIC_COLUMNS, "base_failed")
    assert Counter(actual) == Counter(
        (doc_id, *expected_text_stats(text)) for doc_id, text, _ in rows
    )
    assert [expected_text_stats(text)[-1] for text in threshold_texts] == [False, True]
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_applies_upper_and_lower_perplexity_bounds_per_language(spark):
    def make_simple_text(seed):
        return " ".join(random.Random(seed).choices(["pa", "ti"], k=20))

    def make_gibberish(prefix):
        return " ".join(f"{prefix}{number}" for number in range(100))

    rows = [(i, prose(i, 200), "rich") for i in range(100)] + [
        (i, make_simple_text(i), "simple") for i in range(100, 200)
    ]
    rows += [(200, make_gibberish("q"), "rich"), (201, make_simple_text(1), "rich")]
    rows += [(202, make_gibberish("x"), "rare"), (203, make_gibberish("y"), "free")]
    rules = QualityRules(max_repeat_percent=100, bands={"free": (1, 1e12)})
    result_df = evaluate_quality(table(spark, rows, SCHEMA), rules)
    assert to_sorted_tuples(result_df.filter("NOT kept"), "doc_id") == [
        (200,),
        (201,),
        (202,),
    ]


@pytest.mark.parametrize(
    ("rows", "order"), [([], 2), ([(1, None, None)], 2), ([(1, " ", None)], 3)]
)
def test_handles_corpus_without_words(spark, rows, order):
    result_df = evaluate_quality(table(spark, rows, SCHEMA), QualityRules(order=order))
    assert to_sorted_tuples(result_df, "kept", "perplexity") == [(False, None)] * len(
        rows
    )


def test_query_computes_all_statistics_and_keeps_high_quality_documents(
    spark, medium_tables
):
    results = index_by_key(queries.quality_verdicts(spark, medium_tables), "doc_id")
    texts = to_sorted_tuples(
        queries.table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc_id: expected_text_stats(text) for doc_id, text in texts
    }
    labels = to_sorted_tuples(
        queries.table(spark, medium_tables, "labels"), "doc_id", "quality"
    )
    bad_keep_rate, good_keep_rate = (
        np.mean(
            [
                results[doc_id].kept
                for doc_id, label in labels
                if label == target_label and not results[doc_id].base_failed
            ]
        )
        for target_label in (0, 1)
    )
    assert good_keep_rate >= 0.98 and bad_keep_rate < 0.8

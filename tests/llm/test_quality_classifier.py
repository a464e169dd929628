import zlib

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.quality_classifier import (
    ClassifierSettings,
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    ngram_indicators,
)
from tests.compare import index_by_key, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouted(seed):
    return " ".join(f"{word.upper()}!!" for word in prose(seed, 60).split())


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [shouted(seed) if seed % 3 == 0 else prose(seed, 60) for seed in range(60)]
    return documents(spark, texts), table(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled)


def test_ngrams_are_deduplicated_and_do_not_cross_text_boundaries():
    settings = ClassifierSettings(shape_order=0)
    row_indices, features = ngram_indicators(pa.array(["a b A b", None, "b"]), settings)
    assert row_indices.tolist() == [0, 0, 0, 0, 2]
    assert features[-1] in features[:4]


def test_log_count_ratios_favour_class_containing_ngram():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0, 2])], np.array([True, False]), 4
    )
    assert ratios == pytest.approx([0, np.log(2), -np.log(2), 0])


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    indicators = rng.random((80, 4)) < 0.5
    ratios = np.array([2, -1, 0.5, -0.3])
    vectors = (
        indicators
        * ratios
        / np.maximum(np.linalg.norm(indicators * ratios, axis=1, keepdims=True), 1e-9)
    )
    is_good = vectors[:, 0] + rng.normal(size=80) / 2 > 0.3
    settings = ClassifierSettings(max_epochs=3000, tolerance=1e-5)
    weights, bias = dual_coordinate_descent(
        list(map(np.flatnonzero, indicators)), ratios, is_good, settings
    )
    solution = np.append(weights / ratios, bias)

    def objective(params):
        margins = np.where(is_good, 1, -1) * (vectors @ params[:4] + params[4])
        return params @ params / 2 + settings.cost * np.maximum(1 - margins, 0).sum()

    assert (
        objective(solution)
        < min(objective(solution + step) for step in rng.normal(size=(2000, 5)) * 0.01)
        + 1e-4
    )


def test_scoring_uses_full_text_and_handles_edge_cases(spark, model):
    text_with_junk_suffix = (
        prose(100, 80) + " " + " ".join(map(shouted, range(100, 400)))
    )
    texts = [
        prose(100, 80),
        prose(100, 80),
        shouted(101),
        text_with_junk_suffix,
        *EDGE_CASE_TEXTS,
    ]
    input_df = with_conflicting_columns(documents(spark, texts))
    scores = [
        score for _, score in to_sorted_tuples(model.score(input_df), "doc_id", "score")
    ]
    assert (
        scores[0] == scores[1] > 0.9
        and scores[2] < 0.3
        and scores[3] < queries.QUALITY_THRESHOLD
    )
    assert scores[4] == scores[5] == scores[6] and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = model.keep(input_df, 0.7)
    assert filtered_df.columns == input_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "score") == [
        (i, "mine") for i, score in enumerate(scores) if score >= 0.7
    ]


def test_invalid_labels_and_partitioning_do_not_affect_model(spark, labelled, model):
    docs_df, labels_df = labelled
    extra_docs_df = table(
        spark,
        [(None, "a"), (70, "b"), (71, "c"), (72, "d"), (72, "e")],
        "doc_id bigint, text string",
    )
    extra_labels_df = table(
        spark,
        [(None, 1), (70, None), (71, 0), (71, 1), (72, 1), (99, 0), (1, 1), (2, 7)],
        LABELS_SCHEMA,
    )
    refitted_model = fit_quality_model(
        with_conflicting_columns(docs_df.union(extra_docs_df)).repartition(5),
        labels_df.union(extra_labels_df),
    )
    np.testing.assert_array_equal(refitted_model.weights, model.weights)


def test_training_sample_respects_size_limits(labelled, model):
    for limits in ({"max_examples": 20}, {"hash_bits": 11, "max_features": 2**11}):
        sampled_model = fit_quality_model(
            *labelled, settings=ClassifierSettings(**limits)
        )
        assert (
            0
            < np.count_nonzero(sampled_model.ratios.round(4))
            < np.count_nonzero(model.ratios.round(4)) / 2
        )


def test_predicts_prior_when_a_class_is_missing(spark, labelled):
    docs_df, labels_df = labelled
    single_class_model = fit_quality_model(docs_df, labels_df.filter("quality = 1"))
    assert single_class_model.probabilities(pa.array(["a"])) == pytest.approx(41 / 42)
    empty_model = fit_quality_model(docs_df.limit(0), labels_df)
    assert (
        empty_model.probabilities(pa.array(["a"])) == [0.5]
        and empty_model.score(docs_df.limit(0)).isEmpty()
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scores = index_by_key(queries.quality_scores(spark, medium_tables), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    labels = to_sorted_tuples(
        queries.table(spark, medium_tables, "labels"), "doc_id", "quality"
    )
    assert (
        np.mean(
            [
                scores[doc_id].predicted == label
                for doc_id, label in labels
                if scores[doc_id].held_out
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        (doc_id, 1 - label if scores[doc_id].held_out else label)
        for doc_id, label in labels
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert (
        index_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id") == scores
    )

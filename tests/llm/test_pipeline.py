from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from lapsewatch.llm import queries
from lapsewatch.llm.cluster import store
from tests.compare import to_sorted_dicts, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def outputs(spark, small_tables):
    """Return the input and each stage's output for the sample documents plus injected and edge-case rows."""
    docs_df = queries.table(spark, small_tables, "documents")
    good_df = docs_df.join(
        queries.table(spark, small_tables, "labels").filter("quality = 1"), "doc_id"
    )
    words = " ".join(
        text
        for (text,) in to_sorted_tuples(
            good_df.filter("lang = 'en' AND NOT text RLIKE '[0-9@]'"), "text"
        )
    ).split()
    text_a = " ".join(words[:900:3])
    text_b = " ".join(words[1:900:3])
    # The email address is synthetic.
    injected_texts = [
        text_a,
        text_a,
        replace_words(text_a, 1, 2),
        f"{text_b} jo@mail.example",
        text_a.upper().replace(" ", "!! "),
    ]
    rows = [
        (-100 + i, text, "en", "planted", len(text))
        for i, text in enumerate(injected_texts)
    ]
    rows += [
        (-50 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [rows[0], (None, *rows[3][1:])]
    results = {
        "input": (
            docs_df := with_conflicting_columns(
                docs_df.union(table(spark, rows, docs_df.schema.toDDL()))
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = store(stage(spark, docs_df, small_tables))
    return results


def get_injected_doc_ids(df):
    return [
        doc_id for (doc_id,) in to_sorted_tuples(df.filter("doc_id < -50"), "doc_id")
    ]


def test_all_stages_except_last_preserve_schema(outputs):
    assert [df.dtypes == outputs["input"].dtypes for df in outputs.values()] == [
        True
    ] * 5 + [False]


def test_filters_low_quality_documents_then_deduplicates(outputs):
    assert get_injected_doc_ids(outputs["quality_classifier"]) == [
        -100,
        -100,
        -99,
        -98,
        -97,
    ]
    assert get_injected_doc_ids(outputs["near_duplicates"]) == [-100, -97]


def test_redaction_only_changes_texts_with_personal_data(outputs):
    before = dict(to_sorted_tuples(outputs["near_duplicates"], "doc_id", "text"))
    after = {row["doc_id"]: row for row in to_sorted_dicts(outputs["personal_data"])}
    assert after.keys() == before.keys()
    assert after[-97]["text"] == before[-97].replace("jo@mail.example", "[EMAIL]")
    assert (
        after[-97]["n_chars"] == len(after[-97]["text"])
        and after[-100]["text"] == before[-100]
    )


def test_packs_every_document_copy_from_source_mix(outputs):
    copy_counts = Counter(to_sorted_tuples(outputs["source_mix"], "doc_id"))
    assert set(copy_counts.values()) == {1, 2}
    assert (
        Counter(to_sorted_tuples(outputs["packing"].filter("piece = 0"), "doc_id"))
        == copy_counts
    )


def test_task_retries_do_not_change_deduplication_result(spark, small_tables, outputs):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    input_df = outputs["quality_classifier"].select("doc_id", "text")
    flaky_df = input_df.mapInArrow(fail_on_first_attempt, input_df.schema)
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, flaky_df, small_tables
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id") == to_sorted_tuples(
        outputs["near_duplicates"], "doc_id"
    )


def test_pipeline_handles_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        queries.table(spark, small_tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

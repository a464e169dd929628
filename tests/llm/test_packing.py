import os
import random
import zlib
from array import array
from itertools import accumulate, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lapsewatch.errors import InputError
from lapsewatch.llm import queries, tokenization
from lapsewatch.llm.packing import (
    best_fit_decreasing,
    sequence_count_lower_bound,
    pack_pieces,
    assemble_sequences,
)
from lapsewatch.llm.tokenization import tokenize_and_chunk
from lapsewatch.llm.vectors import hash_strings
from tests.compare import group_by_key, to_sorted_dicts, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_path, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, piece, start, len(ids[start : start + chunk_size]), array(
                "I", ids[start : start + chunk_size]
            ).tobytes()


def count_valid_sequences(packed_df, capacity):
    by_sequence = group_by_key(
        to_sorted_dicts(packed_df, "offset", "length"), "sequence_id"
    )
    for pieces in by_sequence.values():
        *offsets, total_length = accumulate(
            (piece["length"] or 0 for piece in pieces), initial=0
        )
        assert [
            piece["offset"] for piece in pieces
        ] == offsets and total_length <= capacity
    return len(by_sequence)


def min_sequence_count(lengths, capacity):
    def next_fit(ordered_lengths):
        count, remaining = 0, -1
        for length in ordered_lengths:
            count, remaining = (
                (count + 1, capacity - length)
                if length > remaining
                else (count, remaining - length)
            )
        return count

    return min(map(next_fit, set(permutations(lengths))))


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_reference_tokenizer_on_edge_case_texts(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, prose(1, 5000), "a " * 63, "a " * 64]
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, texts)),
        get_tokenizer_path(name),
        64,
        1,
        by_word,
    )
    assert to_sorted_tuples(pieces_df) == list(
        expected_pieces(enumerate(texts), get_tokenizer_path(name), 64)
    )


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(PythonException, match="white space"):
        tokenize_and_chunk(
            documents(spark, ["a"]),
            get_tokenizer_path("byte_bpe_50k.json"),
            64,
            1,
            by_word=True,
        ).collect()


def test_word_cache_handles_hash_collisions_and_overflow(monkeypatch):
    monkeypatch.setattr(tokenization, "CACHED_WORDS", 150)
    monkeypatch.setattr(
        tokenization, "hash_strings", lambda words: hash_strings(words) % 300
    )
    encoder = tokenization._CachingEncoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    )
    for seed in range(20):
        words = pa.array(
            [*prose(seed, 200).split(), "Ka.", "lo,", ".", "é.", "ka.,"]
        ).unique()
        assert encoder.words(words).equals(encoder.texts(words))
        assert len(encoder.known) < 400


@given(st.lists(st.integers(0, 20), max_size=7))
@settings(deadline=None)
def test_lower_bound_never_exceeds_optimum(lengths):
    lengths = np.array(lengths, int)
    num_sequences = len(set(best_fit_decreasing(lengths, 20)[0]))
    assert (
        sequence_count_lower_bound(lengths, 20)
        <= min_sequence_count(lengths.tolist(), 20)
        <= num_sequences
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert sequence_count_lower_bound(np.array([51] * 10), 100) == 10
    assert sequence_count_lower_bound(np.array([34] * 10), 100) == 5
    assert sequence_count_lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_best_fit_assigns_piece_to_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 8, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_exchanges_between_uncertified_pools_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = table(spark, [(rng.randint(20, 50),) for _ in range(600)], "length int")
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, pool_size=60, max_exchanges=rounds)
        for rounds in (0, 4)
    )
    assert not baseline_df.filter("NOT certified").isEmpty()
    assert to_sorted_tuples(exchanged_df, "length") == to_sorted_tuples(pieces_df)
    assert count_valid_sequences(exchanged_df, 100) < count_valid_sequences(
        baseline_df, 100
    )


def test_exchanges_continue_while_sequence_count_decreases(spark):
    rng = random.Random(1)
    pieces_df = table(
        spark, [(rng.randint(820, 2048),) for _ in range(3000)], "length int"
    )
    limited_df = pack_pieces(pieces_df, 4096, pool_size=60, max_exchanges=4)
    unlimited_df = pack_pieces(pieces_df, 4096, pool_size=60)
    assert to_sorted_tuples(unlimited_df, "length") == to_sorted_tuples(pieces_df)
    assert count_valid_sequences(unlimited_df, 4096) < count_valid_sequences(
        limited_df, 4096
    )


def test_exchanges_terminate_when_pools_never_reach_lower_bound(spark):
    rng = random.Random(1)
    pieces_df = table(
        spark, [(rng.choice((41, 29, 29)),) for _ in range(600)], "length int"
    )
    packed_df = pack_pieces(pieces_df, 100, pool_size=200)
    assert packed_df.filter("NOT certified").count() > 200
    assert to_sorted_tuples(packed_df, "length") == to_sorted_tuples(pieces_df)
    assert count_valid_sequences(packed_df, 100) < 600 / 2


def test_packing_is_certified_only_when_it_meets_lower_bound(spark):
    def get_certified_flags(lengths):
        return {
            row.certified
            for row in pack_pieces(
                table(spark, zip(lengths), "length int"), 10
            ).collect()
        }

    assert get_certified_flags([6, 6, 6]) == {True}
    assert get_certified_flags([4, 4, 3, 3, 3, 3]) == {False}


def test_packing_preserves_nulls_duplicates_and_extra_columns(spark):
    pieces_df = table(
        spark,
        [(None, 3), (1, None), (2, 5), (2, 5), (2, 5)],
        "doc_id bigint, length int",
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 10)
    assert to_sorted_tuples(packed_df, "doc_id", "length") == to_sorted_tuples(
        pieces_df
    )
    assert count_valid_sequences(packed_df, 10) == 2
    assert set(to_sorted_tuples(packed_df, "item", "pool")) == {("mine", "mine")}
    with pytest.raises(InputError, match="outside"):
        pack_pieces(pieces_df, 4)


def test_assembled_sequences_round_trip_document_tokens(spark):
    texts = [prose(seed, seed * 3) for seed in range(20)]
    packed_df = pack_pieces(
        tokenize_and_chunk(
            documents(spark, texts), get_tokenizer_path(), 50, 1, by_word=True
        ),
        50,
    )
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 50])
    ]
    assert sorted(actual) == sorted(
        (row[0], row[-1])
        for row in expected_pieces(enumerate(texts), get_tokenizer_path(), 50)
    )


def test_empty_input_returns_empty_packing_plan(spark):
    assert queries.packing_plan(documents(spark, [])).isEmpty()


def test_query_packs_all_documents_close_to_lower_bound(spark, small_tables):
    packed_df = queries.packed_sequences(spark, small_tables)
    rows = to_sorted_tuples(
        queries.table(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:-1], zlib.crc32(row[-1]))
        for row in expected_pieces(rows, get_tokenizer_path(), 4096)
    ]
    assert (
        to_sorted_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_valid_sequences(packed_df, 4096)
        <= sequence_count_lower_bound(np.array([row[3] for row in expected]), 4096) + 1
    )

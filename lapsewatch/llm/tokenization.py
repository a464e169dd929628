"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lapsewatch.errors import InputError, TooLargeError
from lapsewatch.llm.cluster import Batches, map_batches
from lapsewatch.llm.vectors import find_sorted, hash_strings, lengths_to_offsets, ranges
from lapsewatch.llm.words import Words, select_id_and_text, split_batches_by_bytes

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_BYTES = 4
CACHED_WORDS = 600_000
MAX_TOKENIZER_BYTES = 128 * 2**20

_PROBE_TEXT = " It's\tUnseasonably COLD,\n\n12  café."


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, append `end_id`, and split the result into chunks of `max_tokens`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Only a document's last chunk can be shorter. Null or empty text produces one
    chunk containing only `end_id`. Null `doc_id` values are passed through, and rows are not deduplicated.

    Set `by_word` for tokenizers that lowercase, discard whitespace, and split on whitespace and between letters
    and punctuation. Each distinct word is then encoded once and cached, which produces the same ids several
    times faster. The job fails if a check on a probe string shows that the tokenizer is incompatible.
    """
    if max_tokens < 1:
        raise InputError("A piece must hold at least one token.")
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise TooLargeError(f"{tokenizer_path} is too large to be a tokenizer.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    return map_batches(
        select_id_and_text(documents),
        partial(_tokenize_batches, broadcast_definition, max_tokens, end_id, by_word),
        PIECES_SCHEMA,
    )


class _CachingEncoder:
    """Tokenizer wrapper with an LFU cache of token ids per word, stored in flat arrays."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge_letters = self.tokenizer.model.tokenize
        self.stops = {punctuation: self.text(punctuation) for punctuation in ".,"}
        self.known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        # Cache index as parallel arrays: sorted word hashes, row indices into `known`, and use counts (one per batch).
        self.hashes = np.empty(0, np.uint64)
        self.rows = np.empty(0, np.int32)
        self.uses = np.empty(0, np.int32)

    def text(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def word(self, word: str) -> bytes:
        """Encode one word. ASCII-letter words skip normalisation and pre-tokenization, which dominate tokenizer time."""
        suffix_ids = self.stops.get(word[-1], b"")
        base_word = word[:-1] if suffix_ids else word
        if base_word.isascii() and base_word.isalpha():
            return (
                array(
                    "I", [token.id for token in self.merge_letters(base_word.lower())]
                ).tobytes()
                + suffix_ids
            )
        return self.text(word)

    def texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.text, texts.to_pylist()), pa.binary())

    def words(self, unique_words: pa.Array) -> pa.Array:
        if len(self.hashes) > CACHED_WORDS:
            self.forget_rarer_half()
        hashes = hash_strings(unique_words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        words = unique_words.take(order).cast(pa.string())
        is_cached, hit_indices = find_sorted(self.hashes, hashes)
        cache_rows = np.zeros(len(words), np.int32)
        cache_rows[is_cached] = self.rows[hit_indices]
        self.uses[hit_indices] += 1
        is_cached[is_cached] = pc.equal(
            self.known["word"].take(self.rows[hit_indices]), words.filter(is_cached)
        )

        new_words = words.filter(~is_cached)
        insert_indices = np.searchsorted(self.hashes, hashes[~is_cached])
        cache_rows[~is_cached] = len(self.known) + np.arange(len(new_words))
        token_ids = pa.array(
            list(map(self.word, new_words.to_numpy(zero_copy_only=False))), pa.binary()
        )
        self.known = pa.concat_batches(
            [self.known, pa.record_batch({"word": new_words, "ids": token_ids})]
        )
        self.hashes = np.insert(self.hashes, insert_indices, hashes[~is_cached])
        self.rows, self.uses = np.insert(
            self.rows, insert_indices, cache_rows[~is_cached]
        ), np.insert(self.uses, insert_indices, 1)
        return self.known["ids"].take(cache_rows[np.argsort(order)])

    def forget_rarer_half(self) -> None:
        retained_indices = np.sort(
            np.argpartition(self.uses, len(self.uses) // 2)[len(self.uses) // 2 :]
        )
        self.known = self.known.take(self.rows[retained_indices])
        self.hashes, self.uses = (
            self.hashes[retained_indices],
            self.uses[retained_indices] // 2,
        )
        self.rows = np.arange(len(retained_indices), dtype=np.int32)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return an encoder cached for the worker's lifetime, so that later tasks reuse its word cache."""
    return _CachingEncoder(definition)


def _tokenize_batches(
    definition: Broadcast, max_tokens: int, end_id: int, by_word: bool, batches: Batches
) -> Batches:
    encoder = _get_encoder(definition.value)
    if by_word and encoder.text(_PROBE_TEXT) != b"".join(
        map(encoder.word, _PROBE_TEXT.split())
    ):
        raise InputError(
            "The tokenizer encodes white space or case, so it cannot be applied word by word."
        )
    for batch in split_batches_by_bytes(batches):
        texts = batch["text"].fill_null("")
        segments = (
            Words.of(texts)
            if by_word
            else Words(texts, np.arange(len(texts)), np.ones(len(texts), np.int64))
        )
        token_ids, token_counts = _encode_token_ids(
            segments, encoder.words if by_word else encoder.texts, end_id
        )
        chunk_counts = -(-token_counts // max_tokens)
        row_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_indices = ranges(0, chunk_counts)
        lengths = np.minimum(
            token_counts[row_indices] - chunk_indices * max_tokens, max_tokens
        )
        byte_offsets = pa.array(
            lengths_to_offsets(lengths * ID_BYTES), pa.int32()
        ).buffers()[1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_tokens,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(row_indices), [None, byte_offsets, token_ids]
                ),
            }
        )


def _encode_token_ids(
    segments: Words, encode: Callable[[pa.Array], pa.Array], end_id: int
) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count per text, including `end_id`."""
    vocabulary_ids = pa.concat_arrays(
        [encode(segments.vocabulary), pa.array([array("I", [end_id]).tobytes()])]
    )
    token_ids = vocabulary_ids.take(
        np.insert(segments.codes, segments.offsets[1:], len(segments.vocabulary))
    )
    return (
        token_ids.buffers()[2],
        segments.totals(pc.binary_length(vocabulary_ids).to_numpy()[segments.codes])
        // ID_BYTES
        + 1,
    )

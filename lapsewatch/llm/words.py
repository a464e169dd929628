"""Word tokenization on ASCII whitespace. Null text yields no words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.vectors import (
    GOLDEN_GAMMA,
    hash_strings,
    lengths_to_offsets,
    split_by_cost,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A batch's intermediate arrays use about 30 times as much memory as its text.
MAX_BATCH_BYTES = 2 * 2**20


def word_count(text: Column | str) -> Column:
    return F.ifnull(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to at most `max_bytes` of text per batch. An oversized text gets its own batch, unsplit."""
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch]) if remainder else batch
        # Adding a fixed overhead per row also bounds the number of rows in a batch.
        *full_slices, last_slice = split_by_cost(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64, max_bytes
        )
        yield from (batch[row_slice] for row_slice in full_slices)
        remainder = [batch[last_slice]]
    yield from remainder
    # Python workers are reused across tasks, and both memory pools would otherwise retain their peak allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded against a per-batch vocabulary.

    Per-word operations such as hashing or tokenizing run once on the vocabulary and are then looked up by `codes`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer `values` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def windows(
        self, hashes: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that does not cross a text boundary."""
        n_windows = max(len(hashes) - ngram_size + 1, 0)
        starts = np.flatnonzero(
            self.rows[:n_windows]
            == self.rows[ngram_size - 1 : ngram_size - 1 + n_windows]
        )
        return (
            starts,
            combine_hashes(
                hashes[offset : offset + n_windows] for offset in range(ngram_size)
            )[starts],
        )


def combine_hashes(hashes_by_position: Iterable[np.ndarray]) -> np.ndarray:
    """Combine each sequence of hashes into a single hash. The input has one array per sequence position."""
    combined = np.zeros(1, np.uint64)
    for hashes in hashes_by_position:
        combined = combined * GOLDEN_GAMMA + hashes
    return mix64(combined)

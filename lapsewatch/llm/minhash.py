"""Compute shingle sets and b-bit MinHash signatures (Li and König, 2010) for batches of texts."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapsewatch.errors import InputError
from lapsewatch.llm.vectors import run_start_mask, mix64
from lapsewatch.llm.words import Words, combine_hashes

# Probability that the similarity estimate alone rejects a pair that is exactly at the threshold.
ESTIMATE_MISS_PROBABILITY = 1e-6

# Sized so that the matrix of shingles by hash functions fits in a CPU core's cache.
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. The signature keeps the low `bits` bits of each of the `minima` MinHash values. Candidates
    must match on all `band_rows` full values in at least one of the `bands`. With the defaults, the false
    negative rate is 2 in 100,000 at the threshold and 1 in 10 million at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    minima: int = 256
    bits: int = 2
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.minima % 64 or not 0 < self.bands * self.band_rows <= self.minima:
            raise InputError(
                "The minima must be a multiple of 64 and enough for all bands."
            )
        if not (
            0 < self.percent <= 100 and 1 <= self.bits <= 8 and self.shingle_words >= 1
        ):
            raise InputError(
                "percent must lie within 1..100, bits within 1..8, and a shingle needs a word."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than `shingle_words` words becomes a single shingle. A text without words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        starts, shingles = words.windows(word_hashes, self.shingle_words)
        bounds = np.searchsorted(starts, words.offsets).tolist()
        shingle_sets = []
        for row, word_count in enumerate(words.counts.tolist()):
            if 0 < word_count < self.shingle_words:
                shingle_sets.append(
                    combine_hashes(
                        word_hashes[words.offsets[row] : words.offsets[row + 1], None]
                    )
                )
            else:
                sorted_shingles = np.sort(shingles[bounds[row] : bounds[row + 1]])
                shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return shingle_sets

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's packed signature (one bit plane per retained bit) and its LSH band keys."""
        min_hashes = np.full(
            (len(shingle_sets), self.minima), np.iinfo(np.uint32).max, np.uint32
        )
        for row_min, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                np.minimum(
                    row_min,
                    (
                        odd_hashes[start : start + _SHINGLES_PER_BATCH]
                        * self._multipliers
                    ).min(axis=0),
                    out=row_min,
                )
        # Multiplicative hashing permutes the shingles well, but its low bits are only uniform after mixing.
        min_hashes = mix64(min_hashes)
        bit_planes = (
            min_hashes.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
            & 1
        )
        banded = min_hashes[:, : self.bands * self.band_rows].reshape(
            len(shingle_sets), self.bands, self.band_rows
        )
        band_keys = combine_hashes(
            [np.arange(self.bands, dtype=np.uint64), *banded.transpose(2, 0, 1)]
        )
        return np.packbits(bit_planes.reshape(len(shingle_sets), -1), axis=1), band_keys

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of signatures, correcting for random b-bit collisions."""
        diff_bits = (left.view(np.uint64) ^ right.view(np.uint64)).reshape(
            len(left), self.bits, self.minima // 64
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_bits, axis=1)).sum(
            axis=1
        )
        return self._corrected(1 - mismatches / self.minima)

    @cached_property
    def least_estimate(self) -> float:
        """Minimum similarity estimate for a candidate pair.

        A true near duplicate falls below it with probability under `ESTIMATE_MISS_PROBABILITY` (a binomial tail).
        """
        match_prob = self.percent / 100 + (1 - self.percent / 100) * 2.0**-self.bits
        matches = np.arange(self.minima + 1)
        log_binomials = np.array(
            [math.log(math.comb(self.minima, count)) for count in matches.tolist()]
        )
        log_probs = matches * math.log(match_prob) + (self.minima - matches) * math.log(
            max(1 - match_prob, 1e-300)
        )
        min_matches = np.searchsorted(
            np.cumsum(np.exp(log_binomials + log_probs)), ESTIMATE_MISS_PROBABILITY
        )
        return float(self._corrected((min_matches - 0.5) / self.minima))

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.minima + 1) + self.seed * self.minima).astype(
                np.uint32
            )
            | 1
        )


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a shingle set for detecting identical sets."""
    return xxhash.xxh3_128_digest(shingles)

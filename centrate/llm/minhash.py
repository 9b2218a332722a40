"""b-bit MinHash signatures (Li and König, 2010) for estimating the Jaccard similarity of word shingle sets."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import xxhash

from centrate.llm.arrays import (
    odd_multipliers,
    run_starts,
    mix_hash64,
    window_hashes,
    word_hashes,
)

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature operations for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. LSH banding and signature filtering each have a false negative rate of at most
    ``max_miss`` for pairs exactly at that threshold, and a lower rate for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    max_miss: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.bits <= 32
        ):
            raise ValueError(
                "expected at least one word, a percentage above 0 and 1 to 32 bits"
            )
        if self.permutations not in range(64, 1025, 64):
            raise ValueError("permutations must be a multiple of 64, up to 1024")

    @cached_property
    def band_rows(self) -> int:
        """The number of rows per LSH band: the largest that ``max_miss`` allows, to minimise candidate pairs."""
        similarity = self.min_percent / 100
        n = self.permutations
        return max(
            (
                r
                for r in range(1, n + 1)
                if (1 - similarity**r) ** (n // r) <= self.max_miss
            ),
            default=1,
        )

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        collision_prob = 2.0**-self.bits
        n = self.permutations
        match_prob = collision_prob + (1 - collision_prob) * self.min_percent / 100
        cdf = accumulate(
            comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(tail_prob <= self.max_miss for tail_prob in cdf))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return odd_multipliers(self.permutations, family=3).astype(np.uint32)[:, None]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Text shorter than a shingle yields one if it has any words."""
        words = text.lower().split()
        hashes = np.sort(
            window_hashes(
                word_hashes(words), max(1, min(len(words), self.shingle_words))
            )
        )
        return hashes[run_starts(hashes)]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash under each permutation."""
        values = (shingles >> 32).astype(np.uint32)
        mins = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            np.minimum(
                mins,
                (self._multipliers * values[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=mins,
            )
        return mins

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each row of minima. Different bands produce different keys."""
        n_bands = self.permutations // self.band_rows
        hashes = self._hashed(minima)[:, : n_bands * self.band_rows]
        return (
            hashes.reshape(len(minima), n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of rehashed minima into 64-bit words, one bit plane at a time."""
        bits = (
            self._hashed(minima)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint64)[:, None]
            & 1
        )
        return np.packbits(bits.astype(bool), axis=2).view(np.uint64)

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one signature to each of ``others`` by counting matching b-bit values."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ others, axis=1)
        ).sum(axis=1, dtype=np.int64)
        return self._corrected(self.permutations - n_mismatches)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted, non-empty shingle sets meets the threshold."""
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)

    def _hashed(self, minima: np.ndarray) -> np.ndarray:
        """Rehash minima before truncation, since a product's low bits do not depend on its factors' high bits."""
        return mix_hash64(minima + odd_multipliers(self.permutations, family=4))

    def _corrected(self, n_matches):
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.permutations - collision_prob) / (1 - collision_prob)


def shingle_set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())

"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bellwright.llm.arrays import unique_counts, ngram_hashes, mix64
from bellwright.llm.words import split_words

_SLOT_BITS = 18


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lower-cased; a shorter text is a single shingle. Two texts are near duplicates if their Jaccard
    similarity is at least ``threshold``. The false negative probability for a pair exactly at the
    threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_rows: int = 4
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.min_equal_bands < 1:
            raise ValueError(
                "this threshold and miss rate need more bands or fewer rows per band"
            )

    @property
    def min_equal_bands(self) -> int:
        """The number of matching bands that can be required without exceeding ``miss_rate``."""
        match_prob = self.threshold**self.band_rows
        bands = self.bands
        binomial_pmf = (
            math.comb(bands, k) * match_prob**k * (1 - match_prob) ** (bands - k)
            for k in range(bands)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    @property
    def fraction(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                yield ngram_hashes(hashes[start:end], end - start)
            else:
                yield unique_counts(shingles[start : end - self.shingle_words + 1])[0]


class CirculantMinHash:
    """MinHash using only two permutations of the shingle hash slots.

    The first permutes the slots once. Coordinate ``k`` ranks them by the second, shifted
    circularly by ``k``, so all ranks of a shingle are contiguous in memory.
    """

    def __init__(self, n_hashes: int, seed: int):
        rng = np.random.default_rng(seed)
        self._scatter, ranks = (rng.permutation(1 << _SLOT_BITS) for _ in range(2))
        self._unscatter = _invert_permutation(self._scatter)
        self._place_of_rank = _invert_permutation(ranks)
        wrapped_ranks = np.append(ranks, ranks[: n_hashes - 1]).astype(np.int32)
        self._shifted_ranks = np.lib.stride_tricks.sliding_window_view(
            wrapped_ranks, n_hashes
        )
        self._shifts = np.arange(n_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum-rank shingle per coordinate. The input must be sorted and non-empty.

        Returning the shingle instead of its rank avoids false matches from slot collisions.
        """
        slots = (shingles >> (64 - _SLOT_BITS)).view(np.int64)
        positions = self._scatter[slots]
        min_ranks = self._shifted_ranks[positions[0]]
        for start in range(0, len(positions), 256):
            min_ranks = np.minimum(
                min_ranks,
                self._shifted_ranks[positions[start : start + 256]].min(axis=0),
            )
        min_rank_slots = self._unscatter[self._place_of_rank[min_ranks] - self._shifts]
        return shingles[np.searchsorted(slots, min_rank_slots)]


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one row per signature, with a 64-bit hash for each band."""
    keys = np.arange(bands, dtype=np.uint64)
    for band_row in np.split(signatures, signatures.shape[1] // bands, axis=1):
        keys = mix64(keys) + band_row
    return mix64(keys).view(np.int64)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse

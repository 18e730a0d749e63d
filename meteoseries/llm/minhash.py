"""Shingle sets, MinHash signatures, and the sequential test that prunes candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meteoseries.llm.probability import binomial_cdf
from meteoseries.llm.words import GOLDEN_GAMMA, WordBatch, mix64, is_run_start

_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Two documents are near duplicates when the Jaccard similarity of their sets of `shingle_words`
    consecutive words is at least `threshold`. They become a candidate pair if all `band_hashes` match
    in any of the `bands`. Their sketches, the low byte of each of the `hashes` MinHash values, are then
    compared `batch_hashes` at a time. A pair is pruned as soon as its posterior probability of
    reaching the threshold, taken over all batches, falls below `miss_probability`
    (Satuluri and Parthasarathy, 2012). The default bands are tuned for the default threshold; see `tuned`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bands: int = 42
    band_hashes: int = 6
    batch_hashes: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_hashes, self.batch_hashes) < 1:
            raise ValueError("All counts must be positive")
        if (
            self.bands * self.band_hashes > self.hashes
            or self.hashes % self.batch_hashes
        ):
            raise ValueError(
                "hashes must cover the bands and be a multiple of batch_hashes"
            )

    @classmethod
    def tuned(
        cls, shingle_words: int, threshold: float, max_miss_probability: float = 1e-5
    ) -> "MinHash":
        """Configure the longest bands whose false negative rate at `threshold` is at most `max_miss_probability`."""
        for band_size in range(cls.hashes // 8, 0, -1):
            method = cls(
                shingle_words,
                threshold,
                bands=cls.hashes // band_size,
                band_hashes=band_size,
            )
            if method.band_miss_probability() <= max_miss_probability:
                return method
        raise ValueError(
            f"{cls.hashes} hashes are too few for a threshold of {threshold}"
        )

    def band_miss_probability(self) -> float:
        """Return the probability that a pair at the threshold shares no band. It is lower for more similar pairs."""
        return (1 - self.threshold**self.band_hashes) ** self.bands

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each batch to avoid being pruned.

        With a uniform prior, m matches out of n give the match rate a Beta(m + 1, n - m + 1) posterior,
        whose upper tail is a binomial lower tail. Sketch bytes of different minima collide with probability 1/256.
        """
        match_rate = self.threshold + (1 - self.threshold) / 256
        sample_sizes = range(self.batch_hashes, self.hashes + 1, self.batch_hashes)
        alpha_per_batch = self.miss_probability / len(sample_sizes)
        return [
            min(
                n,
                int(np.searchsorted(binomial_cdf(n + 1, match_rate), alpha_per_batch)),
            )
            for n in sample_sizes
        ]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles. A short text yields one shingle."""
        words = WordBatch(pc.ascii_lower(texts))
        hashes = words.window_hashes(self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.first.tolist()):
            sorted_hashes = np.sort(
                hashes[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            shingle_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
        return shingle_sets

    def sign(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute one row of band keys and one of sketch bytes per shingle set. Rows for empty sets are meaningless."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        salts = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        permuted = np.empty_like(shingles)
        minima = np.zeros((len(shingle_sets), self.hashes), np.uint64)
        minima_by_hash = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), offsets)
            for factor in salts.astype(np.uint32) | 1
        ]
        minima[sizes > 0] = np.transpose(minima_by_hash)
        signatures = mix64(minima + salts)
        banded = signatures[:, : self.bands * self.band_hashes].reshape(
            len(shingle_sets), self.bands, self.band_hashes
        )
        return banded.sum(axis=2).view(np.int64), signatures.astype(np.uint8)

    def reaches_threshold(self, intersection_size, union_size):
        """Check whether `intersection_size / union_size` is at least the threshold, avoiding rounding errors."""
        fraction = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * fraction.denominator >= union_size * fraction.numerator
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return self.reaches_threshold(
            intersection_size, len(left) + len(right) - intersection_size
        )

    def likely_pairs(
        self,
        bands: np.ndarray,
        sketches: np.ndarray,
        sizes: np.ndarray,
        components: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs that share a band, are in different components, and pass the sequential test."""
        candidates = np.zeros((len(bands), len(bands)), bool)
        for keys in np.ascontiguousarray(bands.T.astype(np.int32)):
            candidates |= keys[:, None] == keys
        all_left, all_right = np.nonzero(
            np.triu(candidates & (components[:, None] != components), 1)
        )
        min_matches_by_batch = self.least_matches()
        batches = np.split(sketches, len(min_matches_by_batch), axis=1)
        for start in range(0, len(all_left), _PAIR_BATCH_SIZE):
            left = all_left[start : start + _PAIR_BATCH_SIZE]
            right = all_right[start : start + _PAIR_BATCH_SIZE]
            mask = self.reaches_threshold(
                np.minimum(sizes[left], sizes[right]),
                np.maximum(sizes[left], sizes[right]),
            )
            matches = np.zeros(len(left), int)
            for batch, min_matches in zip(batches, min_matches_by_batch):
                left, right = left[mask], right[mask]
                matches = matches[mask] + (batch[left] == batch[right]).sum(axis=1)
                mask = matches >= min_matches
            yield left[mask], right[mask]

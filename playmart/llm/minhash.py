"""Shingle sets, MinHash signatures, signature-based pair pruning and exact Jaccard verification."""

import string
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    segment_positions,
    run_starts,
    segment_sums,
)
from playmart.llm.words import TextBuffer, window_hashes

BATCH_HASHES = 32

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. ``miss_probability`` bounds both the probability that a pair at the threshold shares
    no LSH band of ``band_hashes`` hashes, and the posterior probability that a pruned pair meets the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 7

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to satisfy ``miss_probability``."""
        band_miss_probability = 1 - (self.percent / 100) ** self.band_hashes
        return (
            ceil(log(self.miss_probability) / log(band_miss_probability))
            if band_miss_probability
            else 1
        )

    @property
    def hashes(self) -> int:
        """Signature length needed to cover all bands, rounded up to a multiple of ``BATCH_HASHES``."""
        return ceil(self.bands * self.band_hashes / BATCH_HASHES) * BATCH_HASHES

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        Follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing" (2012): under a uniform
        prior, ``m`` matches out of ``n`` give a Beta(m + 1, n - m + 1) posterior for the similarity. Its tail
        above ``t`` equals the probability of at most ``m`` successes in ``n + 1`` Bernoulli(``t``) trials.
        """
        bernoulli_pmf = [1 - self.percent / 100, self.percent / 100]
        min_matches = []
        binomial_pmf = np.array(bernoulli_pmf)
        for num_compared in range(1, self.hashes + 1):
            binomial_pmf = np.convolve(binomial_pmf, bernoulli_pmf)
            if num_compared % BATCH_HASHES == 0:
                min_matches.append(
                    min(
                        int(
                            np.searchsorted(
                                np.cumsum(binomial_pmf), self.miss_probability
                            )
                        ),
                        num_compared,
                    )
                )
        return min_matches


class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for each text in a batch, after ASCII lowercasing.

    A text shorter than the shingle width yields one shingle of all its words. A text with no words yields none.
    """

    def __init__(self, column: pa.Array, width: int):
        texts = TextBuffer(column, _LOWER_CASE)
        words = texts.split()
        hashes = texts.hashes(words)
        # Zero-pad short texts to the width of one shingle.
        offsets = lengths_to_offsets(
            np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        )
        padded = np.zeros(offsets[-1], np.uint64)
        padded[offsets[words.owners] + segment_positions(words.bounds)] = hashes
        text_indices = segment_ids(offsets)
        window_starts, shingles = window_hashes(padded, text_indices, width)
        offsets = np.searchsorted(window_starts, offsets)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_starts(shingles, text_indices[window_starts])
        self.sizes = segment_sums(distinct_mask, offsets)
        self._shingles, self._bounds = shingles[distinct_mask], lengths_to_offsets(
            self.sizes
        )

    def digests(self) -> np.ndarray:
        """Return a 16-byte digest per text. Identical shingle sets have identical digests."""
        halves = [
            segment_sums(values, self._bounds, np.uint64)
            for values in (self._shingles, mix64(self._shingles))
        ]
        return np.column_stack(halves)

    def lists(self) -> list[np.ndarray]:
        """Return each text's shingle hashes as signed 64-bit integers."""
        return np.split(self._shingles.view(np.int64), self._bounds[1:-1])

    def minima(self, num_hashes: int) -> np.ndarray:
        """Return each text's minimum shingle hash for each of ``num_hashes`` hash functions, or 0 for an empty set."""
        has_shingles = self.sizes > 0
        values = (self._shingles >> 32).astype(np.uint32) | 1
        starts = self._bounds[:-1][has_shingles]
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((len(has_shingles), num_hashes), np.uint64)
        min_hashes[has_shingles] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return min_hashes

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return MinHash signatures, with each value from :meth:`minima` hashed to one byte."""
        return (mix64(self.minima(num_hashes)) >> 56).astype(np.uint8)

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the Jaccard threshold. Expects pairs grouped by ``left``."""
        intersection_sizes = np.zeros(len(left), np.int64)
        for start, end in pairwise([*np.flatnonzero(run_starts(left)), len(left)]):
            left_shingles, right_indices = self._set(left[start]), right[start:end]
            right_shingles = np.concatenate(
                [self._set(index) for index in right_indices]
            )
            is_shared = (
                left_shingles[np.searchsorted(left_shingles[:-1], right_shingles)]
                == right_shingles
            )
            intersection_sizes[start:end] = segment_sums(
                is_shared, lengths_to_offsets(self.sizes[right_indices])
            )
        return 100 * intersection_sizes >= threshold_percent * (
            self.sizes[left] + self.sizes[right] - intersection_sizes
        )

    def _set(self, text_index: int) -> np.ndarray:
        return self._shingles[self._bounds[text_index] : self._bounds[text_index + 1]]


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return the indices of pairs that pass every batch of hashes. Most failing pairs are pruned in the first batch."""
    candidates, matches = np.arange(len(left)), 0
    for batch, threshold in enumerate(min_matches):
        hashes = signatures[:, batch * BATCH_HASHES : (batch + 1) * BATCH_HASHES]
        matches = matches + np.count_nonzero(
            hashes[left[candidates]] == hashes[right[candidates]], axis=1
        )
        candidates = candidates[matches >= threshold]
        matches = matches[matches >= threshold]
    return candidates

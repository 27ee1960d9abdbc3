"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from farelake.llm.text import Words, mix64, window_hashes

HASH_TYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Two texts are near-duplicates (a link) if their `shingle_words`-word shingle sets have a Jaccard
    similarity of at least `min_percent` percent. A pair at the threshold shares no LSH band with
    probability below `miss_probability`. A candidate pair is pruned only when its probability of
    being a near-duplicate falls below the same bound.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-7
    band_size: int = 5
    batch_size: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie in 1 to 99, and miss_probability in (0, 1)"
            )

    @cached_property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the false negative rate below `miss_probability`."""
        band_match_probability = (self.min_percent / 100) ** self.band_size
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-band_match_probability)
        )

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than `shingle_words` yields one shingle; a text with no words yields none.
        """
        words = Words(pc.ascii_lower(texts))
        shingle_hashes = window_hashes(words.hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                shingle_sets.append(
                    window_hashes(words.hashes[start:end], max(end - start, 1))
                )
        return shingle_sets

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute a MinHash signature with 16 bits for each of `signature_size` permutations."""
        values = shingles.astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(self.signature_size, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype(HASH_TYPE).tobytes()

    def share_a_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the rows where two signature matrices match on at least one band."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.band_size)
            .all(axis=2)
            .any(axis=1)
        )

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Prune signature pairs batch by batch and return the remaining candidates' row indices."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in self._batches:
            matches += (left[candidates, batch] == right[candidates, batch]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def link_probability(self, num_matches: int, num_hashes: int) -> float:
        """Return the posterior probability that a pair is a near-duplicate, given a uniform prior.

        The similarity's posterior is Beta(matches + 1, mismatches + 1); this sum is its upper tail.
        """
        threshold = self.min_percent / 100
        trials = num_hashes + 1
        log_terms = (
            math.log(math.comb(trials, k))
            + k * math.log(threshold)
            + (trials - k) * math.log1p(-threshold)
            for k in range(num_matches + 1)
        )
        return sum(map(math.exp, log_terms))

    def is_reached(
        self, intersection_size: int | Column, total_size: int | Column
    ) -> bool | Column:
        """Check the Jaccard threshold exactly, given the intersection size and summed set sizes."""
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )

    def is_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection = np.intersect1d(left, right, assume_unique=True)
        return self.is_reached(len(intersection), len(left) + len(right))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.signature_size + 1, dtype=np.uint64)
        return mix64(seeds).astype(np.uint32) | np.uint32(1)

    @cached_property
    def _batches(self) -> list[tuple[slice, int]]:
        """Signature slices, each with the minimum cumulative matches needed to avoid pruning."""
        boundaries = [
            *range(0, self.signature_size, self.batch_size),
            self.signature_size,
        ]
        batches, min_matches = [], 0
        for start, end in pairwise(boundaries):
            while (
                min_matches < end
                and self.link_probability(min_matches, end) < self.miss_probability
            ):
                min_matches += 1
            batches.append((slice(start, end), min_matches))
        return batches

"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared one batch of
hashes at a time, and a pair is dropped once it is very unlikely to reach the similarity threshold.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthlog.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from hearthlog.llm.words import split_words

SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, signature BINARY"

# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)
_POSTERIOR_GRID_SIZE = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        min_percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        miss_probability: False negative probability allowed for each of banding and pruning, for
            a pair exactly at the threshold. It falls steeply for more similar pairs.
        band_size: Number of hashes per LSH band. The band count is derived from the miss
            probability.
        batch_size: Number of hashes compared between posterior checks.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_probability: float = 1e-6
    band_size: int = 5
    batch_size: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must be proper fractions"
            )

    @property
    def n_bands(self) -> int:
        """Number of bands needed to keep the false negative rate within ``miss_probability``."""
        band_match_prob = (self.min_percent / 100) ** self.band_size
        return math.ceil(math.log(self.miss_probability) / math.log1p(-band_match_prob))

    @property
    def n_hashes(self) -> int:
        """Number of hashes in a signature."""
        return self.n_bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        words = split_words(pc.ascii_lower(texts))
        *_, ngram_hashes = words.ngrams(self.shingle_words)
        sets = []
        for start, end in pairwise(sizes_to_offsets(words.counts).tolist()):
            first_shingle_idx = max(start, min(start + self.shingle_words, end) - 1)
            shingles = np.sort(ngram_hashes[first_shingle_idx:end])
            duplicate_idx = np.flatnonzero(shingles[1:] == shingles[:-1])
            sets.append(
                np.delete(shingles, duplicate_idx) if len(duplicate_idx) else shingles
            )
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as an Arrow list array."""
        sets = self.shingle_sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64), sizes_to_offsets(list(map(len, sets)))
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, set digest and signature as ``SKETCH_SCHEMA``."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        hashes32 = (np.concatenate(sets) >> 32).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying by an odd number permutes the hashes, which are already well mixed.
        odd_factors = (
            np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)
            for seed in range(self.n_hashes)
        )
        min_hashes = np.array(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in odd_factors]
        )
        signatures = np.zeros((len(sets), self.n_hashes), np.uint8)
        signatures[sizes > 0] = (
            (min_hashes ^ min_hashes >> 13) * _HASH_MULTIPLIER >> 24
        ).T
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=to_binary_array(
                signatures.ravel(), np.arange(len(sets) + 1) * self.n_hashes
            ),
        )

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold (uniform prior)."""
        similarity = (np.arange(_POSTERIOR_GRID_SIZE) + 0.5) / _POSTERIOR_GRID_SIZE
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        log_likelihood = n_matches * np.log(match_prob) + (
            n_compared - n_matches
        ) * np.log1p(-match_prob)
        likelihood = np.exp(log_likelihood - log_likelihood.max())
        return likelihood[similarity >= self.min_percent / 100].sum() / likelihood.sum()

    def pruning_schedule(self) -> list[tuple[slice, int]]:
        """Return each hash batch's slice and the minimum cumulative matches needed to pass it."""
        starts = range(0, self.n_hashes, self.batch_size)
        batch_miss_prob = self.miss_probability / len(starts)
        schedule, min_matches = [], 0
        for start in starts:
            end = min(start + self.batch_size, self.n_hashes)
            while self.posterior(min_matches, end) < batch_miss_prob:
                min_matches += 1
            schedule.append((slice(start, end), min_matches))
        return schedule

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)


DEFAULT_SIMILARITY = SimilarityConfig()


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, schedule: list[tuple[slice, int]]
) -> np.ndarray:
    """Return the ``pairs`` of signature indices that pass every batch of the pruning schedule."""
    match_counts = np.zeros(len(pairs), np.int64)
    for hash_slice, min_matches in schedule:
        if not len(pairs):
            break
        batch = signatures[:, hash_slice]
        match_counts += np.count_nonzero(
            batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
        )
        keep_mask = match_counts >= min_matches
        pairs = pairs[keep_mask]
        match_counts = match_counts[keep_mask]
    return pairs

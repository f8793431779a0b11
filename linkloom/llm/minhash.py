"""Shingling, MinHash signatures and Bayesian candidate pruning for the documents in one task.

Two signatures match at each position with a probability equal to the Jaccard similarity. After m
matches in n positions, a uniform prior gives the posterior Beta(m + 1, n - m + 1), so a pair can be
pruned once the posterior mass above the threshold is negligible (Satuluri and Parthasarathy 2012).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

from linkloom.llm.spans import (
    GOLDEN_GAMMA,
    Spans,
    mix64,
    lengths_to_offsets,
    duplicate_mask,
    window_hashes,
)

N_HASHES = 160
HASHES_PER_CHECK = 32
HASH_TYPE = np.dtype("<u2")
PERMUTATIONS = mix64(
    np.arange(1, N_HASHES + 1, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)
# Limits on the width of the verification bit matrix and on the 64-bit words compared per step.
SHINGLES_PER_PASS = 1 << 16
CELLS_PER_STEP = 1 << 20
ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error tolerances for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A pair exactly at the threshold shares no LSH band with
    a probability of at most ``band_miss``; more similar pairs are missed far less often. A
    candidate is pruned once its posterior probability of reaching the threshold is below
    ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_miss: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self._miss(1) > self.band_miss:
            raise ValueError(
                f"signatures cannot find pairs of similarity {self.threshold}"
            )

    def _miss(self, band_width: int) -> float:
        return (1 - self.threshold**band_width) ** (N_HASHES // band_width)

    @cached_property
    def band_width(self) -> int:
        """The largest number of hashes per band with a false negative rate within ``band_miss``."""
        return max(n for n in range(1, N_HASHES + 1) if self._miss(n) <= self.band_miss)

    @property
    def n_bands(self) -> int:
        """The number of complete bands in a signature."""
        return N_HASHES // self.band_width

    @cached_property
    def least_agreements(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of hashes compared."""
        p, min_matches = self.threshold, {}
        for n in range(HASHES_PER_CHECK, N_HASHES + 1, HASHES_PER_CHECK):
            # The Beta posterior's mass above p equals P(Binomial(n + 1, p) <= m).
            masses = accumulate(
                comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(mass < self.tolerance for mass in masses)
        return min_matches

    def shingle_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets.

        Texts are split on ASCII whitespace, with A-Z lowercased. A text too short for a full
        shingle, including an empty one, gets a single shingle made of all its words.
        """
        words = Spans.words([text.lower() for text in texts])
        hashes = window_hashes(words.hashes(), self.shingle_words)
        is_first = words.remaining() >= self.shingle_words
        is_first[is_first] = ~duplicate_mask(
            words.per_text(hashes)[is_first], first_too=False
        )
        sizes = words.totals(is_first)
        short_rows = np.flatnonzero(sizes == 0)
        short_hashes = [
            xxh3_64_intdigest(b" ".join(texts[i].lower().split())) for i in short_rows
        ]
        hashes = np.insert(
            hashes[is_first],
            lengths_to_offsets(sizes)[short_rows],
            np.array(short_hashes, np.uint64),
        )
        return hashes, lengths_to_offsets(np.maximum(sizes, 1))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket key for each band of each signature."""
        n_used = self.n_bands * self.band_width
        terms = mix64(signatures[:, :n_used] + PERMUTATIONS[:n_used])
        return terms.reshape(len(signatures), self.n_bands, -1).sum(axis=2)

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate pairs that pass every incremental signature comparison."""
        n_matches = np.zeros(len(pairs), np.int64)
        for n_compared, min_matches in self.least_agreements.items():
            block = signatures[:, n_compared - HASHES_PER_CHECK : n_compared]
            n_matches += np.count_nonzero(
                block[pairs[:, 0]] == block[pairs[:, 1]], axis=1
            )
            is_candidate = n_matches >= min_matches
            pairs = pairs[is_candidate]
            n_matches = n_matches[is_candidate]
        return pairs

    def verify(self, texts: list[bytes], pairs: np.ndarray) -> np.ndarray:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        if not len(pairs):
            return pairs
        is_paired = np.bincount(pairs.ravel(), minlength=len(texts)) > 0
        hashes, offsets = self.shingle_sets(
            [texts[i] for i in np.flatnonzero(is_paired)]
        )
        local_pairs = (np.cumsum(is_paired) - 1)[pairs]
        sizes = np.diff(offsets)
        n_common = _intersection_sizes(hashes, sizes, local_pairs)
        return pairs[
            n_common / (sizes[local_pairs].sum(axis=1) - n_common) >= self.threshold
        ]

    def core_of(self, texts: list[bytes]) -> bytes:
        """Return the serialized core: the shingle hashes present in more than half of the texts."""
        hashes, counts = np.unique(self.shingle_sets(texts)[0], return_counts=True)
        return hashes[2 * counts > len(texts)].tobytes()

    def hugs(self, texts: list[bytes], cores: list[bytes]) -> np.ndarray:
        """Flag texts close enough to their core that any two such texts meet the threshold.

        If two texts together are missing m of a core's c shingles and have e extra shingles, their
        similarity is at least (c - m) / (c + e). Each text may use half of the resulting slack.
        """
        hashes, offsets = self.shingle_sets(texts)
        text_sets = (hashes[start:stop] for start, stop in pairwise(offsets))
        core_sets = [np.frombuffer(core, np.uint64) for core in cores]
        n_core = np.array([len(core_set) for core_set in core_sets])
        n_common = np.array(
            [len(np.intersect1d(*pair, True)) for pair in zip(text_sets, core_sets)]
        )
        slack_used = n_core - n_common + self.threshold * (np.diff(offsets) - n_common)
        return 2 * slack_used + ROUNDING_MARGIN < (1 - self.threshold) * n_core


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of each set's minimum under each of ``N_HASHES`` permutations."""
    elements = (hashes >> 32).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(elements)
    min_hashes = [
        np.minimum.reduceat(np.multiply(elements, factor, out=permuted), offsets[:-1])
        for factor in PERMUTATIONS.astype(np.uint32)
    ]
    return np.column_stack(min_hashes).astype(HASH_TYPE)


def _intersection_sizes(
    hashes: np.ndarray, sizes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using bitsets over the elements in multiple sets."""
    is_shared = duplicate_mask(hashes, first_too=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns, unique_hashes = pd.factorize(hashes[is_shared])
    n_common = np.zeros(len(pairs), np.int64)
    for first_column in range(0, len(unique_hashes), SHINGLES_PER_PASS):
        in_pass = (first_column <= columns) & (
            columns < first_column + SHINGLES_PER_PASS
        )
        word_idx, bit_idx = np.divmod(columns[in_pass] - first_column, 64)
        bits = np.zeros((len(sizes), word_idx.max() + 1), np.uint64)
        np.add.at(
            bits.reshape(-1),
            rows[in_pass] * bits.shape[1] + word_idx,
            (1 << bit_idx).view(np.uint64),
        )
        batch_size = CELLS_PER_STEP // bits.shape[1]
        for start in range(0, len(pairs), batch_size):
            left, right = pairs[start : start + batch_size].T
            popcounts = np.bitwise_count(bits[left] & bits[right])
            n_common[start : start + batch_size] += popcounts.sum(
                axis=1, dtype=np.int64
            )
    return n_common

"""Shingle sets, MinHash signatures, and pairwise comparison within a bounded block of texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starweave.llm.batches import lengths_to_offsets
from starweave.llm.words import LOWER_CASE_TABLE, ngram_hashes, mix_hash64, split_words

# Signatures store only the low 16 bits of each MinHash value.
MINHASH_DTYPE = np.dtype("<u2")
# Prune a pair only if its signature matches are this many standard deviations below the threshold.
_SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no band with probability (1 - s^rows)^bands. With the
    defaults, that false negative rate is 5e-6 at the threshold and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 32
    rows: int = 4

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = split_words(texts, LOWER_CASE_TABLE)
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        ngrams = ngram_hashes(word_hashes, shingle_size).view(np.int64)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                shingle_sets.append(
                    ngram_hashes(word_hashes[start:end], shingle_size)[:1].view(
                        np.int64
                    )
                )
            else:
                sorted_ngrams = np.sort(ngrams[start : end - shingle_size + 1])
                shingle_sets.append(
                    sorted_ngrams[
                        np.concatenate(
                            [[True], sorted_ngrams[1:] != sorted_ngrams[:-1]]
                        )
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set, using multiply-add hashes modulo 2^32.

        An empty set gets an all-zero signature.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        values = np.concatenate(shingle_sets).astype(np.uint32)
        hashed = np.empty_like(values)
        min_hashes = np.zeros((len(shingle_sets), self.hashes), np.uint32)
        seeds = mix_hash64(mix_hash64(np.arange(1, self.hashes + 1, dtype=np.uint64)))
        for hash_idx, (multiplier, increment) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(values, multiplier | 1, out=hashed)
            hashed += increment
            min_hashes[non_empty, hash_idx] = np.minimum.reduceat(hashed, starts)
        return min_hashes.astype(MINHASH_DTYPE)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    def merge_labels(
        self,
        labels: np.ndarray,
        signatures: np.ndarray,
        shingle_sets: Sequence[np.ndarray],
        num_probes: int,
    ) -> np.ndarray:
        """Compare the first ``num_probes`` sets with all later ones and merge matching clusters.

        A merged cluster takes the smallest label. Pairs that already share a label are skipped, so
        n near duplicates need about n comparisons.
        """
        threshold = self.threshold_percent / 100
        std_dev = math.sqrt(self.hashes * threshold * (1 - threshold))
        min_matches = self.hashes * threshold - _SIGNATURE_MARGIN * std_dev
        labels = labels.copy()
        for probe in range(num_probes):
            candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
            match_counts = (signatures[candidates] == signatures[probe]).sum(axis=1)
            for candidate in candidates[match_counts >= min_matches]:
                if labels[candidate] != labels[probe] and self.are_similar(
                    shingle_sets[probe], shingle_sets[candidate]
                ):
                    min_label, max_label = sorted((labels[probe], labels[candidate]))
                    labels[labels == max_label] = min_label
        return labels

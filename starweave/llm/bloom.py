"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and probed on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 32 << 20

_NUM_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter with no false negatives and a 1e-6 false positive rate at 64 bits per member.

    Its size is capped at ``MAX_BYTES``; beyond that, more members only raise the false positive rate.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a materialized single-column table of well-mixed 64-bit hashes."""
        num_words = min(1 << (hashes.count() + 1023).bit_length(), MAX_BYTES // 8)

        def set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros(num_words, np.int64)
            for batch in batches:
                for probe in range(_NUM_PROBES):
                    np.bitwise_or.at(
                        words, *_probe_position(batch[0].to_numpy(), probe, num_words)
                    )
            yield pa.record_batch(
                {"word": np.flatnonzero(words), "bits": words[words != 0]}
            )

        partial_filters = hashes.toDF("hash").mapInArrow(
            set_bits, "word BIGINT, bits BIGINT"
        )
        word_indices, bits = (
            partial_filters.groupBy("word").agg(F.bit_or("bits")).toArrow().columns
        )
        words = np.zeros(num_words, np.int64)
        words[word_indices.to_numpy()] = bits.to_numpy()
        return cls(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        hashes, indices = hashes.view(np.int64), np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            word_indices, bit_masks = _probe_position(hashes, probe, len(self.words))
            hits = np.flatnonzero(self.words.take(word_indices) & bit_masks)
            hashes, indices = hashes[hits], indices[hits]
        return indices


def _probe_position(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a probe's word indices and bit masks by double hashing (Kirsch and Mitzenmacher, 2006)."""
    probe_hashes = hashes + probe * (hashes >> 32) if probe else hashes
    return probe_hashes >> 6 & num_words - 1, 1 << (probe_hashes & 63)

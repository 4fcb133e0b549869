"""Vectorized word splitting and n-gram hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starweave.llm.batches import build_binary_array, get_bytes_and_offsets

# Byte translation tables, applied before a text is split on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWER_CASE_TABLE = IDENTITY_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE_TABLE
)

# Two odd constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts as one flat array. Text ``i`` starts at offset ``bounds[i]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Each distinct word is hashed only once."""
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return distinct_hashes[encoded.indices.to_numpy()]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.values))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(
    texts: pa.Array, translation_table: bytes = IDENTITY_TABLE
) -> TokenizedTexts:
    """Split texts on ASCII whitespace (bytes 0x09 to 0x0D and 0x20). Texts must not be null."""
    data, offsets = get_bytes_and_offsets(texts)
    translated = build_binary_array(
        data.tobytes().translate(translation_table), offsets
    )
    word_lists = pc.ascii_split_whitespace(translated.view(pa.large_string()))
    words = word_lists.values.view(pa.large_binary())
    list_offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces empty strings, which are dropped.
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    empty_idx = np.flatnonzero(~is_non_empty)
    return TokenizedTexts(
        words.filter(is_non_empty) if len(empty_idx) else words,
        list_offsets - np.searchsorted(empty_idx, list_offsets),
    )


def word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each word of :func:`split_words`, given the raw text bytes."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_boundary = np.concatenate([[True], is_whitespace])
    after_boundary[offsets] = True
    return np.flatnonzero(after_boundary[:-1] & ~is_whitespace)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each input bit across the output."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, including those that cross text boundaries."""
    padded = np.concatenate([word_hashes, np.zeros(ngram_size - 1, np.uint64)])
    ngrams = word_hashes.copy()
    for shift in range(1, ngram_size):
        ngrams *= _GOLDEN_GAMMA
        ngrams += padded[shift : shift + len(word_hashes)]
    return mix_hash64(ngrams)


def span_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each span of words. Equal spans get equal hashes, but only within a single call."""
    powers = np.cumprod(np.full(len(word_hashes), _GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts]

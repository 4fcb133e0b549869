"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from starweave.llm.batches import (
    ddl_to_arrow_schema,
    build_binary_array,
    build_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_text_batches,
)
from starweave.llm.tables import select_id_and_text

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 64
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.array(
    [
        (
            0x100 + _NON_PRINTABLE_BYTES.index(byte)
            if byte in _NON_PRINTABLE_BYTES
            else byte
        )
        for byte in range(256)
    ],
    "<u2",
)
# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF
# ASCII punctuation, excluding the characters used in special token names.
_PUNCTUATION = '!"#$%&()*+,-.:;=?@'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_pieces(
    docs_df: DataFrame,
    max_length: int,
    tokenizer_path: str | None = None,
    separator_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split after every ``max_length`` ids.

    Each piece has its ``start`` offset in the document, its ``length``, the document's total
    ``doc_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers. A document that fits
    is never split. A null or empty text yields only the separator. Every row is tokenized,
    including duplicates and rows with a null id, and other columns are not read. The tokenizer
    file is read on the driver and shipped with the tasks.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    cache_by_word = _supports_word_caching(json.loads(tokenizer_json))
    schema = ddl_to_arrow_schema(PIECES_SCHEMA)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json, cache_by_word)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id).astype(ID_TYPE, copy=False)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_length)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            ) * max_length
            lengths = np.minimum(token_counts[doc_idx] - starts, max_length)
            packed_ids = build_binary_array(
                ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                starts,
                lengths,
                token_counts[doc_idx],
                packed_ids,
            ]
            yield pa.record_batch(columns, schema=schema)

    return select_id_and_text(docs_df, id_col, text_col).mapInArrow(
        tokenize, PIECES_SCHEMA
    )


def _supports_word_caching(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer splits text wherever :func:`_find_safe_split_points` does."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    split_pattern = re.compile(rf"[\s{re.escape(_PUNCTUATION)}]")
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or split_pattern.search(token["content"])
            for token in tokenizer_config.get("added_tokens", [])
        )
    )


def _gap_id(tokenizer: Tokenizer) -> int | None:
    """Return the separator byte's token id if the model tokenizes each side of it independently."""
    model = tokenizer.model
    separator = chr(_BYTE_TO_UNICODE[_SEPARATOR_BYTE])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not isinstance(model, BPE) or any(
        getattr(model, option) for option in unsupported_options
    ):
        return None
    is_never_merged = [
        token for token in tokenizer.get_vocab() if separator in token
    ] == [separator]
    return model.token_to_id(separator) if is_never_merged else None


class CachingEncoder:
    """Produces the same ids as the tokenizer, caching them to avoid re-encoding repeated words."""

    def __init__(self, tokenizer_json: str, cache_by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = cache_by_word
        self._gap_id = _gap_id(self._tokenizer) if cache_by_word else None
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = build_binary_array(data, split_points).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        # index_in builds a hash table on every call, so build it on the chunks, not the larger cache.
        chunk_idx = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(chunks), -1)
        cache_idx[chunk_idx[chunk_idx >= 0]] = np.flatnonzero(chunk_idx >= 0)
        cache_misses = chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of(cache_misses)]
        )
        return self._known_ids.take(cache_idx)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks. Single words skip pre-tokenization, which dominates the tokenizer's cost."""
        matches = pc.match_substring_regex(
            chunks.view(pa.large_string()), _SINGLE_WORD_PATTERN
        )
        is_word = matches.to_numpy(zero_copy_only=False) & (self._gap_id is not None)
        texts = (
            chunk.decode(errors="replace")
            for chunk in chunks.filter(~is_word).to_pylist()
        )
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        non_word_ids = pa.array(encoded, self._known_ids.type)
        if not is_word.any():
            return non_word_ids
        indices = (
            np.where(
                is_word, len(non_word_ids) + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays(
            [non_word_ids, self._ids_of_words(chunks.filter(is_word))]
        ).take(indices)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per model call, terminating each with the separator byte."""
        data, offsets = get_bytes_and_offsets(words)
        byte_level_text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        batch_starts = (offsets[:-1] + np.arange(len(words)))[
            ::_WORDS_PER_BATCH
        ].tolist()
        batches = (
            byte_level_text[start:end]
            for start, end in pairwise([*batch_starts, len(byte_level_text)])
        )
        tokens = chain.from_iterable(map(self._model.tokenize, batches))
        ids = np.fromiter(map(attrgetter("id"), tokens), np.uint32)
        separator_idx = np.flatnonzero(ids == self._gap_id)
        return build_list_array(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(separator_idx))),
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions at which byte-level tokenizers always split.

    These are before whitespace that follows a visible character, between such a newline and a
    letter, and between a letter and punctuation. Only characters that can be classified directly
    from their bytes are considered.
    """
    lowercased = data | 0x20
    after_letter = np.zeros(len(data) + 1, bool)
    after_letter[1:] = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    after_visible = np.zeros(len(data) + 1, bool)
    after_visible[1:] = (data > 0x20) & (data < 0x7F)
    after_visible[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    line_start = np.zeros(len(data) + 1, bool)
    line_start[1:-1] = after_visible[:-2] & (data[:-1] == ord("\n")) & after_letter[2:]
    after_letter[:-1] &= _IS_PUNCTUATION[data]
    after_visible[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    return after_letter | after_visible | line_start

"""Encode and decode documents with a SentencePiece BPE model.

Token ids are computed by ``merge_agenda``. The sentencepiece library normalizes the texts, decodes
ids, and re-encodes every Arrow batch as a cross-check, so a mismatch fails the job before it can
reach a training set. No shuffle is needed. The model file is read on the driver and shipped with
the tasks. Ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starweave.llm.batches import (
    ddl_to_arrow_schema,
    build_binary_array,
    slice_text_batches,
)
from starweave.llm.merge_agenda import BPEMergeEncoder
from starweave.llm.tables import select_id_and_text

ID_TYPE = np.dtype("<i4")
ENCODED_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, ids BINARY"

_SLICE_BYTES = 2 << 20


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(
    docs_df: DataFrame,
    model_path: str | None = None,
    with_markers: bool = True,
    with_decoded: bool = False,
    verify: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each row as ``doc_id, n_tokens, ids``, optionally with the ``decoded`` text.

    ``with_markers`` adds the BOS and EOS ids; a null or empty text yields only those. Texts are
    never truncated, and invalid UTF-8 bytes are treated as U+FFFD. Every row is encoded, including
    duplicates and rows with a null id. Empty input returns no rows, and other columns are not read.

    With ``verify``, the task raises ``ValueError`` if the ids differ from the library's, as they
    would for a unigram model or user-defined symbols. Verification accounts for half of the work.
    """
    model_proto = _read_model(model_path)
    schema = f"{ENCODED_SCHEMA}, decoded STRING" if with_decoded else ENCODED_SCHEMA
    arrow_schema = ddl_to_arrow_schema(schema)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            codec = _get_cached_codec(model_proto)
            ids, offsets = codec.encode(batch["text"], verify)
            if with_markers:
                ids, offsets = codec.with_markers(ids, offsets)
            packed_ids = build_binary_array(
                ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize
            )
            decoded = [codec.decode(packed_ids)] if with_decoded else []
            columns = [batch["doc_id"], np.diff(offsets), packed_ids, *decoded]
            yield pa.record_batch(columns, schema=arrow_schema)

    return select_id_and_text(docs_df, id_col, text_col).mapInArrow(encode, schema)


def decode_documents(
    encoded_df: DataFrame, model_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's ids into a ``text`` column, replacing any existing one.

    BOS and EOS ids are dropped. Null ids decode to null, and an out-of-vocabulary id raises the
    library's error in the task.
    """
    model_proto = _read_model(model_path)

    def decode(packed_ids: pa.Array) -> pa.Array:
        return _get_cached_codec(model_proto).decode(packed_ids)

    return encoded_df.withColumn("text", F.arrow_udf(decode, "STRING")(ids_col))


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays of texts with one SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model_proto)

    @functools.cached_property
    def agenda(self) -> BPEMergeEncoder:
        return BPEMergeEncoder(self.library)

    def encode(self, texts: pa.Array, verify: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized = pa.array(map(self.library.normalize, raw_texts), pa.large_binary())
        ids, offsets = self.agenda.encode(normalized)
        if verify:
            expected = self.library.encode_as_numpy(raw_texts, num_threads=1)
            for expected_ids, (start, end) in zip(
                expected, pairwise(offsets), strict=True
            ):
                if not np.array_equal(ids[start:end], expected_ids):
                    raise ValueError("the merged ids differ from those of the library")
        return ids, offsets

    def with_markers(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        marker_ids = self.library.bos_id(), self.library.eos_id()
        if min(marker_ids) < 0:
            raise ValueError("the model has no begin or no end id")
        ids_with_markers = np.insert(
            ids, offsets.repeat(2)[1:-1], np.tile(marker_ids, len(offsets) - 1)
        )
        return ids_with_markers, offsets + 2 * np.arange(len(offsets))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        def decode_row(ids: bytes | None) -> str | None:
            return (
                None
                if ids is None
                else self.library.decode(np.frombuffer(ids, ID_TYPE))
            )

        return pa.array(map(decode_row, packed_ids.to_pylist()), pa.string())


def _read_model(model_path: str | None) -> bytes:
    return Path(model_path or default_model_path()).read_bytes()


@functools.lru_cache(maxsize=1)
def _get_cached_codec(model_proto: bytes) -> SentencePieceCodec:
    """Return the model's codec, cached across tasks on the same Python worker."""
    return SentencePieceCodec(model_proto)

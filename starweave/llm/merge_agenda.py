"""Priority-queue byte-pair encoding (BPE) for SentencePiece BPE vocabularies.

A text starts as one symbol per character, with byte fallback for out-of-vocabulary characters.
Every adjacent pair of symbols that forms a vocabulary piece is queued as a merge candidate. The
highest-scoring pair is merged first, leftmost on ties, and the new symbol's pairs are then queued.

A merge cannot cross a character boundary if the bytes on either side are never adjacent in any
piece. Texts are split at all such boundaries, and each distinct chunk is encoded independently.
"""

from __future__ import annotations

import sys
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starweave.llm.batches import (
    build_binary_array,
    build_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from starweave.llm.words import mix_hash64

# For chunks up to this many bytes, a linear scan for the best merge is cheaper than a heap.
SHORT_CHUNK_LENGTH = 96

_REMOVED = -1
_NO_MERGE_RANK = 2**30
_SLOT_BITS = 20
_SLOT_COLLISION = -2


class BPEMergeEncoder:
    """Encodes normalized texts using the pieces and scores of a model with byte fallback."""

    def __init__(
        self, model: SentencePieceProcessor, short_chunk: int = SHORT_CHUNK_LENGTH
    ) -> None:
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("the model has no byte fallback")
        reserved_checks = model.is_byte, model.is_control, model.is_unknown
        piece_ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(model.vocab_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._short_chunk = short_chunk
        self._byte_ids = np.array(byte_ids)
        # End-of-chunk sentinel; never part of a merge.
        self._end = model.vocab_size()
        self._character_ids = np.full(sys.maxunicode + 1, _REMOVED, np.int32)
        self._binds = np.zeros((256, 256), bool)
        self._binds[:, 0x80:0xC0] = True
        for piece, piece_id in piece_ids.items():
            piece_bytes = list(piece.encode())
            self._binds[piece_bytes[:-1], piece_bytes[1:]] = True
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id

        scores = np.array([model.get_score(piece_id) for piece_id in range(self._end)])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._merges = {
            piece_ids[piece[:split]] << 32
            | piece_ids[piece[split:]]: (ranks[piece_id], piece_id)
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        merge_table = sorted((pair, *merge) for pair, merge in self._merges.items())
        self._pairs, self._turns, self._merged = np.array(
            [*merge_table, (2**62, _NO_MERGE_RANK, _REMOVED)]
        ).T.copy()
        slots = _hash_slot(self._pairs)
        self._row_in_slot = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._row_in_slot[slots] = np.arange(len(slots))
        self._row_in_slot[np.flatnonzero(np.bincount(slots) > 1)] = _SLOT_COLLISION

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._binds.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = build_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(chunks)
        symbols = np.insert(self._first_symbols(data), offsets[1:], self._end)
        symbols = symbols[symbols != _REMOVED]
        bounds = np.append(0, np.flatnonzero(symbols == self._end) + 1)
        sizes = np.diff(bounds)
        is_short = np.diff(offsets) <= self._short_chunk
        self._merge_side_by_side(
            symbols, np.flatnonzero(is_short.repeat(sizes)), sizes[is_short]
        )
        for chunk_idx in np.flatnonzero(~is_short):
            chunk_slice = slice(*bounds[chunk_idx : chunk_idx + 2])
            symbols[chunk_slice] = self._merge_on_a_heap(symbols[chunk_slice].tolist())
        is_token = (symbols != _REMOVED) & (symbols != self._end)
        return build_list_array(
            symbols[is_token].astype(np.int32), lengths_to_offsets(is_token)[bounds]
        )

    def _first_symbols(self, data: np.ndarray) -> np.ndarray:
        """Return the initial symbol for each byte.

        An in-vocabulary character gets its piece id on the first byte and ``_REMOVED`` on any
        continuation bytes. Other characters get one byte-fallback id per byte.
        """
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_char_start = data & 0xC0 != 0x80
        char_ids = self._character_ids[code_points][np.cumsum(is_char_start) - 1]
        char_symbols = np.where(is_char_start, char_ids, _REMOVED)
        return np.where(char_ids == _REMOVED, self._byte_ids[data], char_symbols)

    def _merge_side_by_side(
        self, symbols: np.ndarray, active: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Run vectorized BPE in place, applying the best merge of every unfinished chunk per step.

        ``active`` holds the positions of those chunks' symbols, and ``sizes`` their symbol counts.
        """
        merge_rows = self._entries(symbols, np.roll(symbols, -1))
        while len(sizes):
            priorities = self._turns[merge_rows[active]] << 32 | np.arange(len(active))
            best = np.minimum.reduceat(priorities, lengths_to_offsets(sizes)[:-1])
            has_merge = best >> 32 < _NO_MERGE_RANK
            best_idx = best[has_merge] & 0xFFFFFFFF
            prev_pos, left, right, next_pos = (
                active[best_idx + offset] for offset in (-1, 0, 1, 2)
            )
            symbols[left], symbols[right] = self._merged[merge_rows[left]], _REMOVED
            merge_rows[prev_pos] = self._entries(symbols[prev_pos], symbols[left])
            merge_rows[left] = self._entries(symbols[left], symbols[next_pos])
            active, sizes = (
                active[has_merge.repeat(sizes) & (symbols[active] != _REMOVED)],
                sizes[has_merge] - 1,
            )

    def _entries(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up each pair's row in the merge table, or -1 (the sentinel row) if it has no merge."""
        pairs = left_ids << 32 | right_ids
        rows = self._row_in_slot.take(_hash_slot(pairs))
        collisions = np.flatnonzero(rows == _SLOT_COLLISION)
        rows[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(self._pairs[rows] == pairs, rows, -1)

    def _merge_on_a_heap(self, symbols: list[int]) -> list[int]:
        """Run BPE on a single chunk of any length using a heap, in O(n log n) time."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair_key(left: int) -> int:
            return symbols[left] << 32 | symbols[next_pos[left]]

        def push_candidate(left: int) -> None:
            if left >= 0 and (pair := get_pair_key(left)) in self._merges:
                rank, merged_id = self._merges[pair]
                heappush(heap, (rank, left, pair, merged_id))

        for left in range(len(symbols) - 1):
            push_candidate(left)
        while heap:
            _, left, pair, merged_id = heappop(heap)
            # Skip stale entries, where another merge has already consumed either symbol.
            if get_pair_key(left) == pair:
                right = next_pos[left]
                symbols[left], symbols[right] = merged_id, _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols


def _hash_slot(pairs: np.ndarray) -> np.ndarray:
    return (mix_hash64(pairs.view(np.uint64)) >> 64 - _SLOT_BITS).view(np.int64)

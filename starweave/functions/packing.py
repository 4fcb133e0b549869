"""Compact, lossless binary encoding for lists of cells, each a 64-bit code and a double.

Each list is stored as byte planes: the first byte of every cell, then the second, and so on. For
codes and star ratings most planes are all zeros. Those are omitted, and a bitmask header records
which planes are present.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_HEADER_BYTES = 2
# Subtracting this bit pattern zeroes the most significant byte of doubles from 0.5 to 32,767.
_HALF_BIT_PATTERN = np.float64(0.5).view(np.int64)


def pack_cells(codes: Column | str, values: Column | str) -> Column:
    """Encode two equal-length, null-free arrays as a single binary value."""

    @F.arrow_udf("binary")
    def pack(codes: pa.Array, values: pa.Array) -> pa.Array:
        cell_counts = pc.list_value_length(codes).to_numpy().astype(np.int64)
        return pack_cell_arrays(
            cell_counts, codes.flatten().to_numpy(), values.flatten().to_numpy()
        )

    return pack(codes, values)


def pack_cell_arrays(
    cell_counts: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Encode flattened codes and values as one binary value per list. Inverse of ``unpack_cells``."""
    words = np.column_stack([codes, values.view(np.int64) - _HALF_BIT_PATTERN])
    set_bits = np.zeros((len(cell_counts), 2), np.int64)
    set_bits[cell_counts > 0] = np.bitwise_or.reduceat(
        words, _start_offsets(cell_counts)[cell_counts > 0]
    )
    plane_mask = set_bits.view(np.uint8) != 0
    # Always store at least one plane so that the cell count can be derived from the byte length.
    plane_mask[:, 0] = True
    byte_lengths = _HEADER_BYTES + cell_counts * plane_mask.sum(axis=1)
    packed = np.empty(byte_lengths.sum(), np.uint8)
    packed[_header_indices(byte_lengths)] = np.packbits(plane_mask, axis=1)
    for plane, cell_mask, byte_offsets in _iter_byte_planes(
        byte_lengths, cell_counts, plane_mask
    ):
        packed[byte_offsets] = words.view(np.uint8)[:, plane][cell_mask]
    return to_binary(byte_lengths, packed)


def unpack_cells(packed_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed lists into per-list cell counts and flattened codes and values."""
    byte_lengths, packed = from_binary(packed_lists)
    plane_mask = np.unpackbits(packed[_header_indices(byte_lengths)], axis=1).astype(
        bool
    )
    cell_counts = (byte_lengths - _HEADER_BYTES) // plane_mask.sum(axis=1)
    words = np.zeros((cell_counts.sum(), 2), np.int64)
    for plane, cell_mask, byte_offsets in _iter_byte_planes(
        byte_lengths, cell_counts, plane_mask
    ):
        words.view(np.uint8)[:, plane][cell_mask] = packed[byte_offsets]
    return (
        cell_counts,
        words[:, 0].copy(),
        (words[:, 1] + _HALF_BIT_PATTERN).view(np.float64),
    )


def to_binary(byte_lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """Split the bytes of ``data`` into Arrow binary values of the given lengths."""
    offsets = np.append(0, byte_lengths.cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_lengths), buffers)


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each binary value and the concatenated bytes of all values."""
    byte_lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    return byte_lengths, np.frombuffer(b"".join(values.to_pylist()), np.uint8)


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths.cumsum() - lengths


def _header_indices(byte_lengths: np.ndarray) -> np.ndarray:
    return _start_offsets(byte_lengths)[:, None] + np.arange(_HEADER_BYTES)


def _iter_byte_planes(
    byte_lengths: np.ndarray, cell_counts: np.ndarray, plane_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each stored plane's index, a mask of its cells and their offsets in the packed buffer."""
    strides = cell_counts.repeat(cell_counts)
    shifts = _start_offsets(byte_lengths) + _HEADER_BYTES - _start_offsets(cell_counts)
    byte_offsets = np.arange(len(strides)) + shifts.repeat(cell_counts)
    for plane in np.flatnonzero(plane_mask.any(axis=0)):
        cell_mask = plane_mask[:, plane].repeat(cell_counts)
        yield plane, cell_mask, byte_offsets[cell_mask]
        byte_offsets += strides * cell_mask

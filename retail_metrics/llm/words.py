"""Splitting and hashing words of whole Arrow string columns with numpy.

Words are runs of bytes other than ASCII white space. A word's hash is a
polynomial over random byte codes, read off one running sum over the buffer,
so the cost is a few vector operations per byte and none per word. Memory
follows the longest text: batches are worked on in slices of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 1 << 22
SLICE_BYTES, SLICE_ROWS = 1 << 19, 1024
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_CODES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, kind: str = "up") -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse modulo 2**64."""
    if len(_POWERS[kind]) < n:
        factor = np.full(max(n, SLICE_BYTES), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        factor[0] = 1
        _POWERS[kind] = np.multiply.accumulate(factor)
    return _POWERS[kind][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range ``codes[start:end]``; equal content gives equal hashes."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(codes) + 1, "down")[starts])


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PORTION_BYTES``, which bounds what a task holds at once."""
    for batch in batches:
        rows = max(1, batch.num_rows * PORTION_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def text_slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts, at most ``SLICE_ROWS`` and about ``SLICE_BYTES``."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, min(first + SLICE_ROWS, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@dataclass
class Words:
    """Words of several texts: text i has the words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and word offsets per text."""
    space = SPACE[data]
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = ~space[edges]
    ends[edges - 1] = ~space[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of a batch of texts; ``lower`` hashes A-Z as a-z."""
    parts, at, count = [], 0, 0
    for _, _, piece, piece_offsets in text_slices(data, offsets):
        starts, ends, bounds = word_bounds(piece, piece_offsets)
        hashes = range_hashes((_LOWER_CODES if lower else _CODES)[piece], starts, ends)
        parts.append((hashes, starts + at, ends + at, bounds[1:] + count))
        at += len(piece)
        count += len(starts)
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(1, np.int64))
    hashes, starts, ends, bounds = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.concatenate([[0], bounds]))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, text borders ignored."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes, starts, starts + size)

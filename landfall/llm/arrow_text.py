"""Text columns of Arrow batches as byte arrays, for operators that work on bytes or words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offset where each row starts (and the last one ends). Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    sizes = column.buffers()
    offsets = np.frombuffer(sizes[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(sizes[2], np.uint8) if sizes[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that arrays of a value per byte stay small.

    A text longer than the limit comes alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes, cut where rows end.

    ``is_word`` says for each byte value whether words hold it. Returns where
    words start, where they end, and the number of the first word of each row
    (with the number of all words at the end).
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1]
    begins[first] = inside[first]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0]
    ends[last] |= inside[last - 1]
    starts = np.flatnonzero(begins[:-1])
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


_RANDOM = np.random.default_rng(7)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of a sequence; equal spans have equal hashes wherever they stand.

    ``values`` are bytes or 64-bit hashes of words.
    """
    terms = _BYTE_VALUE[values] if values.dtype == np.uint8 else mixed(values)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms * _powers(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))

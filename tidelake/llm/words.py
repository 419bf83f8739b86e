"""Finding and hashing words in Arrow text columns, vectorised.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
Hashes are 64-bit and depend on the word's bytes only, so every task of a job,
and every job, gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPAN = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SPAN + 1), _powers(_INVERSE, _SPAN + 1)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return (_UP, _DOWN) if n <= _SPAN else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair; equal ranges hash alike."""
    up, down = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts: text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offsets that divide them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]: offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = WHITE_SPACE, longest: int | None = None) -> Words:
    """Find and hash the words of a string array.

    ``lower`` folds A-Z to a-z, ``breaks`` says which bytes divide words, and
    ``longest`` makes the hash one of the word's first bytes only.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    closing = np.append(filled[1:], len(data)) - 1
    last[closing] = inside[closing]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    table, i = (_BYTES_LOWER if lower else _BYTES), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SPAN, "right")))
        a, b = starts[i], ends[j - 1]
        stops = ends[i:j] if longest is None else np.minimum(ends[i:j], starts[i:j] + longest)
        hashes[i:j] = range_hashes(table[data[a:b]], starts[i:j] - a, stops - a)
        i = j
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece hold about ``max_bytes``; no text is cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            yield batch.slice(a, b - a)

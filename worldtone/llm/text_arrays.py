"""Arrow text columns as NumPy arrays: bytes of many texts at once, their words, and hashes of any span.

Tasks get Arrow batches of whole texts. These helpers look at a few megabytes of text at a
time, so memory stays bounded for very long texts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are looked at together.
BLOCK = 1 << 20

_CODES = np.arange(256)
#: ASCII capitals lower-cased; every other byte as it is.
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Bytes of words: ASCII letters and digits, and all bytes of other characters.
IN_WORD = np.array([chr(c).isalnum() or c >= 128 for c in range(128)] + [True] * 128)

_BASE = 0x9E3779B97F4A7C15


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; nulls are empty. Text i is ``bytes[offsets[i]:offsets[i + 1]]``."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows of up to ``size`` bytes together.

    A longer row comes alone, in several blocks that end behind a byte outside words.
    """
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[end])
        while hi - lo > size:
            gaps = np.flatnonzero(~IN_WORD[data[lo:lo + size]])
            cut = lo + (int(gaps[-1]) + 1 if len(gaps) else size)
            yield row, data[lo:cut], np.array([0, cut - lo])
            lo = cut
        yield row, data[lo:hi], offsets[row:end + 1] - lo if end > row + 1 else np.array([0, hi - lo])
        row = end


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with up to ``size`` bytes of ``column`` each; a longer text comes alone.

    After each batch, memory that Arrow holds in reserve is given back, as several workers share an executor.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + size, "right")))
            yield batch.slice(row, end - row)
            row = end
        pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


class SpanHashes:
    """64-bit hashes of any spans of ``data``: equal bytes give equal hashes, wherever they lie.

    With ``fold``, A-Z count as a-z. Different seeds give independent hashes.
    """

    def __init__(self, data: np.ndarray, seed: int = 0, fold: bool = False):
        codes = np.random.default_rng(seed).integers(1, 1 << 64, 256, np.uint64)
        codes = codes[LOWER] if fold else codes
        powers, self.inverse = _powers(max(BLOCK + 4096, 1 << int(len(data) + 1).bit_length() if len(data) > BLOCK else 0))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, words before each row and in all) of the words of a block; none crosses rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IN_WORD[data]
    joined = inside[:-1] & inside[1:]  # byte i and i + 1 are of one word
    edges = offsets[1:-1]
    joined[edges[(edges > 0) & (edges < len(data))] - 1] = False
    starts, ends = inside[:-1].copy(), inside[:-1] & ~joined
    starts[1:] &= ~joined[:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all lower-cased words, offsets of each row's words)."""
    data, offsets = utf8(column)
    found, counts = [np.zeros(0, np.uint64)], np.zeros(len(column), np.int64)
    for row, part, at in blocks(data, offsets):
        starts, ends, before = word_spans(part, at)
        found.append(SpanHashes(part, fold=True).of(starts, ends))
        counts[row:row + len(at) - 1] += np.diff(before)
    return np.concatenate(found), np.concatenate([[0], np.cumsum(counts)])


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of each row's runs of ``size`` words; a shorter row with words is one shingle."""
    counts = np.diff(offsets)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(offsets[:-1] - at[:-1], made) + np.arange(at[-1])
    last = np.repeat(offsets[1:], made)
    hashes = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = first + k
        hashes = mix(hashes * np.uint64(_BASE) + np.where(word < last, words[np.minimum(word, len(words) - 1)], np.uint64(k)) if len(words) else hashes)
    return hashes, at


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order (by sorting, which is faster here than ``np.unique``'s hashing)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of each row's elements (the first axis); 0 for empty rows."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0)
    return out

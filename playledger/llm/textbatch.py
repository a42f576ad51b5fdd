"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy over the UTF-8 bytes.

Two spans get the same hash when their (lower-cased) bytes are equal; that different spans of a corpus
share one is as unlikely as for any other 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_LOW = 16

_any = np.random.default_rng(7)
_BASE = 0x9E3779B97F4A7C15
_BYTE = _any.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK)
_INVERSE = pow(_BASE, -1, 2**64)
_DOWN = _powers(_INVERSE, 1 << _LOW)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of ASCII letters and digits and of anything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and where each text starts and the last one ends; null counts as empty."""
    texts = pc.fill_null(texts, "")
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``limit`` bytes of text; a longer text is a slice of its own."""
    at = text_bytes(batch.column(column))[1]
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A hash of the bytes from each start to its end; the spans are in order and don't overlap."""
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2], edges[1::2] = starts, ends
    sums, carry = np.empty(len(edges), np.uint64), np.uint64(0)
    table = _BYTE[LOWER] if lower else _BYTE
    done = 0
    for block in range(0, len(data) + 1, _BLOCK):
        part = table[data[block : block + _BLOCK]] * _UP[: len(data[block : block + _BLOCK])]
        part *= np.uint64(pow(_BASE, block, 2**64))
        total = np.empty(len(part) + 1, np.uint64)
        total[0] = carry
        np.cumsum(part, out=total[1:])
        total[1:] += carry
        upto = int(np.searchsorted(edges, block + len(part), "right"))
        sums[done:upto] = total[edges[done:upto] - block]
        done, carry = upto, total[-1]
    high = _powers(pow(_INVERSE, 1 << _LOW, 2**64), (len(data) >> _LOW) + 1)
    h = (sums[1::2] - sums[::2]) * _DOWN[starts & ((1 << _LOW) - 1)] * high[starts >> _LOW]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text and in all; words end with their text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = ~inside
    last[0] = False
    last[1:] &= inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined = borders[inside[borders] & inside[borders - 1]]
    first[joined] = last[joined] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def words(texts: pa.Array, letters: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of all texts in order, and where each text's words start and the last end."""
    data, offsets = text_bytes(texts)
    starts, ends, at = word_spans(data, offsets, letters)
    return span_hashes(data, starts, ends), at


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, also across texts; the caller drops those."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    size = len(hashes) - n + 1
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9FB21C651E98DF25) + hashes[k : k + size]
        out ^= out >> np.uint64(29)
    return mix(out)


def windows(at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping runs of words: for each, its text, and where it starts and ends among all words.

    A window has up to ``2 * step`` words and starts ``step`` words after the one before, so any ``step``
    consecutive words of a text lie within one window. Texts without words have none.
    """
    n = np.diff(at)
    many = np.where(n > 0, np.maximum(-(-n // step) - 1, 1), 0)
    text = np.repeat(np.arange(len(n)), many)
    start = at[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
    return text, start, np.minimum(start + 2 * step, at[text + 1])

"""Texts as flat byte arrays, and word and shingle hashes computed over them.

Arrow hands a batch of texts over as one UTF-8 buffer with offsets, which
numpy reads without making a Python string for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at once; the 64-bit temporaries take about forty times as much.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def utf8_arrays(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes together; a longer text stands alone."""
    low, n = 0, len(starts) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + limit, "right")) - 1)
        yield low, min(high, n)
        low = min(high, n)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a column ``text`` into ones of about two megabytes, so that what is made of each stays small."""
    for batch in batches:
        _, starts = utf8_arrays(batch["text"])
        for low, high in slices(starts, 2 * SLICE_BYTES):
            yield batch.slice(low, high - low)
    pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in reading order, and where each text's words start.

    A word is a run of bytes other than ASCII white space; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(first), np.uint64)
    powers = np.cumprod(np.full(int((last - first).max(initial=1)), _BASE, np.uint64))
    step = SLICE_BYTES // 8
    for low in range(0, len(first), step):
        begin, length = first[low : low + step], (last - first)[low : low + step]
        at = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(at, length)
        values = _BYTE_VALUES[_LOWER[data[place + np.repeat(begin, length)]]] * powers[place]
        hashes[low : low + step] = np.add.reduceat(values, at)
    return mix(hashes), np.searchsorted(first, starts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for short arrays several times as fast as ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _joined(hashes: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    h = np.full(len(at), count, np.uint64)
    for k in range(count):
        h = mix(h * _BASE + hashes[at + k])
    return h


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer words than a shingle has one shingle, its whole word
    sequence; a text without words has none.
    """
    for low, high in slices(starts):
        begin = starts[low]
        hashes, bounds = word_hashes(data[begin : starts[high]], starts[low : high + 1] - begin)
        runs = _joined(hashes, np.arange(max(0, len(hashes) - words + 1)), words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield distinct(runs[a : b - words + 1])
            elif b > a:
                yield _joined(hashes, np.array([a]), int(b - a))
            else:
                yield np.zeros(0, np.uint64)

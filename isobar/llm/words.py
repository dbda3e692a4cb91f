"""Hashes of words and word shingles for whole Arrow columns of text.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``, with A-Z
lower-cased.  A word's hash is a polynomial over random values of its bytes,
taken from running sums, so a column is hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
WINDOW_BYTES = 1 << 16
# Text handed to numpy at once; one longer text is still taken whole.
CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTE_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        factors = np.full(max(n, WINDOW_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(factors)
    return table[:n]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word as an offset (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SEPARATORS[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + WINDOW_BYTES, "right")))
        part = _BYTE_VALUES[data[first : ends[j - 1]]] * _power_table(_BASE, int(ends[j - 1] - first))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        inverse = _power_table(_BASE_INVERSE, len(part))
        hashes[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * inverse[starts[i:j] - first]
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words per text, in order, with offsets per text.

    A text of one to four words gives one hash of its whole sequence.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled[: len(words) - k] = rolled[: len(words) - k] * _SHINGLE_BASE + words[k:]
    full = np.repeat(counts >= SHINGLE_WORDS, counts)
    last = offsets[1:][counts >= SHINGLE_WORDS, None] - np.arange(1, SHINGLE_WORDS)
    full[last.ravel()] = False
    shingles = np.empty(out_offsets[-1], np.uint64)
    whole = np.repeat(counts >= SHINGLE_WORDS, sizes)
    shingles[whole] = rolled[full]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        value = np.uint64(counts[i])
        for word in words[offsets[i] : offsets[i + 1]]:
            value = np.uint64((int(value) * int(_SHINGLE_BASE) + int(word)) & 0xFFFFFFFFFFFFFFFF)
        shingles[out_offsets[i]] = value
    return mix(shingles), out_offsets


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values of an array."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    shingles, offsets = shingle_hashes(*word_hashes(texts))
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield distinct(shingles[start:end])


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end

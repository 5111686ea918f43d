"""Five-word shingles of whole texts as 64-bit hashes, computed on byte buffers.

Words are maximal runs of characters other than ASCII white space, with A-Z
lower-cased.  Everything here works on one Arrow string array at a time, so a
task holds the bytes of one batch and never a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5

# Odd multiplier of the polynomial word hash; its powers wrap modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 8 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One random 64-bit value for each byte value, from a fixed seed.
_BYTE_VALUE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows (null: no bytes)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, most: int = _BLOCK_BYTES):
    """Slices of ``texts`` of about ``most`` bytes; a longer text is a slice of its own."""
    texts = texts.fill_null("")
    sizes = np.cumsum(_sizes(texts))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def _sizes(texts: pa.Array) -> np.ndarray:
    raw = texts.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    return np.diff(offsets)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and the row boundaries in that array."""
    inside = ~_SPACE[raw]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    # A word's hash is the sum of its bytes' values times powers of the base,
    # counted from the word's own start; a power is looked up, not computed.
    place = np.arange(len(raw), dtype=np.int64)
    begin = np.maximum.accumulate(np.where(inside & ~before, place, 0))
    place -= begin
    powers = _powers(int(place[inside].max()) + 1)
    values = _BYTE_VALUE[_FOLD[raw]] * powers[np.where(inside, place, 0)]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts)), bounds


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, repeats included, and the row boundaries.

    A row of 1 to ``k - 1`` words gives one shingle of all its words; a row
    without words gives none.
    """
    n = np.diff(bounds)
    counts = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    out = np.cumsum(np.concatenate([[0], counts]))
    where = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    room = np.repeat(bounds[1:], counts) - where
    value = np.zeros(len(where), np.uint64)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    for i in range(k):
        here = padded[where + i] if i == 0 else np.where(room > i, padded[where + i], np.uint64(i))
        value = (value ^ here) * np.uint64(0x2545F4914F6CDD1D) + (value >> np.uint64(29))
    return mix(value), out


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending within a row, and the row boundaries."""
    words, bounds = word_hashes(*text_bytes(texts))
    hashes, bounds = shingle_hashes(words, bounds)
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(p) for p in parts], np.int64)
    return (np.concatenate(parts) if parts else hashes), np.concatenate([[0], np.cumsum(sizes)])

"""Word and shingle hashes of whole texts, computed over Arrow buffers with numpy.

A word is a run of bytes other than space and the controls 9 to 13, with A-Z in
lower case.  A shingle is a run of five words; a text of fewer words has its whole
word sequence as its one shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
BLOCK_BYTES = (1 << 20) - 1

_RNG = np.random.Generator(np.random.PCG64(20260401))
_BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_PLACE_CODE = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, per text ending at ``ends``, the word count so far."""
    space = _IS_SPACE[data]
    inside = ~space
    first = inside.copy()
    first[1:] &= space[:-1]
    last = inside.copy()
    last[:-1] &= space[1:]
    cuts = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, ends)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k:k + n] * _PLACE_CODE[k]
    return mix(total + np.uint64(size))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into blocks: first row, bytes, and where each text ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row + 1:stop + 1] - offsets[row]
        row = stop


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of every text, in order."""
    for _, data, ends in text_blocks(texts):
        if not len(data):
            yield from (np.empty(0, np.uint64) for _ in ends)
            continue
        words, upto = word_hashes(data, ends)
        start = 0
        for stop in upto:
            yield words[start:stop]
            start = stop


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of a text given by its word hashes."""
    return np.unique(gram_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words

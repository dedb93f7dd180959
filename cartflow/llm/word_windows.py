"""Hashes of words and of runs of consecutive words, for whole Arrow batches of texts at once.

Words are the maximal runs of bytes other than ASCII white space
(``[\\x20\\x09-\\x0D]``).  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns ``first[i]:first[i + 1]`` of the per-word arrays."""

    row: int            # position of the first text in the batch
    first: np.ndarray   # per text, and one past the end: index of its first word
    hashes: np.ndarray  # per word
    data: np.ndarray    # UTF-8 bytes of all texts
    start: np.ndarray   # per word: first byte in data
    end: np.ndarray     # per word: one past its last byte
    offsets: np.ndarray  # per text, and one past the end: index of its first byte

    def runs(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; runs may cross into the next text."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(length):
            total = total * _STEP + self.hashes[i:i + n]
        return mix(total)


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of a string column in chunks of about ``CHUNK_BYTES``; a null text has none.

    ``lower`` hashes A-Z as a-z.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield _chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], lower)
        at = to


def _chunk(row: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts_from = offsets[:-1][offsets[:-1] < len(data)]
    begins[texts_from] = inside[texts_from]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(row, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64), data, none, none, offsets)
    letters = np.flatnonzero(inside)
    first_letter = np.flatnonzero(begins[letters])
    size = np.diff(np.append(first_letter, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first_letter, size)
    if size.max() > len(_PLACE):  # places repeat in very long words; the block number keeps blocks apart
        factor = _PLACE[place % len(_PLACE)] + (place // len(_PLACE)).astype(np.uint64) * _STEP * np.uint64(2)
    else:
        factor = _PLACE[place]
    value = (_LOWER_VALUE if lower else _BYTE_VALUE)[data[letters]]
    hashes = mix(np.add.reduceat(value * factor, first_letter) + size.astype(np.uint64))
    return Words(row, np.searchsorted(start, offsets), hashes, data, start, start + size, offsets)

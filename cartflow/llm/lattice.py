"""Segmentations of words into the pieces of a fixed vocabulary, for many words at once.

Words here are the parts of a text that no piece reaches across: letters with the
signs and the space before them, and line feeds.  Each distinct word needs to be
worked out only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
LONGEST = 16
#: Distinct words that a worker remembers, about 40 MB; beyond that it starts afresh.
REMEMBERED = 150_000


_L = r"[^\W\d_]"
_S = r"(?:[^\w \n]|[\d_])"
WORD = re.compile(rf" ?{_L}+| ?{_S}+{_L}*|[ \n]")


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: texts with a leading space where a word starts, their ids, and the ids of single bytes."""

    texts: tuple[str, ...]
    ids: np.ndarray
    byte_ids: np.ndarray
    keys: np.ndarray    # sorted hashes of the texts and of all their beginnings
    order: np.ndarray   # for each key its position in texts, or -1 for what only begins a piece

    @classmethod
    def of(cls, texts: list[str], ids: list[int], byte_ids: list[int]) -> Pieces:
        at = {}
        for i, text in enumerate(texts):
            for n in range(1, len(text)):
                at.setdefault(text[:n], -1)
            at[text] = i
        keys = np.array([_hash(t) for t in at], np.uint64)
        order = np.argsort(keys)
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two pieces share a hash")
        return cls(tuple(texts), np.array(ids, np.int32), np.array(byte_ids, np.int32), keys[order],
                   np.array(list(at.values()))[order])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash its position in ``texts`` or -1, and whether a longer piece may begin so."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        begins = self.keys[at] == hashes
        return np.where(begins, self.order[at], -1), begins


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(_BASE) + ord(c) + 1) % 2**64
    return h


def load_pieces(path: str | None = None) -> Pieces:
    """The usable pieces of a SentencePiece model file.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.  It is read on the driver only.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts, ids, single = [], [], {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace("▁", " ")
            if len(text) <= LONGEST and WORD.fullmatch(text):
                texts.append(text)
                ids.append(i)
    return Pieces.of(texts, ids, [single.get(b, 0) for b in range(256)])


def batches_by_length(words: list[str], cells: int = 200_000) -> Iterator[np.ndarray]:
    """Positions of words of similar length, in groups whose letter matrix stays within ``cells``."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(size, kind="stable")
    at = 0
    while at < len(order):
        to = at + 1
        step = max(1, cells // max(1, int(size[order[at]])))
        to = min(len(order), at + step)
        while to > at + 1 and size[order[to - 1]] * (to - at) > 2 * cells:
            to = at + (to - at + 1) // 2
        yield order[at:to]
        at = to


@dataclass
class Matches:
    """Pieces found in words: for start ``s`` and length ``n``, ``at[s, n]`` has the words and their pieces."""

    size: np.ndarray
    width: int
    at: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]


def matches(words: list[str], pieces: Pieces) -> Matches:
    """All pieces at all places of ``words``; only beginnings of pieces are followed further."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    width = int(size.max(initial=1))
    letters = np.zeros((width, len(words)), np.uint64)
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters.T[np.arange(width) < size[:, None]] = flat.astype(np.uint64) + np.uint64(1)
    letters = letters.ravel()
    count = len(words)
    cell = np.flatnonzero(letters)
    total = np.zeros(len(cell), np.uint64)
    out = {}
    for n in range(1, min(LONGEST, width) + 1):
        total = total * _BASE + letters[cell + (n - 1) * count]
        piece, more = pieces.find(total)
        hit = np.flatnonzero(piece >= 0)
        start, word = np.divmod(cell[hit], count)
        edges = np.searchsorted(start, np.arange(width + 1))
        for s in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[s], edges[s + 1])
            out[int(s), n] = word[rows], piece[hit[rows]]
        after = cell + n * count
        keep = more & (after < len(letters))
        keep[keep] = letters[after[keep]] > 0
        cell, total = cell[keep], total[keep]
        if not len(cell):
            break
    return Matches(size, width, out)


class Remembered:
    """Results per distinct word, worked out in batches and kept up to ``REMEMBERED`` words."""

    def __init__(self, work, columns: int, kind: type):
        self.work = work
        self.index: dict[str, int] = {}
        self.values = np.zeros((1024, columns), kind)

    def forget(self) -> None:
        """Start afresh."""
        self.index.clear()

    def rows(self, words: list[str]) -> np.ndarray:
        """For each word its row in ``values``."""
        rows = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        if not len(missing):
            return rows
        new = list(dict.fromkeys(words[i] for i in missing))
        if len(self.index) + len(new) > REMEMBERED and self.index:
            self.forget()
            return self.rows(words)
        at = len(self.index)
        if at + len(new) > len(self.values):
            more = np.zeros((max(at + len(new), 2 * len(self.values)), self.values.shape[1]), self.values.dtype)
            more[:at] = self.values[:at]
            self.values = more
        self.values[at:at + len(new)] = self.work(new)
        self.index.update(zip(new, range(at, at + len(new))))
        rows[missing] = [self.index[words[i]] for i in missing]
        return rows


def groups_of(texts: list[str | None], letters: int = 1_000_000) -> Iterator[slice]:
    """Consecutive texts of about so many letters together."""
    at = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= letters:
            yield slice(at, i + 1)
            at, total = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))

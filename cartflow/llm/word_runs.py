"""Stretches of a text that repeat with a period: log lines, looped generations, copied rows of a table.

A run is a stretch of words in which words ``period`` apart are identical, that
holds at least two periods and that no neighbouring word extends.  Its first word
and the word one period later start a maximal pair: equal words follow both for
``length - period`` words, and neither the words before nor those after agree.  The
other way round, a maximal pair whose distance is at most the number of words it
has in common is a run, complete as found.

The pairs come from the tree of LCP intervals over a text's suffixes, walked from
the deepest interval up.  Each interval lists its positions together with the class
of each, the word to its left.  Where two lists merge, only neighbours in the text
can have a distance that is the smallest period, so each position of the shorter
list looks at the nearest ones of the longer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RUN = "struct<start: long, length: long, period: long>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Number of the class of equal windows of ``width`` words from each position on; equal classes are equal words."""
    ranks, have = codes, 1
    while have < width:
        step = min(have, width - have)
        n = len(codes) - have - step + 1
        ranks = np.unique(ranks[:n] * np.int64(len(codes) + 1) + ranks[step:step + n], return_inverse=True)[1]
        have += step
    return ranks


def _suffixes(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that share ``width`` words or more with another, in suffix order, and the words each shares with the next."""
    n = len(codes)
    padded = np.append(codes + 1, np.zeros(width, np.int64))  # an end sorts before any word
    found = _windows(padded, width)[:n]
    order = np.argsort(found, kind="stable")
    ranks = np.full(n + 1, -1, np.int64)
    ranks[order] = np.searchsorted(found[order], found[order])  # the first place of a class numbers it
    levels, size = [(width, ranks)], width
    times = np.bincount(found)
    open_ = order[times[found[order]] > 1]
    shared = open_
    while len(open_):
        # A class is ordered by the class that follows it, which is known for twice the length each time.
        following = ranks[open_ + size]
        open_ = open_[np.lexsort((following, ranks[open_]))]
        first, second = ranks[open_], ranks[open_ + size]
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        class_start = np.append(True, first[1:] != first[:-1])
        at = np.arange(len(open_))
        place = at - np.maximum.accumulate(np.where(class_start, at, 0))
        group = np.maximum.accumulate(np.where(new, at, 0))
        ranks = ranks.copy()
        ranks[open_] = first + place[group]
        size *= 2
        levels.append((size, ranks))
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
    order = shared[np.argsort(ranks[shared])]
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), np.int64)
    for size, ranks in reversed(levels):
        same = ranks[a] == ranks[b]
        common[same] += size
        a[same] += size
        b[same] += size
    same = np.ones(len(a), bool)
    for _ in range(width - 1):
        same &= padded[a] == padded[b]
        common += same
        a, b = a + same, b + same
    return order, common


def find_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``shortest`` words or more, sorted by start, then period."""
    n, width = len(words), (shortest + 1) // 2  # a pair shares at least half of its run
    if n < shortest:
        return []
    number: dict = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    hashes = np.zeros(n - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * _STEP + (codes[i:i + len(hashes)] + 1).astype(np.uint64)
    hashes.sort()
    if not (hashes[1:] == hashes[:-1]).any():
        return []
    order, common = _suffixes(codes, width)
    left = [-1, *codes.tolist()]  # the class of a position: the word before it, none for the first
    out: list[tuple[int, int, int]] = []

    def merged(one: list[int], other: list[int], depth: int) -> list[int]:
        """Both lists as one, after reporting the runs among neighbours from different lists."""
        if len(one) < len(other):
            one, other = other, one
        size, last = len(one), len(other) - 1
        places = []
        for i, p in enumerate(other):
            at = bisect_left(one, p)
            places.append(at)
            if at and (not i or other[i - 1] < one[at - 1]):
                q = one[at - 1]
                if p - q <= depth and left[p] != left[q] and p - q + depth >= shortest:
                    out.append((q, p - q + depth, p - q))
            if at < size and (i == last or other[i + 1] > one[at]):
                q = one[at]
                if q - p <= depth and left[p] != left[q] and q - p + depth >= shortest:
                    out.append((p, q - p + depth, q - p))
        if len(other) > 64:
            one += other
            one.sort()  # two sorted stretches merge in linear time
        else:
            for at, p in zip(reversed(places), reversed(other)):
                one.insert(at, p)
        return one

    stack: list[tuple[int, list[int]]] = []  # depth of each open interval and its positions
    for p, depth in zip(order.tolist(), [*common.tolist(), 0]):
        positions = [p]
        while stack and stack[-1][0] > depth:
            above, others = stack.pop()
            positions = merged(others, positions, above)
        if stack and stack[-1][0] == depth:
            positions = merged(stack.pop()[1], positions, depth)
        if depth >= width:
            stack.append((depth, positions))
    return sorted(out, key=lambda r: (r[0], r[2]))


def word_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs in each row of ``docs`` (``doc_id``, ``text``), and the text with one period of each left.

    Words are maximal runs of characters other than ASCII white space.  Returns
    ``doc_id``, ``n_words``, ``runs`` (``start`` as word number from 0, ``length`` and
    ``period`` in words) and ``kept_text``: the words that no run contains after its
    first period, joined by one space.  A null or empty text has no words, no runs and
    an empty ``kept_text``.  Repeated rows give repeated results.  A text is held by
    one task, at about 100 bytes a word and twice that where it repeats.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text in batch["text"]:
                words = (text or "").encode().split()
                own = find_runs(words, shortest)
                sizes.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                if own:
                    stay = np.ones(len(words), bool)
                    for s, n, p in own:
                        stay[s + p:s + n] = False
                    words = [words[i] for i in np.flatnonzero(stay)]
                kept.append(b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "runs": runs, "kept_text": kept})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(found, f"doc_id {ids}, n_words long, runs array<{RUN}>, kept_text string")

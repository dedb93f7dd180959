"""Quality of texts, line by line, with a linear-chain conditional random field.

Every line is good or bad.  What speaks for either is how the line looks (length,
signs, capitals, digits, repeated words) and how the lines before and after it look;
the chain adds how often a good line follows a good one.  Forward and backward sums
give the probability that a line is good, and a text's quality is their mean,
weighted by the length of the lines.

Labels are known for whole texts only.  All lines of a good text count as good.  Of a
bad text, those lines count as bad that the field itself finds worse than usual, so
that ordinary lines within a bad text teach nothing wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.store import stored
from cartflow.llm.word_windows import mix, words_of

_SHARES = (0.0, 0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.7, 0.9)
#: Upper ends of the classes that each measure of a line falls into.
MEASURES = {
    "characters": (0, 20, 50, 100, 200, 500, 1000, 3000, 10_000),
    "letters a word": (0, 2, 3, 4, 5, 6, 7, 9, 15),
    "capitals among letters": _SHARES,
    "digits": _SHARES,
    "punctuation a word": (0.0, 0.02, 0.05, 0.1, 0.15, 0.25, 0.4, 0.7, 1.0),
    "other signs a word": (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7, 1.0, 2.0),
    "distinct words": (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.95),
    "words like the one before": _SHARES,
}
CLASSES = 11  # ten of a measure and one for a line that does not exist
_KINDS = np.zeros(256, np.uint8)  # 0 letter or part of one, 1 capital, 2 digit, 3 punctuation, 4 other sign, 5 space
_KINDS[:128] = 4
_KINDS[97:123] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[list(b".,;:!?'\"-()")] = 3
_KINDS[[9, 10, 11, 12, 13, 32]] = 5
_LINE_FEED = 10


@dataclass
class Lines:
    """Lines of consecutive texts: text ``i`` owns ``first[i]:first[i + 1]``; every text has at least one."""

    first: np.ndarray
    looks: np.ndarray    # per line: the class of each measure
    weight: np.ndarray   # per line: characters, at least 1


def lines_of(texts: pd.Series) -> Iterator[Lines]:
    """How the lines of a string column look; a null text is an empty one."""
    for words in words_of(pa.array(texts.fillna(""), pa.large_string())):
        count = len(words.first) - 1
        begin = words.offsets[:-1]
        breaks = np.flatnonzero(words.data == _LINE_FEED) + 1
        # A text may begin where another's line feed ends: both are starts then.
        start = np.concatenate([begin, breaks])
        owner = np.concatenate([np.arange(count), np.searchsorted(words.offsets, breaks - 1, "right") - 1])
        order = np.lexsort((start, owner))
        start, owner = start[order], owner[order]
        last = np.append(owner[1:] != owner[:-1], True)
        end = np.where(last, words.offsets[owner + 1], np.append(start[1:], 0))
        kinds = _KINDS[words.data]

        def total(inside: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(inside))
            return (sums[end] - sums[start]).astype(float)

        characters = total((words.data & 0xC0) != 0x80)
        letters, capitals, digits, marks, signs = (total(kinds == k) for k in range(5))
        low, high = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
        n_words = np.maximum(high - low, 1)
        line = np.repeat(np.arange(len(start)), high - low)
        same = np.zeros(len(line), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
        own = np.sort(mix(words.hashes + line.astype(np.uint64)) >> np.uint64(20) | line.astype(np.uint64) << np.uint64(44))
        distinct = np.bincount((own[np.append(True, own[1:] != own[:-1])[:len(own)]] >> np.uint64(44)).astype(np.int64),
                               minlength=len(start))
        values = (characters, (letters + capitals) / n_words, capitals / np.maximum(letters + capitals, 1),
                  digits / np.maximum(characters, 1), marks / n_words, signs / n_words, distinct / n_words,
                  np.bincount(line[same], minlength=len(start)) / n_words)
        looks = np.stack([np.searchsorted(ends, v) for ends, v in zip(MEASURES.values(), values)], 1)
        yield Lines(np.searchsorted(owner, np.arange(count + 1)), looks.astype(np.uint8), np.maximum(characters, 1))


def surroundings(lines: Lines) -> np.ndarray:
    """Feature numbers of each line: its own look and those of the lines before and after it in the same text."""
    none = np.full((1, len(MEASURES)), CLASSES - 1, np.uint8)
    before, after = np.concatenate([none, lines.looks[:-1]]), np.concatenate([lines.looks[1:], none])
    before[lines.first[:-1]] = none
    after[lines.first[1:] - 1] = none
    return np.concatenate([lines.looks, before, after], 1) + np.arange(3 * len(MEASURES)) * CLASSES


@dataclass(frozen=True)
class Model:
    """Weights of the features for a good line, of the four steps between bad (0) and good (1), and the final curve."""

    weights: np.ndarray
    steps: np.ndarray
    curve: tuple[float, float] = (0.0, 1.0)


def marginals(first: np.ndarray, good: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each of the four steps from a line to the next, summed over all.

    ``good`` is each line's log weight for good over bad.  All texts advance together,
    longest first, one line at a time; sums are scaled at each line.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, active = first[:-1][order], np.cumsum(np.bincount(size)[::-1])[::-1]  # active[k]: texts of k lines or more
    evidence = np.stack([np.ones(len(good)), np.exp(np.clip(good, -30, 30))], 1)
    evidence /= evidence.sum(1, keepdims=True)
    change = np.exp(steps)
    forward, backward = evidence.copy(), np.ones((len(good), 2))
    longest = int(size.max(initial=0))
    for k in range(1, longest):
        at = begin[:active[k + 1]] + k
        forward[at] = (forward[at - 1] @ change) * evidence[at]
        forward[at] /= forward[at].sum(1, keepdims=True)
    for k in range(longest - 1, 0, -1):
        at = begin[:active[k + 1]] + k
        backward[at - 1] = (backward[at] * evidence[at]) @ change.T
        backward[at - 1] /= backward[at - 1].sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(good), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * change * (backward[at] * evidence[at])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def _train(first: np.ndarray, features: np.ndarray, label: np.ndarray, rounds: int = 150, ridge: float = 1.0) -> Model:
    """Weights of largest likelihood for known line labels, with a penalty on their squares, by Adam steps."""
    inner = np.ones(len(label), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * label[at - 1] + label[at], minlength=4).reshape(2, 2)
    n_features = 3 * len(MEASURES) * CLASSES
    beta = np.zeros(n_features + 4)
    mean, square = np.zeros_like(beta), np.zeros_like(beta)
    flat = features.ravel()
    for i in range(1, rounds + 1):
        good, steps = marginals(first, beta[:n_features][features].sum(1), beta[n_features:].reshape(2, 2))
        slope = np.append(np.bincount(flat, np.repeat(label - good, features.shape[1]), n_features), (seen - steps).ravel())
        slope = (slope - ridge * beta) / len(label)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        beta = beta + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Model(beta[:n_features], beta[n_features:].reshape(2, 2))


def _line_scores(lines: Lines, model: Model) -> np.ndarray:
    return marginals(lines.first, model.weights[surroundings(lines)].sum(1), model.steps)[0]


def _share(lines: Lines, good: np.ndarray) -> np.ndarray:
    """Mean of ``good`` over the lines of each text, by their length."""
    return np.add.reduceat(good * lines.weight, lines.first[:-1]) / np.add.reduceat(lines.weight, lines.first[:-1])


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 6_000) -> Model:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most about ``max_documents`` labelled documents are used, drawn by a hash of
    their id.  Rows without an id or label teach nothing.  Without examples of both
    labels every text gets the score of the label there is, or 0.5.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    part = min(1.0, max_documents / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))

    def looks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            quality, at = batch["quality"].to_numpy(), 0
            for lines in lines_of(batch["text"]):
                ends = list(zip(lines.first[:-1], lines.first[1:]))
                yield pd.DataFrame({"quality": quality[at:at + len(ends)], "looks": [lines.looks[a:b].tobytes() for a, b in ends],
                                    "weight": [lines.weight[a:b].tobytes() for a, b in ends]})
                at += len(ends)

    # Broadcast is safe: max_documents bounds the drawn rows.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text")
                    .mapInPandas(looks, "quality int, looks binary, weight binary"), "quality-sample")
    seen = sample.orderBy("looks", "weight", "quality").toPandas()
    quality = seen["quality"].to_numpy()
    base = float(np.log((quality.sum() + 0.5) / (len(quality) - quality.sum() + 0.5)))
    if len(set(quality)) < 2:
        return Model(np.zeros(3 * len(MEASURES) * CLASSES), np.zeros((2, 2)), (base, 0.0))
    parts = [np.frombuffer(b, np.uint8).reshape(-1, len(MEASURES)) for b in seen["looks"]]
    lines = Lines(np.append(0, np.cumsum([len(p) for p in parts])), np.concatenate(parts),
                  np.concatenate([np.frombuffer(b) for b in seen["weight"]]))
    features, of = surroundings(lines), np.repeat(quality, np.diff(lines.first))
    text = np.repeat(np.arange(len(quality)), np.diff(lines.first))
    # First every line by itself, with the label of its text.
    alone = np.arange(len(of) + 1)
    model = _train(alone, features, of)
    usual = of.mean()
    for _ in range(2):
        good = marginals(alone, model.weights[features].sum(1), model.steps)[0]
        least = np.full(len(quality), np.inf)
        np.minimum.at(least, text, good)
        label = np.where((of == 0) & ((good < usual) | (good == least[text])), 0, 1)
        model = _train(alone, features, label)
        usual = 0.5
    model = _train(lines.first, features, label)
    share = _share(lines, _line_scores(lines, model))
    return Model(model.weights, model.steps, _curve(share, quality))


def _curve(share: np.ndarray, quality: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Logistic curve from the share of good lines to the chance that a text is good, by Newton steps."""
    x, beta = np.stack([np.ones(len(share)), share - 0.5], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (quality - p) - ridge * beta
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), slope)
    return float(beta[0]), max(0.0, float(beta[1]))


def quality(text: F.Column, model: Model) -> F.Column:
    """Score column for a text column, from 0 to 1; a null text scores as an empty one, which has one empty line."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        out = [_share(lines, _line_scores(lines, model)) for lines in lines_of(texts)]
        base, slope = model.curve
        share = np.concatenate(out) if out else np.zeros(0)
        return pd.Series(1 / (1 + np.exp(-(base + slope * (share - 0.5)))))

    return scores(text)

"""Toxicity of texts from a weighted lexicon.

Texts are folded before matching: lower case, look-alike letters of other
alphabets and digits or signs that stand for letters become plain letters, and
punctuation becomes a space.  One Aho-Corasick automaton then finds all lexicon
entries and exception phrases in a single pass.  The weights found, less those
inside exception phrases, are set against the length of the text, and a logistic
curve turns both into a score between 0 and 1.

The lexicon is learned from labelled texts: whole words and word stems that are
far more frequent in toxic texts than in others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.store import stored

# Letters of other alphabets, signs and digits, and the Latin letters they pass for.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ʟ": "l",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i",
}
INVISIBLE = "­​‌‍⁠﻿"
# Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "sore loser", "pond scum")
STEMS = range(4, 9)

_FOLD = {ord(c): " " for c in map(chr, range(128)) if not c.isalnum()}
_FOLD |= {i: chr(i - 0xFEE0).lower() for i in range(0xFF21, 0xFF5B) if chr(i - 0xFEE0).isalpha()}
_FOLD |= {ord(a): b for a, b in LOOK_ALIKES.items()} | {ord(c): None for c in INVISIBLE}


def fold(text: str) -> str:
    """Plain lower-case words between single or more spaces, with a space at both ends.

    ``!`` and ``$`` stand for letters only inside a word; at its end they are punctuation.
    """
    return f" {text.lower().replace('! ', '  ').replace('$ ', '  ').translate(_FOLD)} "


@dataclass(frozen=True)
class Model:
    """Lexicon entries with weights (an entry ending in a space is a whole word, others are stems) and the curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = field(default=(-4.0, 1.0, 1.0))


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for entry, weight in entries:
        found.add_word(f" {entry}", (len(entry), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase), 0.0))
    if len(found):
        found.make_automaton()
    return found


def weigh(texts: pd.Series, model: Model) -> np.ndarray:
    """Per text: a column of the weight found and one of the weight per thousand characters, both as log(1 + x)."""
    found = _automaton(tuple(sorted(model.weights.items())), model.exceptions)
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        if not text or not len(found):
            continue
        total, hits, cleared = 0.0, [], []
        for end, (size, weight) in found.iter(fold(text)):
            if weight:
                hits.append((end, weight))
            else:
                cleared.append((end - size - 1, end))
        for end, weight in hits:
            if not any(a < end <= b for a, b in cleared):
                total += weight
        out[i] = total, 1000 * total / max(len(text), 100)
    return np.log1p(out)


def score(found: np.ndarray, model: Model) -> np.ndarray:
    """Logistic score of what ``weigh`` returns."""
    base, total, density = model.curve
    return 1 / (1 + np.exp(-np.clip(base + found @ np.array([total, density]), -30, 30)))


def _entries(batches: Iterator[pd.DataFrame], held: int = 200_000) -> Iterator[pd.DataFrame]:
    """Documents per entry and label in parts of a partition; the empty entry counts the documents.

    About ``held`` entries are counted in memory before they are handed on.
    """
    toxic, clean = Counter(), Counter()

    def counts() -> pd.DataFrame:
        entries = list(toxic.keys() | clean.keys())
        return pd.DataFrame({"entry": entries, "toxic": [toxic[e] for e in entries], "clean": [clean[e] for e in entries]})

    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            words = {w for w in fold(text).split() if len(w) < 40}
            stems = {w[:n] for w in words for n in STEMS if len(w) > n}
            (toxic if label else clean).update(["", *stems, *(f"{w} " for w in words)])
            if len(toxic) + len(clean) > held:
                yield counts()
                toxic.clear()
                clean.clear()
    if toxic or clean:
        yield counts()


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> Model:
    """Learn the lexicon and the curve from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most about ``max_documents`` labelled documents are used, drawn by a hash of
    their id.  Rows without an id, text or label teach nothing.  Without toxic
    examples the lexicon is empty and every score is low.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = min(1.0, max_documents / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    # Broadcast is safe: max_documents bounds the drawn rows.
    sample = stored(docs.select("doc_id", "text").filter("text is not null")
                    .join(F.broadcast(drawn), "doc_id").select("text", "toxic").distinct(), "toxicity-sample")
    counts = (sample.mapInPandas(_entries, "entry string, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    counts = stored(counts, "toxicity-entries")
    n = counts.filter("entry = ''").first()
    if not n or not n["toxic"]:
        return Model({})
    # An entry counts if chance is unlikely to put so many of its documents among the toxic ones.
    least = max(3.0, (log(max(2, counts.count())) + 2) / log((n["toxic"] + n["clean"] + 1) / n["toxic"]))
    odds = F.log((F.col("toxic") + 0.5) / (n["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (n["clean"] + 1))
    kept: dict[str, float] = {}
    likely = counts.filter((F.col("toxic") >= least) & (F.length("entry") > 0)).withColumn("weight", odds)
    for row in likely.filter("weight >= 3").orderBy(F.length("entry"), "entry").collect():
        if not any(row["entry"][:k] in kept for k in range(min(STEMS), len(row["entry"]))):
            kept[row["entry"]] = float(row["weight"])
    model = Model(kept)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = weigh(batch["text"], model)
            yield pd.DataFrame({"total": found[:, 0], "density": found[:, 1], "toxic": batch["toxic"].astype(float)})

    seen = sample.mapInPandas(features, "total double, density double, toxic double").toPandas()
    return Model(kept, EXCEPTIONS, _logistic(seen[["total", "density"]].to_numpy(), seen["toxic"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> tuple[float, float, float]:
    """Ridge logistic regression by Newton steps, halved until they improve; slopes never turn negative."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.array([0.01, ridge, ridge])

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float((np.logaddexp(0, z) - y * z).sum() + (penalty * beta**2).sum() / 2)

    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * beta)
        size, floor = 1.0, np.array([-np.inf, 0.0, 0.0])
        while size > 1e-4 and loss(np.maximum(beta + size * step, floor)) >= loss(beta):
            size /= 2
        if size <= 1e-4:
            break
        beta = np.maximum(beta + size * step, floor)
    return tuple(float(b) for b in beta)


def toxicity(text: F.Column, model: Model) -> F.Column:
    """Score column for a text column; a null or empty text scores as one without any entry."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(score(weigh(texts, model), model))

    return scores(text)


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose toxicity reaches ``limit``."""
    return docs.filter(toxicity(docs["text"], model) < limit)

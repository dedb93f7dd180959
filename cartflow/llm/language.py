"""Language of texts from piece probabilities, summed over every segmentation.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; the words of a text multiply.  The probabilities come from labelled
texts by expectation maximisation, whose expected counts Spark sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.lattice import LONGEST, Matches, Pieces, Remembered, batches_by_length, groups_of, load_pieces, matches
from cartflow.llm.store import stored

UNKNOWN = "und"
# Runs beyond 80 letters are scored in parts, so that products stay within a double.
# Marks such as vowel signs belong to the letter before them.
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]{0,79}")
#: Keeps products near 1; it cancels out between languages.
_PER_LETTER = 20.0
_RARE = 1e-7


def words_of(text: str) -> list[str]:
    """Runs of letters with their marks, in lower case."""
    return _LETTERS.findall(text.lower())


def _matches(words: list[str], pieces: Pieces) -> Matches:
    return matches([f" {w}" for w in words], pieces)


def forward(found: Matches, chance: np.ndarray) -> np.ndarray:
    """Scaled probability of each prefix of each word, per language: (letters + 1) x words x languages."""
    total = np.zeros((found.width + 1, len(found.size), chance.shape[1]))
    total[0] = 1
    for start in range(found.width):
        # Any single letter can stand alone, if rarely.
        total[start + 1] += total[start] * (_RARE * _PER_LETTER)
        for n in range(1, min(LONGEST, found.width - start) + 1):
            if (start, n) in found.at:
                word, piece = found.at[start, n]
                total[start + n, word] += total[start, word] * (chance[piece] * _PER_LETTER**n)
    return total


@dataclass(frozen=True)
class Model:
    """Languages and their piece probabilities; the last row stands for no piece and is zero."""

    languages: tuple[str, ...]
    chance: np.ndarray
    pieces: Pieces


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """Log probability of each word in each language, up to a constant per letter."""
    out = np.zeros((len(words), len(model.languages)))
    for at in batches_by_length(words):
        found = _matches([words[i] for i in at], model.pieces)
        out[at] = np.log(forward(found, model.chance)[found.size, np.arange(len(at))] + 1e-300)
    return out


def _expected(model: Model):
    """Expected piece counts of word counts, for one partition at a time."""
    index = {name: i for i, name in enumerate(model.languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(model.pieces.texts) + 1, len(index)))
        for batch in batches:
            words, of = batch["word"].tolist(), batch["lang"].map(index).to_numpy()
            times = batch["n"].to_numpy(float)
            for at in batches_by_length(words):
                found = _matches([words[i] for i in at], model.pieces)
                lang, rows = of[at], np.arange(len(at))
                ahead = forward(found, model.chance)[:, rows, lang]
                behind = np.zeros_like(ahead)
                behind[found.size, rows] = times[at] / (ahead[found.size, rows] + 1e-300)
                for start in range(found.width - 1, -1, -1):
                    behind[start] += _RARE * _PER_LETTER * behind[start + 1]
                    for n in range(1, min(LONGEST, found.width - start) + 1):
                        if (start, n) in found.at:
                            word, piece = found.at[start, n]
                            part = model.chance[piece, lang[word]] * _PER_LETTER**n * behind[start + n, word]
                            behind[start, word] += part
                            np.add.at(total, (piece, lang[word]), part * ahead[start, word])
        piece, lang = np.nonzero(total[:-1] > 1e-6)
        yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

    return count


def fit(docs: DataFrame, max_documents: int = 6_000, steps: int = 3, pieces: Pieces | None = None) -> Model:
    """Learn piece probabilities from ``docs`` (``doc_id``, ``text``, ``lang``).

    At most about ``max_documents`` documents are used, drawn by a hash of their
    id.  Rows without a text or language teach nothing.
    """
    pieces = pieces or load_pieces()
    docs = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    part = min(1.0, max_documents / max(1, docs.count()))
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": np.repeat(batch["lang"].to_numpy(object), [len(w) for w in words]),
                                "word": [w for ws in words for w in ws]}).value_counts().rename("n").reset_index()

    counts = stored(drawn.mapInPandas(split, "lang string, word string, n long").groupBy("lang", "word")
                    .agg(F.sum("n").alias("n")), "language-words")
    # One row per language of the drawn documents.
    languages = tuple(sorted(r["lang"] for r in counts.select("lang").distinct().collect()))
    chance = np.full((len(pieces.texts) + 1, len(languages)), 1 / len(pieces.texts))
    chance[-1] = 0
    for _ in range(steps if languages else 0):
        # At most one row per piece of the vocabulary and language.
        seen = (counts.mapInPandas(_expected(Model(languages, chance, pieces)), "piece int, lang int, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        chance = np.zeros_like(chance)
        chance[seen["piece"], seen["lang"]] = seen["n"]
        chance[:-1] += 0.01
        chance /= chance[:-1].sum(0)
        chance[-1] = 0
    return Model(languages, chance, pieces)


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the text's probability) per row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model has learned no language.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Remembered(lambda words: word_scores(words, model), len(model.languages), float)
        for batch in batches:
            names, scores = [], []
            texts = batch["text"].tolist()
            for group in groups_of(texts):
                split = [words_of(t) if t and model.languages else [] for t in texts[group]]
                rows = known.rows([w for words in split for w in words])
                at = 0
                for words in split:
                    if not words:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = known.values[rows[at:at + len(words)]].sum(0)
                    at += len(words)
                    share = np.exp(total - total.max())
                    best = int(share.argmax())
                    names.append(model.languages[best])
                    scores.append(float(share[best] / share.sum()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {ids}, lang_pred string, score double")

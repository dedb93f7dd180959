"""Texts as piece ids of a fixed SentencePiece vocabulary, and back.

A text is cut where the sum of its pieces' scores is largest.  Scores follow the
rank of a piece in the vocabulary; letters without a piece are coded by bytes, so
decoding gives back every text exactly.

Texts up to ``CHUNK`` letters are coded whole.  Longer ones are split into
chunks that are coded apart: a chunk yields a matrix with the best score for
every way in which a piece may reach into it from the left and out of it to the
right.  These matrices combine associatively under (max, +), which settles where
pieces cross each border, and every chunk is then traced back on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.lattice import LONGEST, WORD, Pieces, Remembered, batches_by_length, groups_of, load_pieces, matches
from cartflow.llm.store import stored

CHUNK = 65_536
_BYTES_SCORE = -40.0


def scores(pieces: Pieces) -> np.ndarray:
    """Score of each piece: the log of a probability that falls with its place in the vocabulary."""
    weight = 1 / (np.argsort(np.argsort(pieces.ids)) + 3.0)
    return np.log(weight / weight.sum())


def best_ends(words: list[str], pieces: Pieces, score: np.ndarray,
              limit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best score up to each letter of each word, with the last piece (-1: bytes) and its length there.

    All are (letters + 1) x words.  ``limit`` keeps pieces from starting at or
    after that letter of each word.
    """
    found = matches(words, pieces)
    best = np.full((found.width + 1, len(words)), -np.inf)
    best[0] = 0
    piece = np.full(best.shape, -1, np.int32)
    length = np.ones(best.shape, np.int32)
    for start in range(found.width):
        alone = best[start] + _BYTES_SCORE
        if limit is not None:
            alone = np.where(start < limit, alone, -np.inf)
        better = alone > best[start + 1]
        best[start + 1, better] = alone[better]
        piece[start + 1, better] = -1
        length[start + 1, better] = 1
        for n in range(1, min(LONGEST, found.width - start) + 1):
            if (start, n) not in found.at:
                continue
            word, own = found.at[start, n]
            total = best[start, word] + score[own]
            better = total > best[start + n, word]
            if limit is not None:
                better &= start < limit[word]
            word = word[better]
            best[start + n, word] = total[better]
            piece[start + n, word] = own[better]
            length[start + n, word] = n
    return best, piece, length


def code_words(words: list[str], pieces: Pieces, score: np.ndarray,
               limit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number and total score of each word's ids (one row per word), and all ids."""
    out = np.zeros((len(words), 3))
    flat, used = [np.zeros(0, np.int32)], 0
    for at in batches_by_length(words):
        own = [words[i] for i in at]
        best, piece, length = best_ends(own, pieces, score, None if limit is None else limit[at])
        rows = np.arange(len(at))
        left = np.fromiter(map(len, own), np.int64, len(own))
        out[at, 2] = best[left, rows]
        ids, ends = [], []
        while left.any():
            found = piece[left, rows]
            ids.append(np.where(left > 0, np.where(found >= 0, pieces.ids[found], -1), -2))
            ends.append(left)
            left = left - np.where(left > 0, length[left, rows], 0)
        if not ids:
            continue
        ids, ends = np.array(ids[::-1]).T, np.array(ends[::-1]).T
        used_here = ids != -2
        size = used_here.sum(1)
        ids, ends = ids[used_here], ends[used_here]
        by_bytes = np.flatnonzero(ids == -1)
        if len(by_bytes):
            word = np.repeat(rows, size)
            codes = [pieces.byte_ids[list(own[word[i]][ends[i] - 1].encode("utf-8", "surrogatepass"))] for i in by_bytes]
            times = np.ones(len(ids), np.int64)
            times[by_bytes] = [len(c) for c in codes]
            np.add.at(size, word[by_bytes], times[by_bytes] - 1)
            spread = np.repeat(ids == -1, times)
            ids = np.repeat(ids, times)
            ids[spread] = np.concatenate(codes)
        out[at, 0] = used + np.cumsum(size) - size
        out[at, 1] = size
        flat.append(ids.astype(np.int32))
        used += len(ids)
    return out, np.concatenate(flat)


class Coder(Remembered):
    """Codes of words, each distinct word worked out once."""

    def __init__(self, pieces: Pieces):
        super().__init__(self._code, 3, np.float64)
        self.pieces, self.score = pieces, scores(pieces)
        self.forget()

    def forget(self) -> None:
        super().forget()
        self.codes, self.used = np.zeros(1 << 16, np.int32), 0

    def _code(self, words: list[str]) -> np.ndarray:
        found, ids = code_words(words, self.pieces, self.score)
        need = self.used + len(ids)
        if need > len(self.codes):
            self.codes = np.concatenate([self.codes[:self.used], np.zeros(2 * need, np.int32)])
        self.codes[self.used:need] = ids
        found[:, 0] += self.used
        self.used = need
        return found

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and the ids of all words in order."""
        rows = self.rows(words)
        found = self.values[rows]
        start, size = found[:, 0].astype(np.int64), found[:, 1].astype(np.int64)
        return size, self.codes[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def decode(ids: np.ndarray, texts: dict[int, bytes]) -> str:
    """The text of piece ids; ``texts`` as from ``byte_texts``."""
    return b"".join(map(texts.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def byte_texts(pieces: Pieces) -> dict[int, bytes]:
    """UTF-8 bytes of each id."""
    return ({int(i): bytes([b]) for b, i in enumerate(pieces.byte_ids)}
            | {int(i): t.encode() for i, t in zip(pieces.ids, pieces.texts)})


def _borders(chunk: str) -> tuple[int, int]:
    """First and last space of a chunk: places that no piece can reach across; -1 without any."""
    return chunk.find(" "), chunk.rfind(" ")


def transfer(chunk: str, ahead: str, coder: Coder) -> np.ndarray:
    """Best scores of a chunk: rows by letters taken by the chunk before, columns by letters taken from the next one."""
    ahead = ahead.partition(" ")[0][:LONGEST - 1]
    first, last = _borders(chunk)
    out = np.full((LONGEST, LONGEST), -np.inf)
    if first < 0:
        taken = np.arange(min(LONGEST, len(chunk) + 1))
        best, _, _ = best_ends([(chunk + ahead)[a:] for a in taken], coder.pieces, coder.score, len(chunk) - taken)
        for a in taken:
            ends = best[len(chunk) - a:len(chunk) - a + len(ahead) + 1, a]
            out[a, :len(ends)] = ends
        return out
    heads = [chunk[a:first] for a in range(min(LONGEST, first + 1))]
    before = code_words(heads, coder.pieces, coder.score)[0][:, 2]
    rows = coder.rows(WORD.findall(chunk[first:last])) if last > first else []
    middle = coder.values[rows, 2].sum() if last > first else 0.0
    best, _, _ = best_ends([chunk[last:] + ahead], coder.pieces, coder.score, np.array([len(chunk) - last]))
    after = best[len(chunk) - last:, 0]
    out[:len(heads), :len(after)] = before[:, None] + middle + after[None, :]
    return out


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix of two neighbouring parts of a text: the (max, +) product, which is associative."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(-2)


def crossings(matrices: np.ndarray) -> np.ndarray:
    """Letters that pieces reach over each border of a text, before its first chunk and after each chunk.

    A scan by doubling gives the best score up to every border; the way back picks
    the crossings.
    """
    ahead, step = matrices.copy(), 1
    while step < len(ahead):
        ahead[step:] = combine(ahead[:-step], ahead[step:])
        step *= 2
    out = np.zeros(len(matrices) + 1, np.int64)
    for k in range(len(matrices) - 1, 0, -1):
        out[k] = np.argmax(ahead[k - 1, 0] + matrices[k][:, out[k + 1]])
    return out


def chunk_codes(chunk: str, ahead: str, taken: int, over: int, coder: Coder) -> np.ndarray:
    """Ids of the pieces that start in a chunk, given the crossings at both of its borders."""
    first, last = _borders(chunk)
    if first < 0:
        return code_words([(chunk + ahead[:over])[taken:]], coder.pieces, coder.score, np.array([len(chunk) - taken]))[1]
    tail = code_words([chunk[last:] + ahead[:over]], coder.pieces, coder.score, np.array([len(chunk) - last]))[1]
    head = code_words([chunk[taken:first]], coder.pieces, coder.score)[1]
    middle = coder.ids(WORD.findall(chunk[first:last]))[1] if last > first else head[:0]
    return np.concatenate([head, middle, tail])


def _code_short(pieces: Pieces, key: str, digest: bool):
    """Codes of whole texts, and with ``digest`` also that of the text decoded from them, in the same worker."""
    bytes_of = byte_texts(pieces) if digest else {}

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(pieces)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for group in groups_of(texts):
                words = [WORD.findall(f" {t}") if t else [] for t in texts[group]]
                size, ids = coder.ids([w for own in words for w in own])
                upto = np.concatenate([[0], np.cumsum(size)])
                ends = upto[np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)]
                none = pa.array([t is None for t in texts[group]])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()), mask=none)
                columns = {key: batch.column(key)[group.start:group.stop], "n_pieces": pa.array(np.diff(ends), pa.int64()),
                           "pieces": lists}
                if digest:
                    columns["decoded_sha256"] = pa.array(
                        [None if t is None else sha256(b"".join(map(bytes_of.__getitem__, ids[a:b].tolist()))[1:]).hexdigest()
                         for t, a, b in zip(texts[group], ends[:-1], ends[1:])], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return code


def encode(docs: DataFrame, pieces: Pieces | None = None, chunk: int = CHUNK, digest: bool = False) -> DataFrame:
    """Piece ids of each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_pieces`` and ``pieces``.

    With ``digest`` also ``decoded_sha256``, the digest of the text that the pieces decode
    to.  An empty text has no pieces; a null text has null ``pieces`` and digest and counts 0.
    """
    pieces = pieces or load_pieces()
    docs = docs.select("doc_id", "text")
    ids = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    result = f"doc_id {ids}, n_pieces long, pieces array<int>" + ", decoded_sha256 string" * digest
    short = docs.filter(~is_long).mapInArrow(_code_short(pieces, "doc_id", digest), result)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                starts = range(0, len(text), chunk)
                yield pd.DataFrame({
                    "doc_id": pd.Series([doc_id] * len(starts), dtype=batch["doc_id"].dtype), "row": row,
                    "n": range(len(starts)), "chunk": [" " * (s == 0) + text[s:s + chunk] for s in starts],
                    "ahead": [text[s + chunk:s + chunk + LONGEST - 1] for s in starts]})

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(pieces)
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "n": batch["n"], "matrix": [
                transfer(c, a, coder).ravel() for c, a in zip(batch["chunk"], batch["ahead"])]})

    def settle(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("n")
        over = crossings(np.stack(one["matrix"]).reshape(-1, LONGEST, LONGEST))
        return pd.DataFrame({"row": one["row"], "n": one["n"], "taken": over[:-1], "over": over[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(pieces)
        for batch in batches:
            coded = [chunk_codes(c, a, t, o, coder) for c, a, t, o in
                     zip(batch["chunk"], batch["ahead"], batch["taken"], batch["over"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row": batch["row"], "n": batch["n"], "part": coded})

    chunks = stored(docs.filter(is_long).withColumn("row", F.monotonically_increasing_id())
                    .mapInPandas(split, f"doc_id {ids}, row long, n long, chunk string, ahead string"), "piece-chunks")
    # A text's matrices take 2 KB per chunk of 64 KB: less than the text, which one row holds anyway.
    states = (chunks.mapInPandas(reach, "row long, n long, matrix array<double>")
              .groupBy("row").applyInPandas(settle, "row long, n long, taken long, over long"))
    parts = chunks.join(states, ["row", "n"]).mapInPandas(trace, f"doc_id {ids}, row long, n long, part array<int>")
    coded = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("n", "part"))), lambda x: x["part"]))
    long = (parts.groupBy("row", "doc_id").agg(coded.alias("pieces"))
            .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces"))
    if digest:
        long = long.withColumn("decoded_sha256", F.sha2(decoded(F.col("pieces"), pieces), 256))
    return short.unionByName(long)


def decoded(column: F.Column, pieces: Pieces | None = None) -> F.Column:
    """Texts of a column of piece ids; null stays null."""
    texts = byte_texts(pieces or load_pieces())

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else decode(x, texts))

    return text(column)

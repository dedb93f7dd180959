"""Removal of long passages that occurred before, by a compacted graph of word runs.

Every run of ``width`` consecutive words is an edge of a de Bruijn graph.  Edges
that follow each other in a text and share their smallest inner run (their
anchor) form a path.  Only paths whose anchor occurs more than once can repeat;
all others leave at the first count.

A path that reads the same wherever its anchor occurs does not branch: it stays
one row and is compared as a whole.  Where paths of one anchor differ, at the ends
of a passage or around an edited word, they are opened into single edges.  Either
way the first occurrence in the corpus keeps its words, and the coordinates of all
later ones mark the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.store import stored
from cartflow.llm.word_windows import mix, words_of

#: Words of an anchor. Every run of ``width`` words holds ``width - ANCHOR + 1`` of them.
ANCHOR = 8


def paths(texts: pd.Series, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text, for each path: hash of its anchor, of its words, first word, number of edges; and all edge hashes."""
    inner = width - ANCHOR + 1
    for words in words_of(pa.array(texts, pa.large_string())):
        edges = words.runs(width)
        if len(edges):
            anchors = words.runs(ANCHOR)
            place = np.arange(len(edges)) + np.lib.stride_tricks.sliding_window_view(anchors, inner).argmin(1)
        for a, b in zip(words.first[:-1], words.first[1:]):
            n = b - a - width + 1
            if n <= 0:
                yield (np.zeros(0, np.int64),) * 5
                continue
            at = place[a:a + n]
            start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            size = np.diff(np.append(start, n))
            own = edges[a:a + n]
            # The first and the last edge together hold every word of a path.
            content = mix(own[start] ^ mix(own[start + size - 1] + size.astype(np.uint64)))
            yield anchors[at[start]].view(np.int64), content.view(np.int64), start, size, own.view(np.int64)


def _later(rows: DataFrame, key: list[str], first: F.Column) -> DataFrame:
    """Rows that are not the first occurrence of their key."""
    firsts = rows.groupBy(*key).agg(F.min(first).alias("first"), F.count("*").alias("times")).filter("times > 1")
    return rows.join(firsts.drop("times"), key).filter(first > F.col("first"))


def _repeats(docs: DataFrame, width: int) -> DataFrame:
    """Per document the ``starts`` and ``sizes`` of runs of edges that occurred before."""
    ids = docs.schema["doc_id"].dataType.simpleString()

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "anchors": [p[0] for p in paths(batch["text"], width)]})

    found = (docs.select("doc_id", "text").mapInPandas(anchors, f"doc_id {ids}, anchors array<long>")
             .select("doc_id", F.explode("anchors").alias("anchor")))
    repeated = found.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1").select("anchor")
    # No more anchors than the document has words.
    wanted = stored(found.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")),
                    "passage-anchors").withColumnRenamed("doc_id", "own_id")

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text_key, known, (anchor, content, start, size, edges) in zip(
                    batch["doc_id"], batch["text_key"], batch["anchors"], paths(batch["text"], width)):
                for i in np.flatnonzero(np.isin(anchor, known)):
                    own = edges[start[i]:start[i] + size[i]]
                    out.append((doc_id, text_key, anchor[i], content[i], start[i], size[i], own.tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "text_key", "anchor", "content", "start", "size", "edges"])

    place = F.struct("doc_id", "text_key", "start")
    candidate = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .join(wanted, docs["doc_id"].eqNullSafe(wanted["own_id"])).select("doc_id", "text_key", "text", "anchors")
        .mapInPandas(candidates, f"doc_id {ids}, text_key long, anchor long, content long, start long, size long, edges binary"),
        "passage-paths")
    branches = stored(candidate.groupBy("anchor").agg(
        (F.min("content") != F.max("content")).alias("branches"), F.min(place).alias("first"), F.count("*").alias("times"))
        .filter("times > 1").drop("times"), "passage-branches")
    marked = candidate.join(branches, "anchor")
    whole = marked.filter(~F.col("branches") & (place > F.col("first"))).select("doc_id", "text_key", "start", "size")

    def open_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["size"].to_numpy()
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            out = batch[["doc_id", "text_key", "anchor", "start"]].loc[batch.index.repeat(size)].reset_index(drop=True)
            out["start"] += step
            out["edge"] = np.frombuffer(b"".join(batch["edges"]), np.int64)
            yield out

    single = (marked.filter("branches").select("doc_id", "text_key", "anchor", "start", "size", "edges")
              .mapInPandas(open_up, f"doc_id {ids}, text_key long, anchor long, start long, edge long"))
    single = _later(stored(single, "passage-edges"), ["anchor", "edge"], place)
    spans = whole.union(single.select("doc_id", "text_key", "start", F.lit(1).cast("long")))
    # At most one entry per word of the document; repeated rows give the same entries.
    return (spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
            .select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"),
                    F.col("spans.start").alias("starts"), F.col("spans.size").alias("sizes")))


def unrepeated(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the words of passages that occurred before.

    A word goes if it lies in a run of ``width`` words that also starts earlier: in a
    row with a smaller ``doc_id`` (null is smallest), or earlier in the same one.
    Rows with equal ids count in the order of a hash of their texts; rows that repeat
    both count as one and share their result.  Runs are judged on the input.

    Returns ``doc_id``, ``n_words``, ``n_removed``, and ``kept_text``, the words left
    joined by single spaces; a null or empty text has none.
    """
    repeats = stored(_repeats(docs, width), "passage-repeats")
    ids = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, sizes in zip(batch["text"], batch["starts"], batch["sizes"]):
                words = text.encode("utf-8", "surrogatepass").split() if text else []
                kept = words
                if starts is not None:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + sizes + width - 1, -1)
                    kept = list(compress(words, (np.cumsum(edge)[:-1] == 0).tolist()))
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            found = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    joined = docs.select("doc_id", "text").join(
        repeats, docs["doc_id"].eqNullSafe(repeats["own_id"]) & (F.xxhash64("text") == repeats["own_key"]), "left")
    return joined.select("doc_id", "text", "starts", "sizes").mapInPandas(
        cut, f"doc_id {ids}, n_words long, n_removed long, kept_text string")

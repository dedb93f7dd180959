"""Personal data in texts: patterns first, then a skip-chain conditional random field.

Four patterns give the certain spans: e-mail addresses, IP addresses, payment
cards and phone numbers.  Other mentions that look like one of them (a card with
slashes, a phone number without its country code, an address written with
"(at)") are nodes of a small random field per document, next to the certain
ones.  Each node has a potential for its shape; neighbours in the text share a
weak potential, and mentions that repeat the same digits or the same address
share a strong one however far apart they are: each with the next one, and every
look-alike with a certain span.  Loopy message passing then settles one label for
every mention.  All potentials are estimated from counts
over documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.store import stored

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)

_ANY = re.compile(r"[0-9@]|[\[(]at[\])]", re.I)
_ADDRESS_RUN = re.compile(r"[A-Za-z0-9._%+@-]+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER_LIKE = re.compile(r"[+(]?[0-9](?:[ ./()_-]{0,2}[0-9]){6,}")
_ADDRESS_LIKE = re.compile(
    r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)) ?[A-Za-z0-9-]{1,63})*", re.I)


def passes_luhn(digits: str) -> bool:
    """Check digit of a payment card number."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Certain spans as (start, kind, end), in order; kinds are positions in ``KINDS``."""
    spans = []
    if "@" in text:
        for run in _ADDRESS_RUN.finditer(text):
            if "@" in run[0]:
                spans += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text, run.start(), run.end())]
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        at = run.start()
        for i in range(0, len(parts) - 3, 4):
            size = sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[i:i + 4]):
                spans.append((at, 1, at + size))
            at += size + 1
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Look-alikes outside the certain spans, as (start, ``OTHER``, end)."""
    found = [*_NUMBER_LIKE.finditer(text)]
    if "@" in text or "at" in text:
        found += _ADDRESS_LIKE.finditer(text)
    taken = sorted((s, e) for s, _, e in spans)
    starts = [s for s, _ in taken]
    out, end = [], 0
    for start, stop in sorted(m.span() for m in found):
        i = int(np.searchsorted(starts, stop)) - 1
        clear = all(e <= start for _, e in taken[max(0, i - 3):i + 1])
        if clear and start >= end:
            out.append((start, OTHER, stop))
            end = stop
    return out


def _shape(mention: str) -> str:
    """What a mention looks like without its digits' values."""
    if "@" in mention or "at" in mention.lower():
        return "@" if "." in mention.partition("@")[2] else "at"
    signs = "".join(sorted(set(c for c in mention if not c.isdigit())))
    return f"{min(len(_digits(mention)), 20)}{signs}"


def _keys(mention: str) -> list[str]:
    """Values by which mentions repeat each other."""
    digits = _digits(mention)
    if "@" in mention or "at" in mention.lower():
        plain = re.sub(r" ?[\[(]at[\])] ?", "@", re.sub(r" ?[\[(]dot[\])] ?", ".", mention.lower()))
        return [plain.replace(" ", "")]
    return [digits, f"end {digits[-7:]}"] if len(digits) > 7 else [f"end {digits}"]


@dataclass(frozen=True)
class Potentials:
    """Log potentials: per shape and label, and for agreement of repeated and of neighbouring mentions."""

    shapes: dict[str, tuple[float, ...]]
    repeated: float = 3.0
    neighbours: float = 0.1


def _graph(text: str, nodes: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Edges between repeated mentions and between close neighbours.

    A mention is linked to the next one with the same key, and a look-alike also to
    the last certain span with that key before it, or else to the first one after it.
    """
    last: dict[str, int] = {}
    certain: dict[str, int] = {}
    early: dict[str, list[int]] = {}  # look-alikes that no certain span precedes
    repeated = []
    for i, (start, kind, end) in enumerate(nodes):
        for key in _keys(text[start:end]):
            if key in last:
                repeated.append((last[key], i))
            last[key] = i
            if kind != OTHER:
                repeated += [(a, i) for a in early.pop(key, [])]
                certain[key] = i
            elif key in certain:
                repeated.append((certain[key], i))
            else:
                early.setdefault(key, []).append(i)
    close = [(i, i + 1) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][2] < 80]
    return sorted(set(repeated)), close


def settle(own: np.ndarray, edges: np.ndarray, strength: np.ndarray, sweeps: int = 20) -> np.ndarray:
    """Beliefs per node and label after damped loopy sum-product with agreement potentials.

    ``own`` holds log potentials, ``edges`` node pairs, ``strength`` the log
    potential by which equal labels are preferred along each.
    """
    if not len(edges):
        belief = own
    else:
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        gain = np.expm1(np.concatenate([strength, strength]))[:, None]
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(sweeps):
            belief = own.copy()
            np.add.at(belief, target, messages)
            out = belief[source] - messages[back]
            out = np.exp(out - out.max(1, keepdims=True))
            new = np.log(out.sum(1, keepdims=True) + gain * out)
            new -= new.max(1, keepdims=True)
            messages = 0.5 * messages + 0.5 * new
        belief = own.copy()
        np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def added_spans(text: str, spans: list[tuple[int, int, int]], potentials: Potentials) -> list[tuple[int, int, int]]:
    """Look-alikes that the random field labels as personal data."""
    maybe = _mentions(text, spans)
    if not maybe:
        return []
    nodes = sorted(spans + maybe)
    unseen = (-2.5,) * len(KINDS) + (0.0,)
    own = np.array([potentials.shapes.get(_shape(text[s:e]), unseen) for s, _, e in nodes])
    kinds = np.array([kind for _, kind, _ in nodes])
    repeated, close = _graph(text, nodes)
    edges = np.array(repeated + close, int).reshape(-1, 2)
    strength = np.array([potentials.repeated] * len(repeated) + [potentials.neighbours] * len(close))
    # Certain spans keep their label, so a link to one is a potential of the look-alike alone.
    for a, b in (edges.T, edges.T[::-1]):
        known = (kinds[a] != OTHER) & (kinds[b] == OTHER)
        np.add.at(own, (b[known], kinds[a[known]]), strength[known])
    open_ = (kinds[edges] == OTHER).all(1)
    belief = settle(own, edges[open_], strength[open_])
    best = belief.argmax(1)
    return [(s, int(k), e) for (s, kind, e), k in zip(nodes, best) if kind == OTHER and k != OTHER]


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often shapes carry each label, and how often linked mentions agree.

    Repeated mentions count where both are certain: the label of a look-alike is not known.
    """
    seen = Counter()
    for batch in batches:
        for text in batch["text"]:
            if not text or not _ANY.search(text):
                continue
            spans = pattern_spans(text)
            nodes = sorted(spans + _mentions(text, spans))
            seen.update(("shape", _shape(text[s:e]), kind) for s, kind, e in nodes)
            repeated, close = _graph(text, nodes)
            repeated = [(a, b) for a, b in repeated if OTHER not in (nodes[a][1], nodes[b][1])]
            for name, edges in (("repeated", repeated), ("neighbours", close)):
                seen.update((name, "", int(nodes[a][1] == nodes[b][1])) for a, b in edges)
    yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["what", "shape", "label", "n"])


def fit(docs: DataFrame) -> Potentials:
    """Estimate the potentials from all rows of ``docs`` (``text``).

    Patterns supply the labels.  A look-alike without a matching pattern is weak
    evidence against its shape, so shapes only lean towards a label; repeats decide.
    """
    counts = stored(docs.select("text").mapInPandas(_counts, "what string, shape string, label int, n long")
                    .groupBy("what", "shape", "label").agg(F.sum("n").alias("n")), "personal-data-counts")
    # Shapes are digit counts with a set of at most eight signs: a bounded table.
    rows = counts.collect()
    shapes: dict[str, np.ndarray] = {}
    agree = {"repeated": np.array([1.0, 20.0]), "neighbours": np.array([1.0, 1.0])}
    for r in rows:
        if r["what"] == "shape":
            shapes.setdefault(r["shape"], np.array([0.05] * len(KINDS) + [1.0]))[r["label"]] += r["n"]
        else:
            agree[r["what"]][r["label"]] += r["n"]
    strength = {k: float(np.clip(np.log(v[1] / v[0]), 0.0, 4.0)) for k, v in agree.items()}
    # A look-alike failed its pattern, so its shape never speaks for a label by itself, nor rules one out.
    lean = {s: np.clip(np.log(n[:OTHER] / n[OTHER]), -2.5, -0.5) for s, n in shapes.items()}
    return Potentials({s: (*map(float, v), 0.0) for s, v in lean.items()}, strength["repeated"],
                      min(0.3, strength["neighbours"]))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(docs: DataFrame, potentials: Potentials) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (spans found
    by pattern), ``base_sha256`` (digest of these spans) and ``spans``: all spans
    as ``kind:start:end`` by start, in code points with exclusive ends.  A null
    text counts as empty and has none.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = sha256(b"").hexdigest()
        for batch in batches:
            out = []
            for text in batch["text"]:
                if not text or not _ANY.search(text):
                    out.append((0, 0, 0, 0, none, ""))
                    continue
                spans = pattern_spans(text)
                kinds = Counter(kind for _, kind, _ in spans)
                out.append((*(kinds[k] for k in range(len(KINDS))), sha256(_listed(spans).encode()).hexdigest(),
                            _listed(spans + added_spans(text, spans, potentials))))
            columns = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            found = pd.DataFrame(out, columns=columns)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        find, f"doc_id {ids}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")

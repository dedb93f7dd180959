"""Main text of web pages, by paths that the pages of a host agree on.

Each page is split into text blocks, each under the path of tags and classes of
its container.  The container with the most running text is the page's vote.
Spark counts the votes per host, and each page gives the text below that of its
containers with the most votes, so that one odd page cannot lose its article and
boilerplate that is long on a single page does not win.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.store import stored

# Elements that hold no article text, and words that mark such elements as their class, id or role.
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "iframe", "object", "svg", "template",
            "noscript", "head", "dialog", "menu"}
LEFT_OUT_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie",
                  "cookies", "consent", "notice", "popup", "modal", "overlay", "sidebar", "side", "nav", "navbar",
                  "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "header", "masthead", "share", "sharing",
                  "social", "related", "recommended", "newsletter", "subscribe", "comment", "comments", "replies",
                  "disqus", "pagination", "toolbar", "copyright"}
# Words that may stand beside those without changing what is marked; others do ("no-sidebar", "comments-open").
BESIDE = {"site", "page", "global", "main", "primary", "secondary", "top", "bottom", "left", "right", "inner", "outer", "box",
          "list", "container", "wrapper", "wrap", "area", "section", "block", "bar", "buttons", "button", "links", "link", "posts",
          "articles", "items", "item", "form", "signup", "panel", "widget", "unit", "slot", "text", "post", "entry", "article",
          "story", "user", "reader", "mobile", "desktop", ""}
# Elements that hold the article, whatever their classes say of the rest of the page.
NEVER_MARKED = {"html", "body", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote", "details"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "figcaption", "caption", "summary",
               "address"}
BLOCKS = CONTAINERS | TEXT_BLOCKS | LEFT_OUT | {"ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr", "th", "hr",
                                                 "figure", "fieldset"}

TEXT, MARKED, NO_TEXT = range(3)  # what the text of an element is: the article's, a marked inline part, nothing to keep

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z!?][^>]*+(?:>|\Z)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _values(pattern: re.Pattern, attributes: str) -> str:
    return " ".join("".join(m) for m in pattern.findall(attributes)).lower()


def _is_marked(attributes: str, in_article: bool = False) -> bool:
    """Whether an element's class, id or role names something that is no part of an article.

    A name counts as a whole: "cookie-notice" does, "no-sidebar" does not.  Headers of
    an article are a part of it.
    """
    for name in _values(_MARKS, attributes).split() if attributes else ():
        words = set(re.split(r"[^a-z]+", name))
        marks = words & LEFT_OUT_WORDS
        if marks and words <= LEFT_OUT_WORDS | BESIDE:
            if marks != {"header"} or not (in_article or words & {"post", "entry", "article", "story"}):
                return True
    return False


def _is_hidden(attributes: str) -> bool:
    return bool(attributes) and bool(re.search(r"display:\s*none", attributes, re.I)
                                     or re.search(r"\shidden(?![\w-])", _QUOTED.sub('""', attributes), re.I))


def blocks(html: str) -> list[tuple[str, str, int]]:
    """Text blocks in page order: path of the container, text, and how many characters are link text.

    Paths are general: classes without digits, no positions.  Blocks in elements
    that hold no article text are left out, and so are blocks whose whole text stands in
    marked inline elements; inside a sentence such elements are words like others.
    """
    out: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str, int]] = [("", "", TEXT)]  # tag, path, what its text is
    parts: list[str] = []
    linked = in_link = at = 0
    plain = False

    def close() -> None:
        nonlocal linked, plain
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text and plain:
                out.append((stack[-1][1], text, linked))
            parts.clear()
        linked, plain = 0, False

    def add(text: str) -> None:
        nonlocal linked, plain
        if stack[-1][2] != NO_TEXT:
            parts.append(text)
            linked += len(text) if in_link else 0
            plain = plain or stack[-1][2] == TEXT and not text.isspace()

    for m in _TAG.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in BLOCKS:  # inline: the block goes on
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                parts.append(" ")
            if m[2]:
                if stack[-1][0] == tag:
                    stack.pop()
            elif tag not in VOID:
                own = NO_TEXT if _is_hidden(m[4]) else MARKED if _is_marked(m[4]) else TEXT
                if own or stack[-1][0] == tag:
                    stack.append((tag, stack[-1][1], max(own, stack[-1][2])))
            continue
        close()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS and len(stack) > 1 and stack[-1][0] in TEXT_BLOCKS and (tag in TEXT_BLOCKS or stack[-1][0] == "p"):
            stack.pop()
        _, path, own = stack[-1]
        in_article = "/article" in path or "/main" in path
        if tag in LEFT_OUT and not (tag == "header" and in_article):
            own = NO_TEXT
        elif tag not in NEVER_MARKED and not (tag == "article" and "/article" not in path):
            own = NO_TEXT if _is_hidden(m[4]) or _is_marked(m[4], in_article) else own
        if tag in CONTAINERS:
            names = sorted({re.sub(r"[0-9]+", "", c) for c in _values(_CLASS, m[4]).split()} - {""}) if m[4] else []
            path = f"{path}/{'.'.join([tag, *names])}"
        stack.append((tag, path, own))
    if at < len(html):
        add(html[at:])
    close()
    return out


def best_path(found: list[tuple[str, str, int]]) -> tuple[str, float]:
    """The container with the most running text: its own blocks in full, those one level below by half."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in found:
        weight = max(0, len(text) - 2 * linked) if len(text) >= 25 else 0
        scores[path] += weight
        scores[path.rpartition("/")[0]] += weight / 2
    scores.pop("", None)
    return max(scores.items(), key=lambda x: (x[1], -len(x[0]), x[0]), default=("", 0.0))


def containers(found: list[tuple[str, str, int]]) -> list[str]:
    """Paths of all containers with a block in them or further below."""
    out: set[str] = set()
    for path in {path for path, _, _ in found}:
        while path and path not in out:
            out.add(path)
            path = path.rpartition("/")[0]
    return sorted(out)


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pages = [blocks(h or "") for h in batch["html"]]
        best = [best_path(found) for found in pages]
        yield batch[["page_id", "url", "host"]].assign(
            layout=["\n".join(containers(found)) for found in pages], own=[p for p, _ in best], score=[s for _, s in best],
            places=[[p for p, _, _ in found] for found in pages], texts=[[t for _, t, _ in found] for found in pages])


def layout_paths(pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``layout``, the ``path`` among the layout's containers with the most votes of the host's pages.

    ``pages`` has the ``host``, the ``layout`` (paths of all containers, one per
    line), the ``own`` best path and its ``score`` of each page.
    """
    votes = (pages.filter("score > 0").groupBy("host", F.col("own").alias("path"))
             .agg(F.count("*").alias("votes"), F.sum("score").alias("score")))
    # Pages of one template share a layout, so a large host has few rows here.
    options = pages.select("host", "layout").distinct().withColumn("path", F.explode(F.split("layout", "\n")))
    first = F.min(F.struct(-F.col("votes"), -F.col("score"), "path"))
    return options.join(votes, ["host", "path"]).groupBy("host", "layout").agg(first["path"].alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks joined by a line feed) and
    ``n_chars``.  A null or empty page, or one without article text, gives an
    empty text; pages without a host in their address count as one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    ids = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(pages.select("page_id", "url", "html", host.alias("host")).mapInPandas(
        _parsed, f"page_id {ids}, url string, host string, layout string, own string, score double, "
                 "places array<string>, texts array<string>"), "page-blocks")
    winners = stored(layout_paths(parsed), "layout-paths")
    # Without a vote for any of its containers, a page follows its own best path.
    path = F.coalesce("path", "own")
    below = F.filter("texts", lambda _, i: (F.get("places", i) == path) | F.startswith(F.get("places", i), F.concat(path, F.lit("/"))))
    return (parsed.join(winners, ["host", "layout"], "left").select("page_id", "url", F.array_join(below, "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

"""Embedding links against all pairs in double precision, and main text of small made-up pages."""

import numpy as np
import pytest
from cartflow.llm.components import local_roots
from cartflow.llm.page_text import blocks, main_text
from cartflow.llm.vector_links import linked_vectors, quantise, tile_links


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 40, 160)] + rng.normal(size=(160, 16)) * 0.22
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([base, near, base[:3] * 5])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0], [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas().set_index("vec_id").sort_index()
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    i, j = np.nonzero((unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool))
    n = len(unit)
    assert found["n_links"][:n].tolist() == np.bincount(i, minlength=n).tolist() and len(i) > 50
    assert found["component_id"][:n].tolist() == local_roots(n, i, j).tolist()
    assert found["n_links"][n:].tolist() == [0] * 5 + [1, 1]
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rounding_never_hides_a_pair():
    rng = np.random.default_rng(4)
    a = rng.normal(size=(300, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    codes, scale, lost = quantise(a)
    assert np.allclose(np.linalg.norm(a - codes * scale[:, None], axis=1), lost)
    i, j = tile_links(a, a, 0.3)
    assert set(zip(i, j)) == set(zip(*np.nonzero(np.einsum("id,jd->ij", a, a) >= 0.3)))


ARTICLE = "<article><h1>A &amp; B</h1><p>First  long paragraph of the <a href='x>y'>text</a>,<br>with more.<p>Second one, also long enough.</article>"


def test_blocks_leave_out_what_is_no_article():
    html = ("<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><nav><li>Menu</nav>"
            f"<div class='ad box'>Buy<div>this</div></div>{ARTICLE}<div id=comments><p>Nice text, really nice text!</div><footer>f</footer>")
    assert [t for _, t, _ in blocks(html)] == ["A & B", "First long paragraph of the text, with more.", "Second one, also long enough."]


@pytest.mark.parametrize("page", [
    "<body class='single no-sidebar'>{}</body>", "<body class=has-fixed-header>{}</body>", "<body><div class='row with-sidebar'>{}</div></body>",
    "<html class=cookie-banner><body id=top-menu><main class=header>{}</main></body></html>", "<body style='overflow: hidden'>{}</body>",
    "<body><div style='overflow: hidden' class=content-sidebar-wrap>{}</div></body>"])
def test_names_that_only_mention_a_part_leave_the_article(spark, page):
    article = "<article class='post comments-open'><header><h1>A headline</h1></header><p>The <span class=share>market</span> fell, and fell again.</p>{}</article>"
    rest = ("<nav class=main-nav>Menu</nav><div class='cookie-notice'>We use cookies, as everybody does.</div><ul class=comment-list><li>Reader: I "
            "do not agree with this at all.</ul><div class=ad-box><p>Buy this wonderful thing today!</div><p hidden>Not shown to anybody.")
    inside = "<p><a class=share-button href=x>Share this</a> <span class=social>or that</span></p><section id=comments>Nice text, really nice!</section>"
    html = page.format(article.format(inside) + rest)
    found = main_text(spark.createDataFrame([(1, "https://h.example/1", html)], "page_id long, url string, html string")).first()
    assert found["text"] == "A headline\nThe market fell, and fell again."


def test_odd_tables_of_pages(spark):
    schema = "page_id long, url string, html string, Text string, host long"
    assert main_text(spark.createDataFrame([], schema)).count() == 0
    long = "<article>" + "<p>A paragraph that is long enough &amp; plain.</p>" * 30_000 + "</article>"
    found = main_text(spark.createDataFrame([(1, None, long, "x", 1)] * 2, schema)).collect()
    assert [r["text"].count("enough & plain.") for r in found] == [30_000] * 2


def test_pages_follow_the_paths_of_their_host(spark):
    usual = f"<body>{ARTICLE}<section>Short note</section></body>"
    # Boilerplate is longer than the article on this page only.
    odd = f"<body><article><p>Brief but real.</article><section>{'Terms and conditions apply. ' * 40}</section></body>"
    rows = [(i, f"https://h.example/{i}", usual) for i in range(5)] + [
        (5, "https://H.example/5", odd), (6, "https://h.example/6", None), (7, None, ""), (8, "no address", "just text that is long enough"),
        (9, "https://i.example/", "<p>unclosed <b>text <")]
    found = {r["page_id"]: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0]["text"].startswith("A & B\nFirst long") and found[0]["n_chars"] == len(found[0]["text"])
    assert found[5]["text"] == "Brief but real."
    assert [found[i]["text"] for i in (6, 7)] == ["", ""] and len(found) == 10
    assert found[9]["text"].startswith("unclosed text")
    assert found[8]["text"] == "just text that is long enough"


def test_every_layout_of_a_host_has_its_path(spark):
    names = "abcdefghijkl"
    rows = []
    for i, name in enumerate(names):  # later layouts have fewer pages
        rows += [f"<body><div class={name}>{ARTICLE}</div><section>Short note</section></body>"] * (len(names) + 2 - i)
    usual = len(rows)
    rows += [f"<body><div class={name}><article><p>Brief {name}, but long enough.</article></div>"
             f"<section class=only-{name}>{'Terms and conditions apply. ' * 40}</section></body>" for name in names]
    pages = spark.createDataFrame([(i, f"https://h.example/{i}", h) for i, h in enumerate(rows)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert [found[usual + i] for i in range(len(names))] == [f"Brief {name}, but long enough." for name in names]

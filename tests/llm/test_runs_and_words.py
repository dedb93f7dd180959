"""Word runs and spelling variants against plain versions; line quality by held-out accuracy.  All texts are made up."""

import random
from itertools import product

import numpy as np
import pytest

from cartflow.llm import line_quality
from cartflow.llm.spelling_variants import roots, spelling_variants
from cartflow.llm.word_runs import find_runs, word_runs


def plain_runs(words, shortest):
    """Every stretch that equals itself ``period`` words later, smallest period first."""
    out = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                out.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in out.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(3000):
        n, letters = rng.randint(0, 60), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 5 and rng.random() < 0.5:
            start = rng.randrange(n)
            period = rng.randint(1, max(1, (n - start) // 3))
            words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
        shortest = rng.choice([2, 4, 7, 12])
        assert find_runs(words, shortest) == plain_runs(words, shortest)


def test_runs_of_long_texts():
    assert find_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs([str(i) for i in range(30_000)] * 3 + ["end"]) == [(0, 90_000, 30_000)]
    assert find_runs(["a"] * 30_000 + ["b"] + ["a"] * 30_000) == [(0, 30_000, 1), (30_001, 30_000, 1)]


def test_word_runs_of_odd_rows(spark):
    rows = [(1, None, 0), (2, " \t\n", 0), (3, "one two", 0), (4, "ab " * 20 + "end", 0), (4, "ab " * 20 + "end", 0),
            (None, "x  y\nz " * 5, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs long")
    found = sorted((str(r["doc_id"]), r["n_words"], [tuple(x) for x in r["runs"]], r["kept_text"]) for r in word_runs(docs).collect())
    assert found == [("1", 0, [], ""), ("2", 0, [], ""), ("3", 2, [], "one two"), ("4", 21, [(0, 20, 1)], "ab end"),
                     ("4", 21, [(0, 20, 1)], "ab end"), ("None", 15, [(0, 15, 3)], "x y z")]
    assert word_runs(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = {"".join(w): rng.choice([1, 2, 3, 12, 80]) for n in (3, 4, 5) for w in product("aéb", repeat=n) if rng.random() < 0.3}
    words |= {"zz": 9, "aaaaaaaaa": 3}
    texts = [w.upper().replace("É", "é") if i % 2 else w for w, n in words.items() for i in range(n)]
    rng.shuffle(texts)
    texts = [", ".join(texts[i:i + 7]) for i in range(0, len(texts), 7)] + [None, "", "12 ..."]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, N long")
    listed = {w: n for w, n in words.items() if n >= 2 and len(w) >= 3}
    near = {w: [v for v in listed if one_edit(v, w)] for w in listed}
    best = {w: min(near[w], key=lambda v: (-listed[v], v), default=None) for w in listed}
    form = {w: b if b and listed[b] >= 4 * listed[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_variants(docs, shortest=3, least=2, ratio=4).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == {
        w: (form[w], root(w), n, len(near[w]), listed.get(form[w])) for w, n in listed.items()}
    assert len(found) == len(listed) and any(form[f] for f in form.values() if f)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_roots_of_a_long_chain(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(21)] + [("x", "21")], "word string, form string")
    assert {r["root"] for r in roots(chain).collect()} == {"21"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    plain = ["the", "house", "was", "old", "and", "water", "ran", "below", "it", "slowly"]

    def line(good):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 15))]
        return " ".join(words) + "." if good else " ".join(f"{w}{rng.choice('#%&')}" for w in words)

    rows = []
    for i in range(400):
        good = i % 4 > 0
        rows.append((i, "\n".join([line(True)] + [line(good) for _ in range(rng.randint(1, 8))]), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.fit(docs.select("doc_id", "text").filter("doc_id < 300"), docs.select("doc_id", "quality"))
    scored = docs.filter("doc_id >= 300").withColumn("score", line_quality.quality(docs["text"], model)).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["quality"]) for r in scored]) >= 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (4, "water\n" * 20_000), (5, "x" * 100_000)], "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in odd.select("doc_id", line_quality.quality(odd["text"], model).alias("s")).collect()}
    assert found[1] == found[2] and all(0 <= s <= 1 for s in found.values())
    untaught = line_quality.fit(docs.select("doc_id", "text").limit(0), docs.select("doc_id", "quality"))
    assert odd.select(line_quality.quality(odd["text"], untaught).alias("s")).distinct().first()["s"] == pytest.approx(0.5)


def test_line_chances_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    steps, good, first = rng.normal(size=(2, 2)), rng.normal(size=8), np.array([0, 3, 4, 8])
    chance, pairs = line_quality.marginals(first, good, steps)
    expected, stepped = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        weights = {y: np.exp(sum(good[a + i] * v for i, v in enumerate(y)) + sum(steps[u, v] for u, v in zip(y, y[1:])))
                   for y in product((0, 1), repeat=b - a)}
        for y, w in weights.items():
            expected[a:b] += np.array(y) * w / sum(weights.values())
            for u, v in zip(y, y[1:]):
                stepped[u, v] += w / sum(weights.values())
    assert np.allclose(chance, expected) and np.allclose(pairs, stepped)

"""Operators on documents against plain-Python versions, on small made-up rows with odd ones among them."""

import hashlib
import random
import re

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.llm import (exact_copies, language, personal_data, piece_codes, queries, repeated_passages, shingle_join,
                          source_mix, toxicity)
from cartflow.llm.components import components, local_roots
from cartflow.llm.lattice import load_pieces

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "r", "la", "po", "du")]
SCHEMA = "doc_id long, text string, source string, lang string, Size long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1].upper()]
    for i in range(12):  # near copies: one word changed
        w = texts[2 + i % 3].split()
        w[rng.randrange(len(w))] = f"other{i}"
        texts.append(" ".join(w))
    passage = " ".join(rng.choice(WORDS) for _ in range(30))
    texts += [f"{rng.choice(WORDS)} {passage} end{i}" for i in range(5)] + [f"{passage} {passage}"]
    texts += [None, "", " \t\n", "one", "one two", "one two", "x" * 5000, " ".join(WORDS * 200)]
    out = [(i, t, f"s{i % 4}" if i % 9 else None, None, 1) for i, t in enumerate(texts)]
    return out + [out[5], out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault("".join(words(text)), []).append((-len(text or ""), doc_id))
    found = exact_copies.copy_groups(docs, runs=8, fan_in=2).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    by_id = {r["doc_id"]: r for r in found}
    for body, members in groups.items():
        for _, doc_id in members:
            r = by_id[doc_id]
            assert (r["keep_id"], r["group_size"]) == (min(members)[1], len(members))
            assert r["text_sha256"] == hashlib.sha256(body.encode()).hexdigest()
    stay = exact_copies.without_copies(docs)
    assert stay.columns == docs.columns and stay.count() == len(groups)
    assert exact_copies.without_copies(empty).count() == 0


def test_similar_groups(docs, rows, empty):
    def shingles(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()}

    sets = [shingles(r[1]) for r in rows]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    root = local_roots(len(sets), *np.array(links).T)
    ids = np.array([r[0] for r in rows])
    least = {r: ids[root == r].min() for r in set(root)}
    expected = {r[0]: (len(s), least[k]) for r, s, k in zip(rows, sets, root)}
    found = shingle_join.similar_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    stay = shingle_join.without_similar(docs)
    assert stay.count() == len(set(root)) and stay.columns == docs.columns
    assert shingle_join.similar_groups(empty).count() == 0


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_groups_of_short_texts(spark, width, percent):
    rng = random.Random(6)
    texts = []
    for size in range(8, 21):
        for copy in range(4):
            own = [f"{rng.choice(WORDS)}{size}x{copy}x{i}" for i in range(size)]
            texts += [own, own + ["more"], ["well", *own], own[:-1] + ["last"], own[:size // 2] + ["odd"] + own[size // 2:]]
    sets = [{tuple(t[i:i + width]) for i in range(len(t) - width + 1)} for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = local_roots(len(sets), *np.array(links).T).tolist()
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = shingle_join.similar_groups(docs, width, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(expected))
    assert len(links) > 50


def test_only_wanted_texts_and_few_others_are_shuffled(spark):
    rows = [(i if i % 50 else None, f"text {i}" if i % 70 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = docs.filter("coalesce(doc_id, 0) % 10 = 0").select(F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    expected = {r[1] for r in rows if (r[0] or 0) % 10 == 0}
    found = [r["text"] for r in shingle_join._likely(docs, wanted).collect()]
    assert expected <= set(found) and len(found) < len(expected) + 200
    assert shingle_join._likely(docs, wanted.limit(0)).count() == 0


def test_similar_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 4)
    rng = random.Random(3)
    rows = []
    for group in range(3):
        words = [f"w{group}x{i}" for i in range(150 + 20 * group)]
        for _ in range(30):
            own = list(words)
            for _ in range(rng.randrange(4)):  # up to three words differ, so not all pairs are similar
                own[rng.randrange(len(own))] = f"odd{rng.random()}"
            rows.append((len(rows), " ".join(own)))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(len(t.split()) - 3)} for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 93 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=93).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))
    assert 3 < len(set(root)) < len(rows)


def test_repeated_passages(docs, rows, empty):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}):
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            run = tuple(w[i:i + 20])
            if run in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(run)
        expected[doc_id] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    found = repeated_passages.unrepeated(docs).collect()
    assert len(found) == len(rows) and sum(n for _, n, _ in expected.values()) > 0
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected
    assert repeated_passages.unrepeated(empty).count() == 0


def test_passages_with_half_a_hash_in_common_stay(spark):
    # Made-up texts, searched for so that the upper halves of their hashes agree.
    start = "the same eight words begin each of these " + " ".join(f"then{i}" for i in range(11))
    texts = [f"{start} item{i}" for i in (236413, 519549)]
    (anchor, _, _, _, edge), (anchor_b, _, _, _, edge_b) = repeated_passages.paths(texts, 20)
    assert anchor == anchor_b and edge != edge_b and edge >> 32 == edge_b >> 32
    found = repeated_passages.unrepeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == dict(enumerate(texts))


def test_source_targets_share_the_excess_by_weight(spark):
    sizes = {None: 50, "a": 10, "b": 1000, "c": 400, "d": 0}
    found = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    due, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = (due - sum(target.values())) / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in above} if above else {s: level * weight[s] for s in open_}
        open_ -= above or open_
    assert {r["source"]: r["target"] for r in found} == pytest.approx(target)


def test_mix_comes_near_its_targets(docs, empty):
    found = source_mix.mixed_sizes(docs).toPandas()
    again = source_mix.mixed_sizes(docs).toPandas()
    key = ["doc_id", "size", "taken"]
    assert found[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    assert (found["taken"] <= 2 * found["size"]).all()
    assert found["taken"].sum() == pytest.approx(1.5 * found["size"].sum(), rel=0.05)
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(source_mix.words(F.col("text")))).first()[0] == found["taken"].sum()
    assert source_mix.mix(empty).count() == 0


@pytest.mark.parametrize("chunk", [9, 100, 1 << 20])
def test_pieces_decode_to_the_same_text(spark, chunk):
    texts = ["Hello  big world. ▁ \n\tünï 漢字😀 ", "", None, " ", "nospace" * 40, "the quick brown fox " * 9, "\n\n a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = load_pieces()
    coded = piece_codes.encode(docs, pieces, chunk).withColumn("back", piece_codes.decoded(F.col("pieces"), pieces)).collect()
    assert {r["doc_id"]: r["back"] for r in coded} == dict(enumerate(texts))
    score = dict(zip(pieces.ids.tolist(), piece_codes.scores(pieces)))
    whole = piece_codes.code_words([" " + texts[5]], pieces, piece_codes.scores(pieces))[0][0, 2]
    assert sum(score[i] for r in coded if r["doc_id"] == 5 for i in r["pieces"]) == pytest.approx(whole)


def test_decoded_digests_are_those_of_the_texts(spark, scratch):
    texts = ["Hello  big world. \n\tünï 漢字😀 ", "", None, "    indented", "nospace" * 20_000, "the quick brown fox " * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    expected = {i: t if t is None else hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}
    for coded in (queries.documents_pieces(spark, scratch), corpus_pipeline.encode(spark, docs, scratch)):
        assert {r["doc_id"]: r["decoded_sha256"] for r in coded.select("doc_id", "decoded_sha256").collect()} == expected


def test_max_plus_products_associate():
    a, b, c = np.random.default_rng(1).normal(size=(3, 5, 5))
    left, right = (piece_codes.combine(piece_codes.combine(a, b), c), piece_codes.combine(a, piece_codes.combine(b, c)))
    assert np.allclose(left, right)


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    # Made-up vocabularies stand for two languages.
    own = {"aa": ["the", "with", "house", "thing", "water"], "bb": ["und", "nicht", "haus", "wasser", "schön"]}
    rows = [(i, " ".join(rng.choice(own[lang]) for _ in range(12)), lang) for i in range(60) for lang in own]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id < 40"))
    held = docs.filter("doc_id >= 40").withColumn("doc_id", F.concat("lang", "doc_id"))
    assert all(r["doc_id"].startswith(r["lang_pred"]) for r in language.languages(held, model).collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "water " * 5000)], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.languages(odd, model).orderBy(F.col("doc_id").asc_nulls_last()).collect()] == ["und"] * 3 + ["aa"]
    assert language.languages(odd, language.fit(docs.limit(0))).filter("lang_pred <> 'und'").count() == 0


def test_words_of_a_language_are_letters_with_their_marks():
    assert language.words_of("½ ² ① 12 _ देवनागरी Don't x1") == ["देवनागरी", "don", "t", "x"]
    assert "".join(language.words_of("é" * 200)) == "é" * 200


def test_toxicity_of_held_out_and_disguised_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(30)) + (" you grumblefoot" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]  # a made-up insult
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic").filter("doc_id < 300"), docs.select("doc_id", "toxic"))
    scored = docs.withColumn("score", toxicity.toxicity(F.col("text"), model)).filter("doc_id >= 300").collect()
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored)
    odd = spark.createDataFrame([(1, "gRumb1ef00t!"), (2, "grumblеfооt"), (3, None), (4, "")], "doc_id long, text string")
    assert [r["doc_id"] for r in toxicity.without_toxic(odd, model).orderBy("doc_id").collect()] == [3, 4]
    assert toxicity.fit(docs.drop("toxic").limit(0), docs.select("doc_id", "toxic")).weights == {}


def test_exception_phrases_clear_their_words():
    import pandas as pd

    model = toxicity.Model({"trash ": 3.0})
    found = toxicity.weigh(pd.Series(["a trash can", "such trash", "trash can or trash"]), model)[:, 0]
    assert found[0] == 0 and found[1] == found[2] > 0


def test_patterns_of_personal_data_match_plain_expressions():
    rng = random.Random(4)
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for _ in range(5000):
        text = "".join(rng.choice("0123456789..+- ()@ab%_") for _ in range(rng.randint(1, 60)))
        expected = []
        for kind, pattern in enumerate(plain):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = [True, kind == 1 and max(map(int, m[0].split("."))) <= 255,
                        12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 9 <= len(digits) <= 15][kind]
                expected += [(m.start(), kind, m.end())] * good
        assert personal_data.pattern_spans(text) == sorted(expected)


def test_mentions_that_repeat_personal_data_are_added(spark, empty):
    # Made-up numbers and addresses.
    rows = [(1, "Call +1 (389) 555-4387 now. Later I said 555-4387 again."), (2, "Card 4398874246221956, written 4398/8742/4622/1956."),
            (3, "Only 555-4387 here."), (4, None), (5, "Mail ann.lee@example.com or ann.lee (at) example (dot) com")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"), personal_data.Potentials({}))
    spans = {r["doc_id"]: r["spans"].split(",") if r["spans"] else [] for r in found.collect()}
    assert {i: [s.split(":")[0] for s in x] for i, x in spans.items()} == {
        1: ["phone"] * 2, 2: ["card"] * 2, 3: [], 4: [], 5: ["email"] * 2}
    assert personal_data.personal_data(empty, personal_data.fit(empty)).count() == 0


@pytest.mark.parametrize("times", [1, 2, 3, 10, 400])
def test_all_repeats_of_personal_data_are_added(times):
    # Made-up numbers and addresses.
    for certain, again, kind in (("+1 (389) 555-4387", "555-4387", 3), ("ann.lee@example.com", "ann.lee (at) example (dot) com", 0)):
        for gap in (" and ", " and so on" * 12 + " "):
            for text in (gap.join([certain] + [again] * times), gap.join([again] * times + [certain])):
                spans = personal_data.pattern_spans(text)
                added = personal_data.added_spans(text, spans, personal_data.Potentials({}))
                assert len(spans) == 1 and [k for _, k, _ in added] == [kind] * times
            assert personal_data.added_spans(gap.join([again] * times), [], personal_data.Potentials({})) == []


def test_potentials_come_from_all_documents(spark):
    # Made-up numbers: each rare shape stands in one document, and one card is written twice in ten.
    rare = {i * 2_000: "-" * (i % 2) + "7" * (7 + i // 2) for i in range(28)}
    rare = {i: f"{n[1:4]}-{n[4:]}7" if n[0] == "-" else n for i, n in rare.items()}
    rows = [(i, rare.get(i, "none")) for i in range(60_000)]
    rows += [(60_000 + i, "4398874246221956 or again 4398874246221956") for i in range(10)]
    found = personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {personal_data._shape(n) for n in rare.values()} <= set(found.shapes)
    assert found.repeated == pytest.approx(np.log(30))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}

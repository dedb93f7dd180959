"""Near-duplicate texts: a Jaccard similarity join on sets of word shingles.

All shingles are ordered by hash.  Two sets that are similar enough share at
least ``l`` of the first ``allowed misses + l`` shingles of each, for any ``l``
("multi-match prefix").  Each document therefore looks at a longer prefix where
its shingles are common, and then must share more of them to stay a candidate:
``l`` is chosen per document by the number of candidates to expect.  Most texts
share too little with any other and leave here, before a whole set is compared.

The rest meet twice.  First, each set is compared with one representative of those
that share its smallest (and, in a second group, its largest) prefix shingle.  That
connects most of any group of near copies, at a cost that grows with its size.  Then
sets are sorted by what they are connected with and dealt into blocks.  A set travels to
the blocks where one of its rarer prefix shingles occurs in a set that it is not
connected with yet: at first with its prefix alone, and whole only if that has enough in
common with another.  A pair of blocks returns one link per document at most, enough for
the groups; pairs of documents are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.components import components, local_roots
from cartflow.llm.store import only_kept, stored
from cartflow.llm.word_windows import mix, words_of

#: Longest prefix extension, and with it the most shared shingles that are asked for; of small sets fewer.
MATCHES = 16
#: Shingles asked for at least in the second look at a candidate.  Texts of which up to two thirds are a common passage leave there.
WHOLE = 96
BLOCK = 256
#: Bits of the filter that keeps other texts from being shuffled: so many for each text to find, and at most so many (8 MB).
BITS_EACH, MOST_BITS = 64, 1 << 26
#: Bits of one ``bitmap_construct_agg``.
BITMAP = 1 << 15


def shingle_sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes per text; a text with fewer words has one shingle of them all."""
    import pyarrow as pa

    for words in words_of(pa.array(texts, pa.large_string()), lower=True):
        runs = words.runs(width)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                total = np.uint64(b - a)
                for h in words.hashes[a:b]:
                    total = mix(np.array([total ^ h]))[0]
                yield np.array([total])
            else:
                yield np.zeros(0, np.uint64)


def _needed(size: int, percent: int) -> int:
    """Shingles that any set of ``size`` has in common with a similar one."""
    return -(-percent * size // 100)


def _digests(docs: DataFrame, width: int, percent: int, prefixes: bool) -> DataFrame:
    """Per row: size and digest of its set, and if asked for its longest prefix."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for s in shingle_sets(batch["text"], width):
                sums = np.array((int(mix(s).sum()), int(np.bitwise_xor.reduce(s * np.uint64(3), initial=0))), np.uint64)
                first = [s[:len(s) - _needed(len(s), percent) + MATCHES].view(np.int64)] if prefixes else []
                out.append((len(s), *sums.view(np.int64), *first))
            found = pd.DataFrame(out, columns=["n_shingles", "sum", "xor", *["prefix"] * prefixes])
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), found], axis=1)

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        digest, f"doc_id {ids}, text_key long, n_shingles long, sum long, xor long" + ", prefix array<long>" * prefixes)


def _candidates(sets: DataFrame, percent: int, longer: bool = False) -> DataFrame:
    """Rows of ``sets`` that may have a similar one: ``row``, ``size``, ``matches`` (asked for), shared ``tokens`` and ``routes``.

    A set shares at least ``most`` shingles of the longest prefixes with any similar
    one: ``MATCHES`` (if ``longer``, at least ``WHOLE``), or all that a small set must
    share.  Two similar sets therefore still share one when each leaves out its
    ``most - 1`` most frequent ones: the ``routes`` by which sets meet.
    """
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    misses = F.col("n_shingles") - needed
    most = F.least(F.greatest(misses + MATCHES, F.lit(WHOLE)) if longer else F.lit(MATCHES), needed).cast("int")
    # From this l on, a shingle belongs to the prefix.
    level = F.greatest(F.lit(1), F.col("place") + 1 - misses).cast("int")
    tokens = (sets.select("row", "n_shingles", F.posexplode("prefix").alias("place", "token"))
              .select("row", "n_shingles", level.alias("level"), "token"))
    # Counted where they are, so that prefixes are shuffled once.
    common = tokens.withColumn("docs", F.count("*").over(Window.partitionBy("token"))).filter("docs > 1")
    found = (common.select("row", "n_shingles", F.struct("level", "token", "docs").alias("t"))
             .groupBy("row", "n_shingles").agg(F.collect_list("t").alias("found"))  # no longer than one prefix
             .withColumn("most", most))

    def cost(matches: F.Column) -> F.Column:
        near = F.filter("found", lambda t: t["level"] <= matches)
        expected = F.aggregate(near, F.lit(0).cast("long"), lambda s, t: s + t["docs"] - 1) / matches
        return F.struct(F.when(F.size(near) < matches, -1.0).otherwise(expected).alias("cost"), matches.alias("matches"))

    tried = F.sequence(F.lit(1), F.col("most"))
    if longer:  # the short prefixes have been tried
        tried = F.array(*[F.ceil(F.col("most") * k / 4).cast("int") for k in range(1, 5)])
    best = found.withColumn("best", F.array_min(F.transform(tried, cost)))
    near = F.filter("found", lambda t: t["level"] <= F.col("best.matches"))
    by_docs = F.array_sort(F.transform("found", lambda t: F.struct(t["docs"], t["token"])))
    routes = F.slice(by_docs, F.lit(1), F.size("found") - F.col("most") + 1)
    # A negative cost means that for some l too few shingles are shared: no similar text exists.
    return best.filter("best.cost >= 0").select(
        "row", F.col("n_shingles").alias("size"), F.col("best.matches").alias("matches"), F.transform(near, lambda t: t["token"]).alias("tokens"),
        F.transform(routes, lambda t: t["token"]).alias("routes"))


def overlaps(sets_a: list[np.ndarray], sets_b: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of shared elements for every pair of sets, by products over the elements that both sides have."""
    flat_a, flat_b = np.concatenate(sets_a), np.concatenate(sets_b)
    own_a = np.repeat(np.arange(len(sets_a)), [len(s) for s in sets_a])
    own_b = np.repeat(np.arange(len(sets_b)), [len(s) for s in sets_b])
    distinct = np.intersect1d(flat_a, flat_b)
    total = np.zeros((len(sets_a), len(sets_b)), np.float32)
    if not len(distinct):
        return total

    def place(flat: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(distinct, flat), len(distinct) - 1)
        hit = distinct[at] == flat
        order = np.argsort(at[hit], kind="stable")
        return at[hit][order], own[hit][order]

    at_a, own_a = place(flat_a, own_a)
    at_b, own_b = place(flat_b, own_b)
    for start in range(0, len(distinct), columns):
        parts = []
        for at, own, count in ((at_a, own_a, len(sets_a)), (at_b, own_b, len(sets_b))):
            low, high = np.searchsorted(at, [start, start + columns])
            part = np.zeros((count, min(columns, len(distinct) - start)), np.float32)
            part[own[low:high], at[low:high] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _is_similar(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes with so many ``shared`` elements reach the similarity."""
    return (100 + percent) * shared.astype(np.int64) >= percent * (size_a + size_b)


def _star_links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` between sets and the representative of their group, where the two are similar.

    A set belongs to two groups, by its smallest and its largest prefix shingle; similar
    sets mostly agree in both.
    """
    keys = F.array_distinct(F.array(F.array_min("tokens"), F.array_max("tokens")))
    grouped = sets.select("row", "size", F.explode(keys).alias("key"))
    # The largest set has most in common with copies that lack a part.
    first = grouped.groupBy("key").agg(F.max(F.struct("size", "row")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    asks = (grouped.join(first, "key").filter((F.col("row") != F.col("first.row")) & (F.col("size") * 100 >= F.col("first.size") * percent))
            .select("row", F.col("first.row").alias("first")).distinct())
    # Whole sets are only fetched for those whose prefixes agree.
    prefix = sets.select("row", "tokens", "matches")
    shared = F.size(F.array_intersect("tokens", "first_tokens"))
    asks = (asks.join(prefix, "row").join(prefix.toDF("first", "first_tokens", "first_matches"), "first")
            .filter(shared >= F.least("matches", "first_matches")).select("row", "first"))
    asks = stored(asks, "shingle-asks")  # ids alone: few of them are sent to the sets, not the other way round

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = np.fromiter((len(np.intersect1d(a, b, assume_unique=True))
                                  for a, b in zip(batch["members"], batch["first_members"])), np.int64, len(batch))
            near = _is_similar(shared, batch["members"].str.len().to_numpy(), batch["first_members"].str.len().to_numpy(), percent)
            yield pd.DataFrame({"a": batch["row"][near], "b": batch["first"][near]})

    return (asks.join(members, "row").join(members.toDF("first", "first_members"), "first")
            .mapInPandas(compare, "a long, b long"))


def _blocks(sets: DataFrame) -> DataFrame:
    """``sets`` with the ``block`` of at most ``BLOCK`` that each belongs to: sorted by cluster, then similar ones together."""
    count = max(1, -(-sets.count() // (4 * BLOCK)))
    # Similar sets are of similar size, and mostly share the first of their routes.
    order = [F.col("near"), F.floor(F.log("size") * 5), F.array_min("routes"), F.col("row")]
    place = F.monotonically_increasing_id()
    dealt = stored(sets.repartitionByRange(count, *order).sortWithinPartitions(*order).withColumn("place", place), "shingle-blocks")
    # Blocks are cut from all rows in order, however many partitions hold them.
    part = F.shiftright("place", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    at = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (dealt.withColumn("part", part).join(offsets, "part").withColumn("block", F.floor(at / BLOCK))
            .drop("part", "place", "before"))


def _meetings(dealt: DataFrame, percent: int) -> DataFrame:
    """Which sets go to which pair of blocks: ``row``, its own ``block`` and ``cluster``, and the pair ``low``-``high``.

    ``dealt`` has the ``row``, ``size``, ``routes``, ``cluster`` and ``block`` of each set.  A
    set goes where one of its routes leads to a set of fitting size in another cluster.
    """
    routes = dealt.select("row", "block", "size", "cluster", F.explode("routes").alias("token"))
    there = routes.groupBy("token", F.col("block").alias("other")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"),
        F.min("cluster").alias("lowest"), F.max("cluster").alias("highest"))
    # One entry per block, not per set, and only for shingles that connect several clusters.
    places = (there.groupBy("token").agg(F.collect_list(F.struct(*[c for c in there.columns if c != "token"])).alias("places"),
                                         F.min("lowest").alias("l"), F.max("highest").alias("h"))
              .filter("l <> h").select("token", "places"))

    def fits(place: F.Column) -> F.Column:
        return ((place["largest"] * 100 >= F.col("size") * percent) & (F.col("size") * 100 >= place["smallest"] * percent)
                & ((place["lowest"] != F.col("cluster")) | (place["highest"] != F.col("cluster"))))

    blocks = F.transform(F.filter("places", fits), lambda place: place["other"]).alias("blocks")
    return (routes.join(places, "token").select("row", "block", "cluster", blocks).filter(F.size("blocks") > 0)
            .groupBy("row", "block", "cluster").agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"))
            .select("row", "block", "cluster", F.explode("blocks").alias("other"))
            .select("row", "block", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _sides(tile: pd.DataFrame, percent: int) -> tuple[list[pd.DataFrame], np.ndarray]:
    """The sets of both blocks, and which pairs of them have enough prefix shingles in common."""
    sides = [tile[tile["block"] == tile["low"]], tile[tile["block"] == tile["high"]]]
    if not len(sides[0]) or not len(sides[1]):
        return sides, np.zeros((len(sides[0]), len(sides[1])), bool)
    (size, asked, own), (size_b, asked_b, own_b) = ([side[c].to_numpy() for c in ("size", "matches", "cluster")] for side in sides)
    enough = overlaps(*[list(side["tokens"]) for side in sides]) >= np.minimum(asked[:, None], asked_b)
    enough &= 100 * np.minimum(size[:, None], size_b) >= percent * np.maximum(size[:, None], size_b)
    return sides, enough & (own[:, None] != own_b)


def _links(dealt: DataFrame, sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` that connect all similar sets of different clusters."""
    where = ["row", "block", "cluster", "low", "high"]

    def candidates(tile: pd.DataFrame) -> pd.DataFrame:
        sides, enough = _sides(tile, percent)
        found = pd.concat([sides[0][enough.any(1)], sides[1][enough.any(0)]])
        return found[where].drop_duplicates()

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        sides, enough = _sides(tile, percent)
        if not enough.any():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        shared = overlaps(*[list(side["members"]) for side in sides])
        i, j = np.nonzero(_is_similar(shared, sides[0]["size"].to_numpy()[:, None], sides[1]["size"].to_numpy(), percent))
        ids = np.concatenate([side["row"].to_numpy() for side in sides])
        root = local_roots(len(ids), i, j + len(sides[0]))
        return pd.DataFrame({"a": ids, "b": ids[root]}).query("a != b")

    # At most two blocks of sets in a group.
    prefixes = sets.select("row", "size", "matches", "tokens")
    stay = (_meetings(dealt, percent).join(prefixes, "row").groupBy("low", "high")
            .applyInPandas(candidates, "row long, block long, cluster long, low long, high long"))
    return (stored(stay, "shingle-meetings").join(prefixes, "row").join(members, "row").groupBy("low", "high")
            .applyInPandas(compare, "a long, b long"))


def _clusters(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``row`` and ``cluster`` of all ``sets`` with a similar one; ``members`` has the whole set of each ``row``."""
    near = components(_star_links(sets, members, percent), "shingle-groups").toDF("node", "near")
    routes = sets.select("row", "size", "routes")
    joined = routes.join(near, routes["row"] == near["node"], "left").drop("node")
    dealt = stored(_blocks(joined).withColumn("cluster", F.coalesce("near", "row")), "shingle-blocks")
    rest = _links(dealt, sets, members, percent)
    return components(near.toDF("a", "b").unionByName(rest), "shingle-groups").toDF("row", "cluster")


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id_key``, ``text_key`` and ``text`` of all ``wanted`` documents and of few others.

    Every wanted document sets the bit that its hash points to.  The bits are small
    enough to be sent to the texts.  With very many wanted documents more others pass.
    """
    bitmaps = max(1, min(MOST_BITS, BITS_EACH * wanted.count()) // BITMAP)
    at = F.pmod(F.xxhash64("id_key", "text_key"), F.lit(bitmaps * BITMAP))
    number, bit = F.shiftright(at, 15), at.bitwiseAND(F.lit(BITMAP - 1))
    bits = wanted.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    texts = docs.select(F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"), "text")
    return (texts.join(F.broadcast(bits), number == F.col("number"))
            .filter(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1).select(*texts.columns))


def _matched(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """What was ``found`` for the ``wanted`` documents, each once, with their ``row``."""
    found = found.join(wanted, ["id_key", "text_key"]).drop("id_key", "text_key")
    # Only rows that repeat both id and text would bring a set twice; nothing else is shuffled for them.
    return found.filter("not repeated").unionByName(found.filter("repeated").dropDuplicates(["row"])).drop("repeated")


def similar_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``) linked by a Jaccard similarity of at least ``percent`` / 100.

    A text's set holds its distinct runs of ``width`` words, with A-Z in lower case;
    a text with fewer words has one run of them all.  Texts without words, and null
    texts, have an empty set and link with nothing.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id``
    reachable by links), ``kept`` (true for one row of each group, with that id) and
    ``text_key``.
    """
    digest = ["n_shingles", "sum", "xor"]
    # Prefixes are only written once per class; making the sets again takes less than keeping a prefix for every row.
    rows = stored(_digests(docs, width, percent, False).withColumn("row", F.monotonically_increasing_id()), "shingle-digests")
    # Equal sets act as one from here on.
    classes = _digests(docs, width, percent, True).filter("n_shingles > 0").groupBy(*digest).agg(
        F.min(F.struct("doc_id", "text_key")).alias("own"), F.first("prefix").alias("prefix"))
    classes = stored(classes.select(*digest, "own.*", "prefix", F.monotonically_increasing_id().alias("row")), "shingle-classes")
    candidates = _candidates(classes, percent).select("row")
    # Ids alone find the texts.
    times = rows.groupBy("doc_id", "text_key").agg(F.count("*").alias("times")).filter("times > 1").toDF("id", "key", "times")
    own = classes.select("row", "doc_id", "text_key").join(candidates, "row")
    wanted = stored(own.join(times, own["doc_id"].eqNullSafe(times["id"]) & (own["text_key"] == times["key"]), "left")
                    .select("row", F.xxhash64("doc_id").alias("id_key"), "text_key", F.col("times").isNotNull().alias("repeated")),
                    "shingle-candidates")

    def longer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for s in shingle_sets(batch["text"], width):
                misses = len(s) - _needed(len(s), percent)
                out.append((len(s), s[:misses + max(misses + MATCHES, WHOLE)].view(np.int64)))
            found = pd.DataFrame(out, columns=["n_shingles", "prefix"])
            yield pd.concat([batch[["id_key", "text_key"]].reset_index(drop=True), found], axis=1)

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "members": [s.view(np.int64) for s in shingle_sets(batch["text"], width)]})

    # Texts that only have a common passage agree in many shingles; a longer prefix tells them apart.
    # It is shorter than its text, so it is made before the shuffle.
    again = _matched(_likely(docs, wanted).mapInPandas(
        longer, "id_key long, text_key long, n_shingles long, prefix array<long>"), wanted)
    closer = stored(_candidates(again, percent, longer=True), "shingle-candidates")
    # Whole sets take more room than their texts, so only those still wanted are made.
    wanted = stored(wanted.join(closer.select("row"), "row"), "shingle-ids")
    whole = stored(_matched(_likely(docs, wanted), wanted).mapInPandas(members, "row long, members array<long>"), "shingle-sets")
    cluster = (classes.select(*digest, "row").join(_clusters(closer, whole, percent), "row", "left")
               .select(*digest, F.coalesce("cluster", "row").alias("cluster")))
    # Rows with an empty set are no class; each gets a number that no class has.
    marked = (rows.join(cluster, digest, "left").withColumn("cluster", F.coalesce("cluster", -1 - F.col("row"))))
    first = marked.groupBy("cluster").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("row").alias("r"))).alias("first"))
    return marked.join(first, "cluster").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.r")).alias("kept"),
        "text_key")


def without_similar(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of similar texts, the one with the smallest ``doc_id``."""
    return only_kept(docs, similar_groups(docs, **options))

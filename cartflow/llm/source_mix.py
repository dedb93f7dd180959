"""Mixing sources to target weights by Pareto order sampling.

A source whose target is ``f`` times its size gets ``floor(f)`` whole copies of
each document for certain.  The rest of the target is a sample without
replacement: documents are ranked by random odds divided by inclusion odds, and
the first ones are taken until the words still due are reached.  The rank's cut
is found from word totals per rank bucket, then exactly within the one bucket
that holds it, so no task sorts a whole source.  One more document, the one
whose size comes closest to the words still missing, closes the gap.

The result of planning is one small row per source; applying it to documents
needs no shuffle of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.store import WORD, fresh, stored

BUCKETS = 1 << 16


def words(text: F.Column) -> F.Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words due from each source, given ``source`` and ``source_size``.

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    divide ``share`` of all words.  No target exceeds ``most`` times its source;
    the excess goes to the others by weight until none is above.  That fixed
    point caps the sources with the least room per weight first, so it follows
    from running sums over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    table = F.array(*[F.lit(float(w)) for w in weights])
    room = (sizes.withColumn("weight", F.element_at(table, (F.row_number().over(order) - 1) % len(weights) + 1))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("room", F.col("limit") / F.col("weight")))
    below = Window.orderBy("room", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("room", F.col("source").isNull(), "source").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(below), F.lit(0.0)))
             / F.sum("weight").over(rest))
    leveled = room.withColumn("level", level)
    fits = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(whole)["level"]
    return leveled.select("source", "source_size",
                          F.least(F.col("limit"), F.coalesce(fits * F.col("weight"), F.col("limit"))).alias("target"))


def _rank(doc_id: F.Column, chance: F.Column, seed: int) -> F.Column:
    """Pareto rank mapped to 0..1: random odds over inclusion odds, as a share of 1."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11).cast("double") + 0.5) / float(1 << 53)
    ratio = (draw / (1 - draw)) / (chance / (1 - chance))
    return F.when(chance > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """One row per source of ``docs`` (``doc_id``, ``text``, ``source``): how to draw its part of the mix.

    ``whole`` copies of each document, one more of those ranked up to ``cut``, and
    one more of the document ranked exactly ``closing``.
    """
    sized = stored(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(totals, weights, share, most).withColumn("copies", copies)
            .withColumn("whole", F.floor(F.col("copies") + 1e-12))
            .withColumn("chance", F.greatest(F.lit(0.0), F.col("copies") - F.col("whole")))
            .withColumn("due", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = stored(plan, "mix-targets")
    key = plan.withColumnRenamed("source", "from_source")
    ranked = (sized.join(key, F.col("source").eqNullSafe(F.col("from_source"))).filter("chance > 0 and size > 0")
              .withColumn("rank", _rank(F.col("doc_id"), F.col("chance"), seed))
              .withColumn("bucket", F.least(F.lit(BUCKETS - 1), F.floor(F.col("rank") * BUCKETS)))
              .select("source", "size", "rank", "bucket", "due"))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (ranked.groupBy("source", "bucket", "due").agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0))))
    edge = (buckets.filter("before <= due and before + words > due")
            .select(F.col("source").alias("edge_source"), F.col("bucket").alias("edge"), "before"))
    within = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_edge = (ranked.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bucket") == F.col("edge")))
               .withColumn("reached", F.col("before") + F.sum("size").over(within)))
    cuts = (at_edge.groupBy("source", "edge", "before", "due")
            .agg(F.max(F.when(F.col("reached") <= F.col("due"), F.struct("rank", "reached"))).alias("last"))
            .select(F.col("source").alias("cut_source"),
                    F.coalesce("last.rank", F.col("edge") / BUCKETS - 1e-15).alias("cut"),
                    (F.col("due") - F.coalesce("last.reached", "before")).alias("gap")))
    cuts = stored(cuts, "mix-cuts")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
               .filter((F.col("rank") > F.col("cut")) & (off < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank")).alias("best"))
               .select(F.col("source").alias("closing_source"), F.col("best.rank").alias("closing")))
    return stored(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .join(closing, F.col("source").eqNullSafe(F.col("closing_source")), "left")
        # Without a cut every document is due once more, or none.
        .select("source", "source_size", "target", "whole", "chance",
                F.coalesce("cut", F.when(F.col("chance") > 0, 1.0).otherwise(-1.0)).alias("cut"), "closing"),
        "mix-plan")


def copies_taken(docs: DataFrame, seed: int = 17, **options) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its source's plan and the number of copies the mix takes; and the names of these columns."""
    plan = mixing_plan(docs, seed=seed, **options)
    names = {c: fresh(docs, f"mix_{c}") for c in [*plan.columns, "times"]}
    plan = plan.withColumnsRenamed({c: names[c] for c in plan.columns})
    col = {c: F.col(n) for c, n in names.items()}
    rank = _rank(docs["doc_id"], col["chance"], seed)
    extra = (col["chance"] > 0) & ((rank <= col["cut"]) | F.coalesce(rank == col["closing"], F.lit(False)))
    return (docs.join(plan, docs["source"].eqNullSafe(col["source"]))
            .withColumn(names["times"], col["whole"].cast("int") + extra.cast("int"))), names


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken``.

    Sizes are words; a null text has none.  A null source is a source of its own.
    Repeated rows share their ``doc_id``'s fate.  An empty table gives an empty result.
    """
    taken, names = copies_taken(docs.select("doc_id", "text", "source"), **options)
    size = words(F.col("text"))
    return taken.select("doc_id", size.alias("size"), F.col(names["source_size"]).alias("source_size"),
                        F.col(names["target"]).alias("target"), (size * F.col(names["times"])).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    taken, names = copies_taken(docs, **options)
    again = fresh(docs, "mix_again")
    return (taken.filter(F.col(names["times"]) > 0)
            .withColumn(again, F.explode(F.sequence(F.lit(1), F.col(names["times"])))).select(*[F.col(f"`{c}`") for c in docs.columns]))

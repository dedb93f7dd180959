"""Words that are spelling variants of a more frequent one: one letter replaced, added or left out.

Every word gets a mark behind its end and is turned through all its rotations
("permuterm").  In the rotation that ends with a given letter, everything else comes
first.  Words that differ in that letter alone therefore have the same rotation up to
its last letter, and a word without the letter has just that part as a whole rotation.
Sorted by it, all neighbours of a word stand together.  Such a group holds one
word per letter of the alphabet and one without, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.store import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
_END = "$"


def word_counts(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in ``docs`` (``text``), with A-Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"({pattern})"))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (distinct ``word``, ``n``) with words one edit away: their number ``n_near`` and the ``best``.

    The best has the largest ``n``, then the smallest ``word``.
    """
    letter = F.substring("word", F.col("at"), F.lit(1))
    before = F.substring("word", F.lit(1), F.col("at") - 1)
    after = F.substring("word", F.col("at") + 1, F.length("word"))
    # Leaving out either of two equal neighbours gives one word; only the first counts.
    first = (F.col("at") == 1) | (letter != F.substring("word", F.col("at") - 1, F.lit(1)))
    places = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    skipped = places.select("word", "n", F.concat(after, F.lit(_END), before).alias("rotation"), F.lit(True).alias("skips"),
                            first.alias("first"))
    # The rotation from each letter on, and the one from the mark on.
    places = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
    before = F.substring("word", F.lit(1), F.col("at") - 1)
    whole = places.select("word", "n", F.concat(F.substring("word", F.col("at"), F.length("word")), F.lit(_END), before),
                          F.lit(False), F.lit(False))
    group = Window.partitionBy("rotation").orderBy(F.desc("n"), "word")
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skips, first = F.col("skips").cast("int"), F.col("first").cast("int")
    entry = F.struct((-F.col("n")).alias("less"), "word")
    near = F.when(F.col("skips"), F.col("in_place") - 1 + first * F.col("whole")).otherwise(F.col("without"))
    scanned = (skipped.union(whole)
               .withColumn("in_place", F.sum(skips).over(everyone)).withColumn("whole", F.sum(1 - skips).over(everyone))
               .withColumn("without", F.sum(first).over(everyone))
               .withColumn("top", F.first(entry).over(everyone)).withColumn("next", F.lead(entry).over(group))
               .filter("in_place + whole > 1")
               .select("word", near.alias("near"),
                       F.when(F.col("top.word") == F.col("word"), F.col("next")).otherwise(F.col("top")).alias("best")))
    return scanned.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.col("best.word").alias("best"), (-F.col("best.less")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` at the end of its chain of ``forms`` (``word``, ``form``; no circles).

    Each round doubles how far every word has followed its chain.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(now.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")), "spelling-roots")
        now = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, pattern: str = LETTERS) -> DataFrame:
    """Frequent words of ``docs`` (``text``) and the more frequent words that they are variants of.

    Words are maximal runs of ``pattern`` with A-Z in lower case.  Listed are those of
    ``shortest`` characters or more that occur ``least`` times or more.  A word's
    ``form`` is the most frequent word one edit away (of equals the smallest), if that
    occurs at least ``ratio`` times as often, else null.  Its ``root`` is the last of the
    forms that follow from it, or the word itself.  ``n_near`` counts the listed words one
    edit away, ``n`` and ``form_n`` are numbers of occurrences.  Null and empty texts have
    no words; repeated rows count again; without documents nothing is returned.
    """
    words = stored(word_counts(docs, pattern).filter((F.col("n") >= least) & (F.length("word") >= shortest)), "spelling-words")
    near = near_words(words)
    takes = F.col("best_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(takes, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(takes, F.col("best_n")).alias("form_n")), "spelling-forms")
    return found.join(roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

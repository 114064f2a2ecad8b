"""Pairs of names that share many of their words, without comparing all pairs.

Two sets of words are similar when the words in both are at least half of the
words in either. Such sets, if both have two words or more, have at least two
words in common, and the two rarest of these are among the rarest of each set.
So every set is indexed by the pairs of its rarest words, and only sets with a
pair in common meet. A word that very many names share brings none together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 0.5


def words(name: Column) -> Column:
    """The different words of a name in lower case, sorted; white space of any
    kind separates them."""
    parts = F.split(F.lower(name), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(parts, lambda w: w != "")))


def _keys(rare: Column, size: Column, other_first: bool) -> Column:
    """Index keys of a set from its words, rarest first.

    Sets of one word can only be similar to sets of up to two words that hold
    it. These keys carry both sizes, so that sets of two words don't meet."""
    def sized(word: Column, own: int, other: int) -> Column:
        sizes = (other, own) if other_first else (own, other)
        return F.concat(F.lit("{}{} ".format(*sizes)), word)

    short = F.when(size == 1, F.array(sized(rare[0], 1, 1), sized(rare[0], 1, 2))).when(
        size == 2, F.transform(rare, lambda w: sized(w, 2, 1))).otherwise(F.array().cast("array<string>"))
    # At least half of a set's words are in a similar one. The second of them,
    # in order of rarity, has all others behind it.
    common = F.greatest(F.lit(2), F.ceil(size / 2).cast("int"))
    first = F.slice(rare, F.lit(1), size - common + 2)
    pairs = F.flatten(F.transform(first, lambda a, i: F.transform(
        F.slice(first, i + 2, F.size(first)), lambda b: F.concat_ws(" ", a, b))))
    return F.concat(short, F.when(size > 1, pairs).otherwise(F.array().cast("array<string>")))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(left_id, right_id, score)`` of all pairs of ids that have names with a
    similarity of ``LEAST`` or more; the highest, if several have.

    Both tables are ``(id, name)``. The similarity is the number of words in
    both names divided by the number in either. Null names and names without
    words are similar to none. Equal sets of words are compared once, however
    many ids have them."""
    named = [side.select("id", words(F.col("name")).alias("words")).filter(F.size("words") > 0).distinct()
             for side in (left, right)]
    sets = [side.select("words").distinct() for side in named]
    each = sets[0].union(sets[1]).distinct().select("words", F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count("*").alias("n"))
    ordered = each.join(rarity, "word").groupBy("words").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"]).alias("rare"))
    keyed = [side.join(ordered, "words").select(
        F.col("words").alias(name), F.explode(_keys(F.col("rare"), F.size("rare"), name == "b")).alias("key"))
        for side, name in zip(sets, "ab", strict=True)]
    both = F.size(F.array_intersect("a", "b"))
    score = both / (F.size("a") + F.size("b") - both)
    found = keyed[0].join(keyed[1], "key").filter(score >= LEAST).select("a", "b").distinct()
    return (found.withColumn("score", score)
            .join(named[0].select(F.col("id").alias("left_id"), F.col("words").alias("a")), "a")
            .join(named[1].select(F.col("id").alias("right_id"), F.col("words").alias("b")), "b")
            .groupBy("left_id", "right_id").agg(F.max("score").alias("score")))

"""Mixing sources to target weights by repeating and dropping documents.

Each source gets a target number of words. A document of a source with rate
``target / size`` is emitted ``floor(rate)`` times, and once more if a hash
of the document falls below the rate's fraction. All of it is Spark SQL
functions over aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick, rows_of, with_row
from tripleframes.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
SEEDS = 32


def words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
            max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources take the ``weights`` in turn, in code-point order with null last,
    and divide ``share`` of all words by weight. No target passes
    ``max_repeats`` times its source's size; what is cut off goes to the
    others by weight, until none is above. That is one common level of words
    per weight, which the sums over the sources below it give directly.

    There is one row per source here, so the windows hold the list of
    sources, never documents.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)
    held = sizes.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources that reach their limit first come first.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = F.max((F.col("total") - F.col("before")) / F.col("rest")).over(everything)
    return (held.withColumns({"total": total, "before": before, "rest": rest})
            .withColumn("level", level)
            .select("source", "source_size",
                    F.least("most", F.greatest(F.col("level"), F.lit(0.0)) * F.col("weight"))
                    .alias("target")))


def _draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def copies(key: Column, rate: Column, seed: Column) -> Column:
    """How often the mix emits a document."""
    whole = F.floor(rate)
    return (whole + F.when(_draw(key, seed) < rate - whole, 1).otherwise(0)).cast("long")


def mixing_rates(sizes: DataFrame, **options) -> DataFrame:
    """``(source, source_size, target, rate, seed)`` from ``(key, source, size)``.

    One long document can take a small source far from its target, so of
    ``SEEDS`` seeds each source gets the one whose draws come nearest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = cut_lineage(targets(totals, **options).withColumn("rate", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "rates")
    drawn = _of_source(sizes, rates).groupBy("source", "target").agg(F.array(*(
        F.sum(F.col("size") * copies(F.col("key"), F.col("rate"), F.lit(s)))
        for s in range(SEEDS))).alias("taken"))
    nearest = F.array_min(F.transform("taken", lambda t, i: F.struct(
        F.abs(t - F.col("target")).alias("off"), i.alias("seed"))))
    seeds = drawn.select(F.col("source").alias("of"), nearest["seed"].alias("seed"))
    return cut_lineage(rates.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "rates")


def _of_source(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows with their source's rates. The rates are a written table, whose
    known size lets Spark broadcast it only when that is small."""
    return docs.join(rates.withColumnRenamed("source", "of"),
                     F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    held = pick(docs, id_column, text_column, source_column).toDF("id", "text", "source")
    return cut_lineage(held.select(
        "id", F.xxhash64("id", "text").alias("key"), "source", words(F.col("text")).alias("size")),
        "sizes")


def mixed_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", **options) -> DataFrame:
    """What the mix takes of each document: ``(id, size, source_size, target,
    taken)``, in words.

    Null and empty texts have size 0 and a source of only such texts has
    target 0. A null source is a source. Rows that repeat in id and text
    share one draw. An empty table gives an empty one.
    """
    sizes = _sized(docs, id_column, text_column, source_column)
    return _of_source(sizes, mixing_rates(sizes, **options)).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.col("size") * copies(F.col("key"), F.col("rate"), F.col("seed"))).alias("taken"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    rates = mixing_rates(_sized(docs, id_column, text_column, source_column), **options)
    held = with_row(docs, id_column, text_column, source_column).toDF("id", "text", "source", "row")
    taken = _of_source(held, rates).select("row", copies(
        F.xxhash64("id", "text"), F.col("rate"), F.col("seed")).alias("copies"))
    repeated = taken.filter(F.col("copies") > 0).select(
        "row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
    return rows_of(repeated, docs.columns)

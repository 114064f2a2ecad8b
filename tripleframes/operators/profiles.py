"""Profiles of graph tables and job outputs, for sizing and skew planning.

Exact profiles are grouped aggregations; the cheap ones use sketches
(HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles) whose
partial states merge map-side, so no key ever needs one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.operators.patterns import graph

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is a five-sigma event.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def _tagged(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        t.select(F.lit(name).alias("table_name"), "subject", "predicate", "object")
        for name, t in tables.items()
    ])


def predicate_usage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and predicate of each graph (distinct triples, null objects
    ignored): triples, distinct subjects, and triples by object kind."""
    g = reduce(DataFrame.unionByName, [
        graph(t).filter(F.col("object").isNotNull()).select(F.lit(n).alias("table_name"), "*")
        for n, t in tables.items()
    ])
    k = F.col("object.kind")
    return g.groupBy("table_name", "predicate").agg(
        F.count("*").cast("long").alias("triples"),
        F.countDistinct("subject").cast("long").alias("subjects"),
        F.sum((k == vocab.URI).cast("long")).alias("iri_objects"),
        F.sum((k == vocab.LITERAL).cast("long")).alias("literal_objects"),
        F.sum((k == vocab.BNODE).cast("long")).alias("blank_objects"),
    )


def approx_distinct_subjects(tables: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per table and predicate, an estimate of distinct subjects (any
    object, null included), from a HyperLogLog++ sketch."""
    return _tagged(tables).groupBy("table_name", "predicate").agg(
        F.approx_count_distinct("subject", rsd).cast("long").alias("subjects_est"))


def subject_size_quantiles(sizes: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, n_values_est)`` from per-subject sizes ``(subject, n_values)``;
    the quantiles come from a sketch, ``q = 1.0`` is the exact maximum."""
    agg = sizes.agg(
        F.percentile_approx("n_values", list(qs), accuracy).alias("_qs"),
        F.max("n_values").alias("_max"),
    )
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("_qs")[i].alias("v"))
            for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("v")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.v").cast("long").alias("n_values_est")
    ).filter(F.col("n_values_est").isNotNull())


def neighbour_fanout(edges: DataFrame, table: DataFrame) -> DataFrame:
    """Per node reached by member edges ``(root, p_root, node)``: distinct
    edges, distinct triples of the node (possibly 0), and their product."""
    fan_in = edges.distinct().groupBy("node").agg(F.count("*").cast("long").alias("edges"))
    own = (graph(table).join(fan_in.select(F.col("node").alias("subject")), "subject", "left_semi")
           .groupBy(F.col("subject").alias("node")).agg(F.count("*").cast("long").alias("triples")))
    return fan_in.join(own, "node", "left").select(
        "node", "edges", F.coalesce("triples", F.lit(0)).cast("long").alias("triples"),
    ).withColumn("solutions", F.col("edges") * F.col("triples"))


def files_without_values(table: DataFrame) -> DataFrame:
    """``(file, columns)``: files of a table with rows but, in some columns, no
    value at all."""
    counts = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *(F.count(c).alias(c) for c in table.columns))
    empty = F.filter(F.array(*(F.when(F.col(c) == 0, F.lit(c)) for c in table.columns)),
                     lambda c: c.isNotNull())
    return counts.select("file", empty.alias("columns")).filter(F.size("columns") > 0)


def load_validation(table: DataFrame) -> DataFrame:
    """Each row of a graph table with the first failing check, or ``ok``."""
    o = F.col("object")
    k = o["kind"]
    dt = o["datatype"]
    lang = o["lang"]
    bad_term = (
        (k.isin(vocab.URI, vocab.BNODE) & (dt.isNotNull() | lang.isNotNull()))
        | ((k == vocab.LITERAL) & dt.isNull())
        | (lang.isNotNull() & (F.coalesce(dt, F.lit("")) != vocab.RDF_LANG_STRING))
        | ((k == vocab.BNODE) & ~F.coalesce(o["value"].startswith("_:"), F.lit(False)))
    )
    subj = F.col("subject")
    bad_subject = subj.isNull() | (subj == "") | subj.rlike(r"\s")
    reason = (
        F.when(o.isNull(), F.lit("null_object"))
        .when(~F.coalesce(k.isin(vocab.URI, vocab.LITERAL, vocab.BNODE), F.lit(False)),
              F.lit("bad_kind"))
        .when(F.coalesce(bad_term, F.lit(False)), F.lit("bad_term"))
        .when(bad_subject, F.lit("bad_subject"))
        .otherwise(F.lit("ok"))
    )
    return table.withColumn("reason", reason)

"""Turning configured sources into the weighted solution bag of a job.

Each source names a graph table and a query kind; its raw solutions are the
pattern's triples (before cleaning), optionally capped at whole pages, then
cleaned with the source's own exclusion patterns. The union over a job's
sources, tagged with ``source_rank`` and ``role``, is the job's bag of
triples: ``(source_rank, role, subject, predicate, object, n)`` where ``n``
is the number of identical solutions a row stands for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripleframes import vocab
from tripleframes.operators import patterns
from tripleframes.operators.clean import clean_solutions, cleaning_rule
from tripleframes.operators.limits import bounded
from tripleframes.plans.settings import JobSettings, SourceSettings
from tripleframes.schema import TERM

WEIGHTED_SOLUTIONS = T.StructType([
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("predicate", T.StringType()),
    T.StructField("object", TERM),
    T.StructField("n", T.LongType()),
])


def raw_solutions(table: DataFrame, src: SourceSettings) -> DataFrame:
    """Weighted raw solutions ``(subject, predicate, object, n)`` of one
    source's pattern, before limits and cleaning."""
    pred = src.membership_predicate
    kind = src.query_kind
    if kind == vocab.MEMBERS:
        return patterns.describe_class(table, src.class_iri, pred).withColumn(
            "n", F.lit(1).cast("long"))
    if kind == vocab.NEIGHBOURS:
        return patterns.neighbour_solutions(table, src.class_iri, pred)
    if kind == vocab.SAMEAS:
        return patterns.sameas_solutions(table, src.class_iri, src.subject_regex, pred)
    if kind == vocab.NEIGHBOUR_SAMEAS:
        return patterns.neighbour_sameas_solutions(table, src.class_iri, src.subject_regex, pred)
    raise ValueError(f"unknown query kind {kind!r} (source {src.job_name}/{src.source_rank})")


def describe_source(table: DataFrame, src: SourceSettings) -> DataFrame:
    """Raw solutions, one row each, with the pattern's extra variables."""
    pred = src.membership_predicate
    kind = src.query_kind
    if kind == vocab.MEMBERS:
        return patterns.describe_class(table, src.class_iri, pred)
    if kind == vocab.NEIGHBOURS:
        return patterns.describe_neighbours(table, src.class_iri, pred)
    if kind == vocab.SAMEAS:
        return patterns.describe_sameas(table, src.class_iri, src.subject_regex, pred)
    if kind == vocab.NEIGHBOUR_SAMEAS:
        return patterns.describe_neighbour_sameas(table, src.class_iri, src.subject_regex, pred)
    raise ValueError(f"unknown query kind {kind!r}")


def source_solutions(table: DataFrame, src: SourceSettings, *, apply_limit: bool = True,
                     clean: bool = True) -> DataFrame:
    """One source's weighted solutions, capped (raw) and then cleaned."""
    sol = raw_solutions(table, src)
    if apply_limit:
        sol = bounded(sol, src.row_limit, src.page_size, weight_col="n")
    if clean:
        sol = clean_solutions(sol, list(src.exclude_patterns) if src.exclude_patterns is not None else None)
    return sol.select(
        F.lit(src.source_rank).cast("int").alias("source_rank"),
        F.lit(src.role).alias("role"),
        "subject", "predicate", "object", "n",
    )


def empty_solutions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], WEIGHTED_SOLUTIONS)


def union_solutions(spark: SparkSession, frames: list[DataFrame]) -> DataFrame:
    """Bag union; an empty list gives an empty frame with the same columns."""
    if not frames:
        return empty_solutions(spark)
    return reduce(DataFrame.unionByName, frames)


def job_solutions(spark: SparkSession, tables, job: JobSettings,
                  sources: tuple[SourceSettings, ...] | None = None, *,
                  apply_limit: bool = True) -> DataFrame:
    """The cleaned, weighted bag of triples of a job (or of some of its
    sources), every source from its own graph table."""
    chosen = job.sources if sources is None else sources
    frames = [
        source_solutions(tables.graph_table(s.graph_table), s, apply_limit=apply_limit)
        for s in chosen
        if not (apply_limit and s.row_limit == 0)
    ]
    return union_solutions(spark, frames)


def cleaning_audit(tables, job: JobSettings) -> DataFrame:
    """Per source and cleaning rule, the raw solutions it removed or kept."""
    frames = []
    for s in job.sources:
        sol = bounded(raw_solutions(tables.graph_table(s.graph_table), s),
                      s.row_limit, s.page_size, weight_col="n")
        pats = list(s.exclude_patterns) if s.exclude_patterns is not None else None
        frames.append(sol.select(
            F.lit(s.source_rank).cast("int").alias("source_rank"),
            cleaning_rule(pats).alias("rule"), "n"))
    if not frames:
        raise ValueError(f"job {job.job_name!r} has no sources")
    return (reduce(DataFrame.unionByName, frames)
            .groupBy("source_rank", "rule").agg(F.sum("n").cast("long").alias("solutions")))

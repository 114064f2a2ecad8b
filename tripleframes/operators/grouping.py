"""One record per subject: each predicate mapped to all its values.

The record is kept flat, one row per ``(subject, predicate, pos)``, rather
than as a map column: a subject's values never have to fit in one row or
one task, and positions are assigned by the range-partitioned numbering of
:mod:`tripleframes.operators.ordering`.

Value order within a predicate: later sources first, then IRIs before
literals, then value, datatype and language in code-point order (null read
as empty). Repeats stay, so equal values take consecutive positions.
Per-subject summaries (type, first datatype) are plain aggregations whose
partial results combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.operators.ordering import ordered_positions

FLAT = ["subject", "predicate", "source_rank", "kind", "value", "datatype", "lang", "n"]


def flat_solutions(solutions: DataFrame) -> DataFrame:
    """Weighted solutions with the object spread over flat columns."""
    return solutions.select(
        "subject", "predicate", "source_rank",
        F.col("object.kind").alias("kind"), F.col("object.value").alias("value"),
        F.col("object.datatype").alias("datatype"), F.col("object.lang").alias("lang"),
        "n",
    )


def value_order() -> list[Column]:
    """Sort key of values within a predicate, over flat columns."""
    return [
        (-F.col("source_rank")).alias("_o_rank"),
        F.when(F.col("kind") == vocab.URI, 0).otherwise(1).alias("_o_kind"),
        F.coalesce(F.col("value"), F.lit("")).alias("_o_value"),
        F.coalesce(F.col("datatype"), F.lit("")).alias("_o_datatype"),
        F.coalesce(F.col("lang"), F.lit("")).alias("_o_lang"),
    ]


def _first(cols: list[str]) -> Column:
    """The smallest row in value order, as a struct carrying ``cols``."""
    keys = [c for c in value_order()]
    return F.min(F.struct(*keys, *[F.col(c).alias(c) for c in cols]))


def group_subjects(solutions: DataFrame) -> DataFrame:
    """Flat subject records: ``(subject, predicate, pos, kind, value,
    datatype, lang)``, one row per solution."""
    flat = flat_solutions(solutions)
    numbered = ordered_positions(
        flat, ["subject", "predicate"], value_order(), pos_col="pos", weight_col="n"
    )
    return numbered.select("subject", "predicate", "pos", "kind", "value", "datatype", "lang")


def subject_sizes(solutions: DataFrame) -> DataFrame:
    """Per subject: values (repeats counted) and distinct predicates."""
    return solutions.groupBy("subject").agg(
        F.sum("n").cast("long").alias("n_values"),
        F.countDistinct("predicate").cast("int").alias("n_predicates"),
    )


def subject_types(solutions: DataFrame) -> DataFrame:
    """Subjects that have an rdf:type: ``(subject, type)`` where type is the
    first rdf:type value when it is an IRI, else null."""
    first = (
        flat_solutions(solutions)
        .filter(F.col("predicate") == vocab.RDF_TYPE)
        .groupBy("subject")
        .agg(_first(["kind", "value"]).alias("_f"))
    )
    return first.select(
        "subject", F.when(F.col("_f.kind") == vocab.URI, F.col("_f.value")).alias("type")
    )


def subject_type(solutions: DataFrame) -> DataFrame:
    """Every grouped subject with its type (null when untyped). The
    "instance of" property selects members but never types them, and
    excluded features do not apply here. One aggregation over all
    subjects: only rdf:type values compete for the minimum."""
    flat = flat_solutions(solutions)
    typed = F.when(F.col("predicate") == vocab.RDF_TYPE,
                   F.struct(*value_order(), F.col("kind").alias("kind"),
                            F.col("value").alias("value")))
    first = flat.groupBy("subject").agg(F.min(typed).alias("_f"))
    return first.select(
        "subject", F.when(F.col("_f.kind") == vocab.URI, F.col("_f.value")).alias("type"))


def subject_property_types(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """``(subject, predicate, datatype)``: datatype of the first literal of
    each non-excluded predicate that has one; IRIs are skipped."""
    lit = flat_solutions(solutions).filter(F.col("kind") == vocab.LITERAL)
    if excluded:
        lit = lit.filter(~F.col("predicate").isin(list(excluded)))
    return lit.groupBy("subject", "predicate").agg(_first(["datatype"]).alias("_f")).select(
        "subject", "predicate", F.col("_f.datatype").alias("datatype")
    )


def subject_literals(solutions: DataFrame) -> DataFrame:
    """Each predicate's literals with datatype and language, in value order:
    ``(subject, predicate, pos, value, datatype, lang)``. A predicate with
    IRI values only gives one row with null pos, value, datatype, lang."""
    flat = flat_solutions(solutions)
    lit = flat.filter(F.col("kind") == vocab.LITERAL)
    numbered = ordered_positions(
        lit, ["subject", "predicate"], value_order(), pos_col="pos", weight_col="n"
    ).select("subject", "predicate", "pos", "value", "datatype", "lang")
    iri_only = (
        flat.select("subject", "predicate").distinct()
        .join(lit.select("subject", "predicate").distinct(), ["subject", "predicate"], "left_anti")
        .select("subject", "predicate", F.lit(None).cast("int").alias("pos"),
                F.lit(None).cast("string").alias("value"),
                F.lit(None).cast("string").alias("datatype"),
                F.lit(None).cast("string").alias("lang"))
    )
    return numbered.unionByName(iri_only)


def predicate_values(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """``(subject, predicate, n_values)`` for predicates not excluded."""
    sol = solutions
    if excluded:
        sol = sol.filter(~F.col("predicate").isin(list(excluded)))
    return sol.groupBy("subject", "predicate").agg(F.sum("n").cast("int").alias("n_values"))


def multi_typed_subjects(solutions: DataFrame) -> DataFrame:
    """Subjects whose rdf:type values hold at least two distinct terms:
    ``(subject, n_types, n_values, chosen_type)``."""
    types = solutions.filter(F.col("predicate") == vocab.RDF_TYPE)
    per_term = types.groupBy("subject", "object").agg(F.sum("n").alias("_n"))
    many = per_term.groupBy("subject").agg(
        F.count("*").cast("int").alias("n_types"), F.sum("_n").cast("int").alias("n_values")
    ).filter(F.col("n_types") >= 2)
    return many.join(subject_types(solutions), "subject", "left").select(
        "subject", "n_types", "n_values", F.col("type").alias("chosen_type")
    )

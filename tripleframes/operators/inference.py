"""Descriptive schema per entity type, inferred from the data.

For each type (from the subjects' types; untyped subjects form one group
with a null name) the schema lists the union of its subjects' literal
predicates, each with one datatype: that of the predicate's first literal
in value order, and across subjects the smallest in code-point order.
The inference is two aggregations whose partial results combine map-side,
so a type with many subjects never needs one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleframes.functions.keys import clean_key
from tripleframes.operators.documents import NONE_TYPE, document_values
from tripleframes.operators.grouping import subject_property_types, subject_type


def _typed_properties(solutions: DataFrame, excluded) -> tuple[DataFrame, DataFrame]:
    types = subject_type(solutions)
    props = subject_property_types(solutions, excluded).join(types, "subject", "left")
    return types, props


def infer_schema(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """``(name, predicate, datatype)``; a type without literal predicates
    gives one row with null predicate and datatype."""
    return schema_of_values(document_values(solutions, excluded))


def schema_of_values(values: DataFrame) -> DataFrame:
    """The schema of :func:`infer_schema` from the values of documents."""
    # Subjects without literals only tell that their type exists.
    defined = values.filter(F.coalesce("leads", F.lit(True))).groupBy(
        F.col("type").alias("name"), "predicate").agg(F.min("datatype").alias("datatype"))
    # One row per type and predicate: a bounded window.
    known = F.max("predicate").over(Window.partitionBy("name"))
    return defined.withColumn("_known", known).filter(
        F.col("predicate").isNotNull() | F.col("_known").isNull()).drop("_known")


def schema_documents(schema: DataFrame) -> DataFrame:
    """Index-ready schema rows ``(name, key, datatype)``: the untyped group
    is named ``none``, predicates become field names, and when predicates
    of one type share a field name the smallest raw IRI keeps it."""
    named = schema.select(
        F.coalesce("name", F.lit(NONE_TYPE)).alias("name"), "predicate", "datatype",
        clean_key("predicate").alias("key"))
    with_pred = named.filter(F.col("predicate").isNotNull()).groupBy("name", "key").agg(
        F.min(F.struct("predicate", "datatype")).alias("_w")).select(
        "name", "key", F.col("_w.datatype").alias("datatype"))
    empty = named.filter(F.col("predicate").isNull()).select(
        "name", F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("datatype"))
    return with_pred.unionByName(empty)


def datatype_conflicts(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """Per type and predicate seen with two or more first-literal datatypes:
    ``(type, predicate, datatype, subjects, chosen)``; ``chosen`` marks the
    smallest datatype, the one the schema keeps."""
    _, props = _typed_properties(solutions, excluded)
    counts = props.groupBy(
        F.coalesce("type", F.lit(NONE_TYPE)).alias("type"), "predicate", "datatype"
    ).agg(F.count("*").cast("long").alias("subjects"))
    # One row per distinct datatype of a (type, predicate): a handful per window.
    w = Window.partitionBy("type", "predicate")
    return (counts
            .withColumn("_k", F.count("*").over(w))
            .withColumn("_min", F.min("datatype").over(w))
            .filter(F.col("_k") >= 2)
            .select("type", "predicate", "datatype", "subjects",
                    (F.col("datatype") == F.col("_min")).alias("chosen")))

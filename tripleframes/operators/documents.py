"""Search documents: one per subject, with literal features under field names.

A document has an id (the subject), a type (the subject's type or
``none``) and features: for each predicate that is not excluded and has
literal values, the values' strings in value order under the predicate's
field name. Links, datatypes and languages are dropped, so ``"Acme"@en``
and ``"Acme"@de`` are two equal values. When two predicates of one subject
give the same field name, the smallest raw IRI keeps it.

Documents are flat: one row per feature value ``(id, type, key, pos,
value)``; a document without features is one row with null key, pos and
value. The label and name search groups collect the values of fields whose
names end in ``label`` / ``:name``, sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.functions.keys import GROUP_SUFFIXES, clean_key, in_group
from tripleframes.operators.grouping import flat_solutions, subject_type, value_order
from tripleframes.operators.joins import bounded_broadcast
from tripleframes.operators.ordering import (
    HOT_GROUP_ROWS,
    expand_weights,
    hot_groups,
    ordered_positions,
)
from tripleframes.session import cut_lineage

NONE_TYPE = "none"


def feature_predicates(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """``(subject, predicate, key)``: predicates that could become features
    (not excluded, at least one literal), with their field names."""
    lit = solutions.filter(F.col("object.kind") == vocab.LITERAL)
    if excluded:
        lit = lit.filter(~F.col("predicate").isin(list(excluded)))
    return lit.select("subject", "predicate").distinct().withColumn("key", clean_key("predicate"))


def winning_predicates(candidates: DataFrame) -> DataFrame:
    """Per subject and field name, the smallest raw IRI among candidates."""
    return candidates.groupBy("subject", "key").agg(F.min("predicate").alias("predicate"))


def weighted_features(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """Feature values in weighted form, before positions: ``(id, key,
    value, source_rank, kind, datatype, lang, n)``."""
    lit = flat_solutions(solutions).filter(F.col("kind") == vocab.LITERAL)
    if excluded:
        lit = lit.filter(~F.col("predicate").isin(list(excluded)))
    winners = (lit.groupBy("subject", clean_key("predicate").alias("key"))
               .agg(F.min("predicate").alias("predicate")))
    return lit.join(winners, ["subject", "predicate"], "inner").select(
        F.col("subject").alias("id"), "key", "value", "source_rank", "kind", "datatype", "lang", "n"
    )


def literal_features(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """``(id, key, pos, value)``: feature values in value order."""
    return number_features(weighted_features(solutions, excluded))


def number_features(wf: DataFrame) -> DataFrame:
    """Positions of weighted feature values within each field."""
    numbered = ordered_positions(wf, ["id", "key"], value_order(), pos_col="pos", weight_col="n")
    return numbered.select("id", "key", "pos", "value")


def document_types(solutions: DataFrame) -> DataFrame:
    """``(id, type)`` for every subject, ``none`` when untyped."""
    return subject_type(solutions).select(
        F.col("subject").alias("id"), F.coalesce("type", F.lit(NONE_TYPE)).alias("type")
    )


def assemble_documents(types: DataFrame, features: DataFrame) -> DataFrame:
    """Flat documents from ``(id, type)`` and ``(id, key, pos, value)``."""
    return types.join(features, "id", "left").select("id", "type", "key", "pos", "value")


def document_values(solutions: DataFrame, excluded: list[str] | tuple = (),
                    hot_subject_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """All that documents and schema need, materialised: ``(id, type, predicate,
    key, pos, value, datatype, n, wins, leads)``.

    A row that ``wins`` is a feature value with ``n`` copies from ``pos`` on. One
    that ``leads`` is the first literal of its predicate, which gives the
    property's datatype. A subject without literals has one row without either;
    ``type`` is null for untyped ones.

    Literals are dealt out by subject once. Subjects with more than
    ``hot_subject_rows`` of them are spread over tasks instead.
    """
    lit = flat_solutions(solutions).filter(F.col("kind") == vocab.LITERAL)
    if excluded:
        lit = lit.filter(~F.col("predicate").isin(list(excluded)))
    lit = lit.select(F.col("subject").alias("id"), clean_key("predicate").alias("key"), "predicate",
                     "source_rank", "kind", "value", "datatype", "lang", "n")
    hot = hot_groups(lit, ["id"], hot_subject_rows)
    values = _values_by_subject(lit if hot is None else lit.join(hot, "id", "left_anti"))
    if hot is not None:
        values = values.unionByName(_values_across_tasks(lit.join(F.broadcast(hot), "id", "left_semi")))
    types = subject_type(solutions).withColumnRenamed("subject", "id")
    return cut_lineage(types.join(values, "id", "left"), "values")


def _values_by_subject(lit: DataFrame) -> DataFrame:
    w = Window.partitionBy("id", "key").orderBy("predicate", *value_order())
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The window and the join with types both use this exchange.
    return lit.repartition("id").select(
        "id", "predicate", "key", (F.sum("n").over(so_far) - F.col("n")).alias("pos"), "value",
        "datatype", "n", (F.first("predicate").over(so_far) == F.col("predicate")).alias("wins"),
        (~F.lag("predicate").over(w).eqNullSafe(F.col("predicate"))).alias("leads")
    ).filter("wins or leads")


def _values_across_tasks(lit: DataFrame) -> DataFrame:
    winners = winning_predicates(lit.withColumnRenamed("id", "subject")).withColumnRenamed("subject", "id")
    placed = ordered_positions(lit.join(winners, ["id", "key", "predicate"]), ["id", "key"],
                               value_order(), weight_col="n")
    first = lit.groupBy("id", "predicate", "key").agg(
        F.min(F.struct(*value_order(), "datatype")).alias("_f"))
    text, number = F.lit(None).cast("string"), F.lit(None).cast("long")
    return placed.select(
        "id", "predicate", "key", F.col("pos").cast("long").alias("pos"), "value", "datatype",
        F.lit(1).cast("long").alias("n"), F.lit(True).alias("wins"), F.lit(False).alias("leads")
    ).unionByName(first.select(
        "id", "predicate", "key", number.alias("pos"), text.alias("value"),
        F.col("_f.datatype").alias("datatype"), number.alias("n"), F.lit(False).alias("wins"),
        F.lit(True).alias("leads")))


def weighted_documents(values: DataFrame) -> DataFrame:
    """``(id, type, key, pos, value, n)`` from :func:`document_values`: ``n``
    copies of a value at positions from ``pos`` on."""
    return values.filter(F.coalesce("wins", F.lit(True))).select(
        "id", F.coalesce("type", F.lit(NONE_TYPE)).alias("type"), "key", "pos", "value",
        F.coalesce("n", F.lit(1)).alias("n"))


def flat_documents(weighted: DataFrame) -> DataFrame:
    """Flat documents, one row for each copy of a value."""
    return expand_weights(weighted, "n", index_col="_i").select(
        "id", "type", "key", (F.col("pos") + F.col("_i")).cast("int").alias("pos"), "value")


def subject_documents(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """Flat search documents ``(id, type, key, pos, value)`` of a job."""
    return flat_documents(weighted_documents(document_values(solutions, excluded)))


def values_by_field(documents: DataFrame) -> DataFrame:
    """``(id, type, key, values)`` from flat documents, each field's values in
    order, and dealt out by id. With a column ``n``, each row stands for that many
    copies of its value. A document without features has a null key."""
    rows = documents.repartition("id").groupBy("id", "type", "key")
    if "n" not in documents.columns:
        return rows.agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_v")).select(
            "id", "type", "key", F.col("_v.value").alias("values"))
    return rows.agg(F.sort_array(F.collect_list(F.struct("pos", "value", "n"))).alias("_v")).select(
        "id", "type", "key", F.flatten(F.transform(
            "_v", lambda x: F.array_repeat(x["value"], x["n"].cast("int")))).alias("values"))


def search_group(solutions: DataFrame, excluded: list[str] | tuple, suffix: str) -> DataFrame:
    """``(id, pos, value)``: values of a document's fields whose names end
    in ``suffix`` (case-sensitive), sorted by code point, repeats kept."""
    return group_values(weighted_features(solutions, excluded), suffix)


def group_values(wf: DataFrame, suffix: str) -> DataFrame:
    """Search-group positions from weighted feature values."""
    wf = wf.filter(in_group("key", suffix))
    numbered = ordered_positions(
        wf.select("id", "value", "n"), ["id"], [F.col("value").alias("_o_value")],
        pos_col="pos", weight_col="n",
    )
    return numbered.select("id", "pos", "value")


def labels_group(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    return search_group(solutions, excluded, GROUP_SUFFIXES["labelsGroup"])


def names_group(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    return search_group(solutions, excluded, GROUP_SUFFIXES["namesGroup"])


def search_index_documents(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """Documents as indexed, flat: ``(id, type, field, key, pos, value)``
    with field ``features``, ``labelsGroup`` or ``namesGroup``."""
    types = document_types(solutions)
    # The feature values feed three numberings; materialise them once.
    wf = cut_lineage(weighted_features(solutions, excluded), "features")
    docs = assemble_documents(types, number_features(wf)).select(
        "id", "type", F.lit("features").alias("field"), "key", "pos", "value")
    out = docs
    for field, suffix in GROUP_SUFFIXES.items():
        grp = group_values(wf, suffix).join(types, "id").select(
            "id", "type", F.lit(field).alias("field"), F.lit(None).cast("string").alias("key"),
            "pos", "value")
        out = out.unionByName(grp)
    return out


def key_collisions(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """Predicates whose field names collide: ``(key, predicate, subjects,
    lost)``; ``lost`` counts subjects where a smaller raw IRI with the same
    field name is also a possible feature."""
    cand = feature_predicates(solutions, excluded)
    colliding = (cand.select("key", "predicate").distinct()
                 .groupBy("key").agg(F.count("*").alias("_k")).filter(F.col("_k") >= 2)
                 .select("key"))
    c = cand.join(bounded_broadcast(colliding), "key", "left_semi")
    mins = c.groupBy("subject", "key").agg(F.min("predicate").alias("_min"))
    return (c.join(mins, ["subject", "key"])
            .groupBy("key", "predicate")
            .agg(F.count("*").cast("long").alias("subjects"),
                 F.sum(F.when(F.col("predicate") > F.col("_min"), 1).otherwise(0))
                 .cast("long").alias("lost")))


def type_histogram(documents: DataFrame) -> DataFrame:
    """``(type, documents, with_features)`` over flat documents."""
    per_doc = documents.groupBy("id", "type").agg(
        F.max(F.col("key").isNotNull().cast("int")).alias("_f"))
    return per_doc.groupBy("type").agg(
        F.count("*").cast("long").alias("documents"),
        F.sum("_f").cast("long").alias("with_features"),
    )


def document_sizes(solutions: DataFrame, excluded: list[str] | tuple = ()) -> DataFrame:
    """Per document: ``(id, type, n_fields, n_values)``, to size index
    records and shards before a write. Counted from weighted values, so no
    value is copied or numbered."""
    wf = weighted_features(solutions, excluded)
    per_doc = wf.groupBy("id").agg(
        F.countDistinct("key").cast("int").alias("n_fields"),
        F.sum("n").cast("long").alias("n_values"))
    return document_types(solutions).join(per_doc, "id", "left").select(
        "id", "type", F.coalesce("n_fields", F.lit(0)).alias("n_fields"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))

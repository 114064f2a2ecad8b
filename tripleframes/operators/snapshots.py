"""Index snapshots: reading, comparing and upserting documents by id.

A snapshot table has one row per document: ``doc_id, doc_type, features
(list<struct<name, values>>), indexed_at``. Upserting new documents
replaces every old document with the same id, whole, and keeps the rest
unchanged; the merged snapshot is written to a new location so the old one
stays as it was. Comparison does not rebuild documents: their ``(key, pos,
value)`` rows are matched by aggregations that combine map-side, whatever a
document's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes.operators.documents import values_by_field
from tripleframes.schema import INDEX_FEATURES

KEPT = "kept"
NEW = "new"


def snapshot_rows(snapshot: DataFrame, *more: str) -> DataFrame:
    """Flat ``(id, type, key, pos, value)`` of a snapshot, and ``more`` of its
    columns, values in stored order; a document without feature values gives one
    null row."""
    filled = F.filter("features", lambda f: F.coalesce(F.size(f["values"]), F.lit(0)) > 0)
    return snapshot.select(
        F.col("doc_id").alias("id"), F.col("doc_type").alias("type"), *more,
        F.explode_outer(filled).alias("f")
    ).select("id", "type", F.col("f.name").alias("key"), F.posexplode_outer("f.values").alias("pos", "value"),
             *more)


def documents_to_snapshot(documents: DataFrame) -> DataFrame:
    """Snapshot rows from flat documents; features sorted by field name. With a
    column ``n``, each row stands for that many copies of its value."""
    feature = F.when(F.col("key").isNotNull(), F.struct(F.col("key").alias("name"), "values"))
    return values_by_field(documents).groupBy("id", "type").agg(
        F.sort_array(F.collect_list(feature)).alias("features")).select(
        F.col("id").alias("doc_id"), F.col("type").alias("doc_type"),
        F.col("features").cast(INDEX_FEATURES).alias("features"),
        F.current_timestamp().alias("indexed_at"))


def kept_documents(old: DataFrame, new_documents: DataFrame) -> DataFrame:
    """Documents of a snapshot whose id is not new, unchanged."""
    new = new_documents.select(F.col("id").alias("doc_id")).distinct()
    return old.join(new, "doc_id", "left_anti").select("doc_id", "doc_type", "features", "indexed_at")


def upsert(old: DataFrame, new_documents: DataFrame) -> DataFrame:
    """Merged snapshot: every new document, plus old documents whose id is
    not new, unchanged. Applying the same new documents again gives the
    same snapshot."""
    return documents_to_snapshot(new_documents).unionByName(kept_documents(old, new_documents))


def with_origin(rows: DataFrame, new_documents: DataFrame) -> DataFrame:
    """``rows`` of a merged snapshot with their ``origin``: new for ids of
    ``new_documents``, else kept."""
    new = new_documents.select("id").distinct().withColumn("_new", F.lit(NEW))
    return rows.join(new, "id", "left").withColumn(
        "origin", F.coalesce("_new", F.lit(KEPT))).drop("_new")


def upsert_summary(merged: DataFrame, new_documents: DataFrame) -> DataFrame:
    """``(id, origin, type)`` per document of the merged snapshot."""
    docs = merged.select(F.col("doc_id").alias("id"), F.col("doc_type").alias("type"))
    return with_origin(docs, new_documents).select("id", "origin", "type")


def fingerprints(rows: DataFrame) -> DataFrame:
    """Per document: type, value count and two independent 64-bit sums of
    row hashes. Two documents with equal fingerprints are equal as maps
    from key to ordered values, barring a double 64-bit hash collision."""
    # Summed as decimals: exact, order-independent and free of overflow.
    h1 = F.xxhash64("key", "pos", "value").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), "value", "pos", "key").cast("decimal(38,0)")
    present = F.col("key").isNotNull()
    return rows.groupBy("id", "type").agg(
        F.sum(F.when(present, 1).otherwise(0)).alias("_n"),
        F.sum(F.when(present, h1).otherwise(0)).alias("_h1"),
        F.sum(F.when(present, h2).otherwise(0)).alias("_h2"),
    )


def document_diff(old: DataFrame, new_documents: DataFrame) -> DataFrame:
    """``(id, change, old_type, new_type)``: added, removed, changed or
    unchanged, for every id in either side."""
    def side(rows: DataFrame, was: int) -> DataFrame:
        values = rows.filter(F.col("key").isNotNull()).select("id", "key", "pos", "value")
        # The type counts as a value without a key.
        types = rows.select("id", "type").distinct().select(
            "id", F.lit(None).cast("string").alias("key"), F.lit(0).alias("pos"),
            F.col("type").alias("value"))
        return values.unionByName(types).withColumn("was", F.lit(was))

    # A stored feature with no values is a key that rebuilt documents never
    # have; it counts as a value at a position of its own.
    bare = old.select(F.col("doc_id").alias("id"), F.col("doc_type").alias("type"),
                      F.explode("features").alias("f")).filter(
        F.coalesce(F.size("f.values"), F.lit(0)) <= 0).select(
        "id", "type", F.col("f.name").alias("key"), F.lit(-1).alias("pos"),
        F.lit(None).cast("string").alias("value"))
    rows = side(snapshot_rows(old).unionByName(bare), 1).unionByName(side(new_documents, 0))
    # Values on one side only leave a sum other than 0. Only numbers are
    # aggregated here, so that values are hashed and need no sort.
    values = rows.groupBy("id", "key", "pos", "value").agg(
        F.sum(2 * F.col("was") - 1).alias("surplus"), F.max("was").alias("in_old"),
        F.min("was").alias("in_new"))
    typed = F.col("key").isNull()
    change = (F.when(F.max("in_old") == 0, F.lit("added"))
              .when(F.min("in_new") == 1, F.lit("removed"))
              .when(F.max(F.col("surplus") != 0), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return values.groupBy("id").agg(
        change.alias("change"),
        F.max(F.when(typed & (F.col("in_old") == 1), F.col("value"))).alias("old_type"),
        F.max(F.when(typed & (F.col("in_new") == 0), F.col("value"))).alias("new_type"))

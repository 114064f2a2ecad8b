"""Streaming jobs: harvest monitoring, page ingest and live documents.

Each job is a Structured Streaming query over file sources with a
``foreachBatch`` sink that writes through an :class:`EpochLedger`; the
query's checkpoint location records progress, so a stopped job started
again with the same folders resumes without loss or double counting. The
result of each job is a batch view over the committed outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripleframes.schema import GRAPH_TABLE, RESULT_PAGES
from tripleframes.sources import pages as pg
from tripleframes.streaming.ledger import EpochLedger


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files at ``path`` (a folder or a glob), read
    in file order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query_builder, wait: bool) -> StreamingQuery:
    q = query_builder.trigger(availableNow=True).start()
    if wait:
        q.awaitTermination()
    return q


# Harvest monitor -----------------------------------------------------------

DAY_SUBJECT_ROWS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("subject", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def start_triple_counts(stream: DataFrame, out: str, wait: bool = True) -> StreamingQuery:
    """Count harvested statements per UTC day of ``harvested_at``.

    Every micro-batch adds its ``(day, subject, rows)`` partial counts;
    there is no watermark, so a late row counts toward its own day however
    late it arrives.
    """
    spark = stream.sparkSession
    ledger = EpochLedger(spark, out)

    def each(batch: DataFrame, epoch: int) -> None:
        attempt = ledger.new_attempt()
        partial = batch.groupBy(utc_day("harvested_at").alias("day"), "subject").agg(
            F.count("*").alias("rows"))
        ledger.write(partial, "partials", epoch, attempt)
        ledger.commit(epoch, attempt)

    w = stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", os.path.join(out, "checkpoint"))
    return _run(w, wait)


def triple_counts_view(spark: SparkSession, out: str) -> DataFrame:
    """``(day, triples, subjects)`` over every committed micro-batch."""
    parts = EpochLedger(spark, out).read("partials", DAY_SUBJECT_ROWS)
    per_subject = parts.groupBy("day", "subject").agg(F.sum("rows").alias("rows"))
    return per_subject.groupBy("day").agg(
        F.sum("rows").cast("long").alias("triples"),
        F.count("*").cast("long").alias("subjects"))


# Page ingest ---------------------------------------------------------------

CHOICES = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("rank_key", T.StructType([
        T.StructField("t", T.LongType()), T.StructField("f", T.LongType())])),
])
PAGE_TRIPLES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("predicate", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("lang", T.StringType()),
])
QUARANTINE = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def _current_choices(ledger: EpochLedger) -> DataFrame:
    c = ledger.read("choices", CHOICES)
    return c.groupBy(*pg.PAGE_KEY).agg(F.min(F.struct("rank_key", "fetch_id")).alias("_b")) \
        .select(*pg.PAGE_KEY, F.col("_b.rank_key").alias("rank_key"),
                F.col("_b.fetch_id").alias("fetch_id"))


def start_page_ingest(stream: DataFrame, out: str, wait: bool = True) -> StreamingQuery:
    """Ingest recorded fetches as they arrive.

    Unusable fetches go to ``quarantine``. A usable fetch becomes its
    page's choice when it beats the current one (later ``fetched_at``,
    then smaller ``fetch_id``); only then are its triples decoded and
    written, and the view serves each page from its current choice.
    """
    spark = stream.sparkSession
    ledger = EpochLedger(spark, out)

    def each(batch: DataFrame, epoch: int) -> None:
        attempt = ledger.new_attempt()
        c = pg.classify(batch)
        ledger.write(c.filter(F.col("status") != "usable").select(
            "fetch_id", *pg.PAGE_KEY, "http_status", F.col("status").alias("reason")),
            "quarantine", epoch, attempt)
        key = F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("fetch_id").alias("f"))
        cand = (c.filter(F.col("status") == "usable")
                .groupBy(*pg.PAGE_KEY).agg(F.min(F.struct(key.alias("rank_key"), "fetch_id")).alias("_b"))
                .select(*pg.PAGE_KEY, "_b.rank_key", "_b.fetch_id"))
        prev = _current_choices(ledger).select(*pg.PAGE_KEY, F.col("rank_key").alias("_prev"))
        better = cand.join(prev, pg.PAGE_KEY, "left").filter(
            F.col("_prev").isNull() | (F.col("rank_key") < F.col("_prev"))).drop("_prev")
        rows = pg.binding_triples(c.join(better.select("fetch_id"), "fetch_id", "left_semi"),
                                  ["fetch_id", *pg.PAGE_KEY])
        ledger.write(rows, "triples", epoch, attempt)
        ledger.write(better.select(*[f.name for f in CHOICES]), "choices", epoch, attempt)
        ledger.commit(epoch, attempt)

    w = stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", os.path.join(out, "checkpoint"))
    return _run(w, wait)


def page_ingest_view(spark: SparkSession, out: str) -> DataFrame:
    """Triples of every page's current choice, as the batch ingest gives."""
    ledger = EpochLedger(spark, out)
    current = _current_choices(ledger).select("fetch_id")
    return ledger.read("triples", PAGE_TRIPLES).join(current, "fetch_id", "left_semi").select(
        *pg.PAGE_KEY, "pos", "subject", "predicate", "kind", "value", "datatype", "lang")


# Live documents ------------------------------------------------------------

GRAPH_ROWS = T.StructType([T.StructField("table_name", T.StringType()), *GRAPH_TABLE.fields])
SERVED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("removed", T.BooleanType()),
])


def served_documents(spark: SparkSession, out: str) -> DataFrame:
    """Current documents: each id's rows from the latest epoch that wrote
    it, unless that epoch removed it."""
    docs = EpochLedger(spark, out).read("documents", SERVED)
    latest = docs.groupBy("id").agg(F.max("epoch").alias("epoch"))
    cur = docs.join(latest, ["id", "epoch"], "left_semi").filter(~F.col("removed"))
    return cur.select("id", "type", "key", "pos", "value")


def start_subject_documents(stream: DataFrame, build_documents, out: str,
                            wait: bool = True) -> StreamingQuery:
    """Keep a job's documents current while graph rows arrive.

    ``stream`` carries graph rows tagged with ``table_name``. Each
    micro-batch appends its rows to the accumulated graph, rebuilds the
    documents with ``build_documents(tables) -> flat documents``, and
    upserts by id only the documents whose fingerprint changed (or that
    disappeared). Arrival order, lateness and repeats do not matter: the
    documents always equal a batch build over every row received so far.
    """
    from tripleframes.operators.snapshots import fingerprints

    spark = stream.sparkSession
    ledger = EpochLedger(spark, out)

    def each(batch: DataFrame, epoch: int) -> None:
        attempt = ledger.new_attempt()
        ledger.write(batch, "graph", epoch, attempt)
        earlier = ledger.read("graph", GRAPH_ROWS).filter(F.col("epoch") != epoch)
        committed = earlier.unionByName(
            batch.withColumn("epoch", F.lit(epoch).cast("long")))
        tables = {name: committed.filter(F.col("table_name") == name).drop("table_name", "epoch")
                  for name in ("entity_graph", "alt_graph")}
        fresh = build_documents(tables)
        served = served_documents(spark, out)
        nf = fingerprints(fresh).withColumnRenamed("type", "nt")
        of = fingerprints(served).withColumnRenamed("type", "ot")
        j = nf.join(of, "id", "full")
        changed = j.filter(
            F.col("ot").isNull() | F.col("nt").isNull() | (F.col("nt") != F.col("ot"))
            | (nf["_n"] != of["_n"]) | (nf["_h1"] != of["_h1"]) | (nf["_h2"] != of["_h2"])
        ).select("id", F.col("nt").isNull().alias("removed"))
        upserts = fresh.join(changed.filter(~F.col("removed")).select("id"), "id", "left_semi") \
            .withColumn("removed", F.lit(False))
        removals = changed.filter(F.col("removed")).select(
            "id", F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("key"),
            F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("value"),
            F.lit(True).alias("removed"))
        ledger.write(upserts.unionByName(removals), "documents", epoch, attempt)
        ledger.commit(epoch, attempt)

    w = stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", os.path.join(out, "checkpoint"))
    return _run(w, wait)


def graph_stream(spark: SparkSession, paths: dict[str, str],
                 files_per_batch: int | None = None) -> DataFrame:
    """Both graph tables as one stream of rows tagged with ``table_name``."""
    streams = [file_stream(spark, p, GRAPH_TABLE, files_per_batch)
               .select(F.lit(name).alias("table_name"), "*") for name, p in paths.items()]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def pages_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, path, RESULT_PAGES, files_per_batch)

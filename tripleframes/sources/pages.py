"""Recorded endpoint result pages: decoding, choosing fetches, ingesting.

A recorded fetch is one request for one page of one configured query:
``fetch_id, job_name, source_rank, page, ..., fetched_at, http_status,
body`` where the body is W3C SPARQL results JSON. A fetch is *usable* when
its status is 200 and its body parses as results JSON (``results.bindings``
is an array, possibly empty). Retries and duplicate recordings mean a page
can have several fetches; the one used is the usable fetch with the latest
``fetched_at``, ties going to the smallest ``fetch_id``.

Bodies are parsed with ``from_json`` against a fixed schema, so decoding is
a native expression; one body is one row, bounded by the endpoint's page
size.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripleframes import vocab
from tripleframes.session import path_exists

TERM_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("xml:lang", T.StringType()),
])
BINDING_JSON = T.MapType(T.StringType(), TERM_JSON)
RESULTS_JSON = T.StructType([
    T.StructField("head", T.StructType([T.StructField("vars", T.ArrayType(T.StringType()))])),
    T.StructField("results", T.StructType([
        T.StructField("bindings", T.ArrayType(BINDING_JSON))])),
])

PAGE_KEY = ["job_name", "source_rank", "page"]
TRIPLE_VARS = ("subject", "predicate", "object")

FAILED = "failed"
BROKEN = "broken"


def parsed_bindings(body="body") -> Column:
    """The bindings array of a results body; null when it does not parse.

    ``from_json`` ignores what follows the first JSON value, so the body is
    read as the first of exactly two array elements.
    """
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.concat(F.lit("["), b, F.lit(",{}]")), T.ArrayType(RESULTS_JSON))
    return F.when(F.size(parsed) == 2, F.get(parsed, 0)["results"]["bindings"])


def classify(pages: DataFrame) -> DataFrame:
    """Adds ``_bindings`` (parsed, or null) and ``status`` (``usable``,
    ``failed`` for a non-200 status, ``broken`` for an unparsable 200)."""
    parsed = pages.withColumn(
        "_bindings", F.when(F.col("http_status") == 200, parsed_bindings("body")))
    status = (F.when(F.col("http_status") != 200, F.lit(FAILED))
              .when(F.col("_bindings").isNull(), F.lit(BROKEN))
              .otherwise(F.lit("usable")))
    return parsed.withColumn("status", status)


def decode_term(t) -> Column:
    """A results-JSON term as ``struct<kind, value, datatype, lang>``.

    ``bnode`` values get the ``_:`` prefix; ``literal`` and the legacy
    ``typed-literal`` keep a given datatype, else ``rdf:langString`` with a
    language or ``xsd:string`` without. Other types decode to null.
    """
    t = F.col(t) if isinstance(t, str) else t
    ty = t["type"]
    lang = t["xml:lang"]
    is_lit = ty.isin("literal", "typed-literal")
    kind = (F.when(ty == "uri", F.lit(vocab.URI))
            .when(ty == "bnode", F.lit(vocab.BNODE))
            .when(is_lit, F.lit(vocab.LITERAL)))
    value = F.when(ty == "bnode", F.concat(F.lit("_:"), t["value"])).otherwise(t["value"])
    datatype = F.when(is_lit, F.coalesce(
        t["datatype"],
        F.when(lang.isNotNull(), F.lit(vocab.RDF_LANG_STRING)).otherwise(F.lit(vocab.XSD_STRING))))
    return F.when(kind.isNotNull(), F.struct(
        kind.alias("kind"), value.alias("value"), datatype.alias("datatype"),
        F.when(is_lit, lang).alias("lang")))


def decode_terms(pages: DataFrame) -> DataFrame:
    """One row per (usable fetch, binding, bound variable): ``fetch_id,
    pos, variable, kind, value, datatype, lang``. No page deduplication."""
    c = classify(pages).filter(F.col("status") == "usable")
    b = c.select("fetch_id", F.posexplode("_bindings").alias("pos", "binding"))
    v = b.select("fetch_id", "pos", F.explode("binding").alias("variable", "term"))
    d = v.select("fetch_id", F.col("pos").cast("int").alias("pos"), "variable",
                 decode_term("term").alias("t")).filter(F.col("t").isNotNull())
    return d.select("fetch_id", "pos", "variable", F.col("t.kind").alias("kind"),
                    F.col("t.value").alias("value"), F.col("t.datatype").alias("datatype"),
                    F.col("t.lang").alias("lang"))


def binding_triples(with_bindings: DataFrame, keys: list[str]) -> DataFrame:
    """Bindings that bind subject, predicate and object, read straight from
    each binding: ``keys, pos, subject, predicate, kind, value, datatype,
    lang``; other variables are ignored."""
    b = with_bindings.select(*keys, F.posexplode("_bindings").alias("pos", "b"))
    s, p, o = (decode_term(F.col("b")[v]) for v in TRIPLE_VARS)
    return b.select(*keys, F.col("pos").cast("int").alias("pos"), s.alias("s"), p.alias("p"),
                    o.alias("o")).filter(
        F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull()
    ).select(*keys, "pos", F.col("s.value").alias("subject"), F.col("p.value").alias("predicate"),
             F.col("o.kind").alias("kind"), F.col("o.value").alias("value"),
             F.col("o.datatype").alias("datatype"), F.col("o.lang").alias("lang"))


def project_triples(pages: DataFrame) -> DataFrame:
    """Triples of every usable fetch: ``fetch_id, pos, subject, predicate,
    kind, value, datatype, lang``."""
    return binding_triples(classify(pages).filter(F.col("status") == "usable"), ["fetch_id"])


def chosen_fetches(classified: DataFrame) -> DataFrame:
    """Per page, the usable fetch to use: ``job_name, source_rank, page,
    chosen_fetch_id``. An aggregation, so retries of one page combine
    map-side however many there are."""
    pick = F.min(F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("fetch_id").alias("f")))
    return (classified.filter(F.col("status") == "usable")
            .groupBy(*PAGE_KEY).agg(pick.alias("_p"))
            .select(*PAGE_KEY, F.col("_p.f").alias("chosen_fetch_id")))


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per page: fetches, failed, broken, usable, the chosen fetch and its
    number of bindings (null when no fetch is usable)."""
    c = classify(pages)
    counts = c.groupBy(*PAGE_KEY).agg(
        F.count("*").cast("int").alias("fetches"),
        F.sum((F.col("status") == FAILED).cast("int")).cast("int").alias("failed"),
        F.sum((F.col("status") == BROKEN).cast("int")).cast("int").alias("broken"),
        F.sum((F.col("status") == "usable").cast("int")).cast("int").alias("usable"),
    )
    chosen = chosen_fetches(c)
    sizes = c.filter(F.col("status") == "usable").select(
        F.col("fetch_id").alias("chosen_fetch_id"), F.size("_bindings").cast("int").alias("bindings"))
    return counts.join(chosen, PAGE_KEY, "left").join(sizes, "chosen_fetch_id", "left").select(
        *PAGE_KEY, "fetches", "failed", "broken", "usable", "chosen_fetch_id", "bindings")


def ingest_rows(pages: DataFrame) -> DataFrame:
    """Decoded triples of each page's chosen fetch: ``job_name,
    source_rank, page, pos, subject, predicate, kind, value, datatype,
    lang``. Blank-node objects and sentinel dates stay."""
    c = classify(pages)
    chosen = chosen_fetches(c).select(F.col("chosen_fetch_id").alias("fetch_id"))
    return binding_triples(c.join(chosen, "fetch_id", "left_semi"), PAGE_KEY)


def quarantine(pages: DataFrame) -> DataFrame:
    """Unusable fetches with their status and reason."""
    return classify(pages).filter(F.col("status") != "usable").select(
        "fetch_id", *PAGE_KEY, "http_status", F.col("status").alias("reason"))


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages without any usable fetch."""
    c = classify(pages)
    return c.select(*PAGE_KEY).distinct().join(chosen_fetches(c), PAGE_KEY, "left_anti")


def ingest(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """Ingest all pages at once: write ``triples``, ``quarantine`` and
    ``missing_pages`` tables under ``out``; return the written triples."""
    ingest_rows(pages).write.mode("errorifexists").parquet(os.path.join(out, "triples"))
    quarantine(pages).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    missing_pages(pages).write.mode("errorifexists").parquet(os.path.join(out, "missing_pages"))
    return spark.read.parquet(os.path.join(out, "triples"))


class IngestStopped(RuntimeError):
    """Raised when an ingest is told to stop early (used to test restarts)."""


def _deal_batches(spark: SparkSession, pages: DataFrame, out: str, pages_per_batch: int) -> int:
    """Copy the fetches to ``<out>/pending``, a folder per batch, with all
    fetches of a page in one batch; return the number of batches.

    The copy counts only once its entry in ``<out>/batches`` is written, so a
    stop in between makes the next run copy anew."""
    entry = os.path.join(out, "batches")
    if not path_exists(spark, entry):
        n = max(1, -(-pages.select(*PAGE_KEY).distinct().count() // pages_per_batch))
        copy = uuid.uuid4().hex
        (pages.withColumn("batch", F.pmod(F.xxhash64(*PAGE_KEY), F.lit(n)).cast("int"))
         .hint("rebalance", "batch")
         .write.partitionBy("batch").parquet(os.path.join(out, "pending", copy)))
        spark.createDataFrame([(copy, n)], "copy string, n_batches int") \
            .coalesce(1).write.mode("append").parquet(entry)
    return int(spark.read.parquet(entry).first()["n_batches"])


def resumable_ingest(spark: SparkSession, pages: DataFrame, out: str, *,
                     pages_per_batch: int = 1000, stop_after: int | None = None) -> DataFrame:
    """Ingest pages in batches that are committed one by one, so that a
    stopped ingest started again on the same ``out`` finishes with exactly
    the triples of one uninterrupted ingest.

    The first run deals the fetches it is given into batches by page; later
    runs on the same ``out`` go on from there. Each batch reads
    and parses its own fetches only, and is written to its own new folder
    ``triples/batch=<b>/attempt=<id>``; only after that write succeeds is
    ``(batch, attempt)`` appended to the ``ledger`` table. A restart neither
    reads nor parses finished pages again, and the result reads only
    committed attempts, so an interrupted write is never read and no page is
    written twice. A stop costs at most the batch it interrupts.
    """
    n_batches = _deal_batches(spark, pages, out, pages_per_batch)
    copy = spark.read.parquet(os.path.join(out, "batches")).first()["copy"]
    pending = (spark.read.schema(pages.schema).parquet(os.path.join(out, "pending", copy)))
    ledger_path = os.path.join(out, "ledger")
    done = ({int(r["batch"]) for r in spark.read.parquet(ledger_path).collect()}
            if path_exists(spark, ledger_path) else set())
    committed = 0
    for b in range(n_batches):
        if b in done:
            continue
        rows = ingest_rows(pending.filter(F.col("batch") == b).drop("batch"))
        attempt = uuid.uuid4().hex
        rows.write.mode("errorifexists").parquet(
            os.path.join(out, "triples", f"batch={b}", f"attempt={attempt}"))
        spark.createDataFrame([(b, attempt, n_batches)],
                              "batch int, attempt string, n_batches int") \
            .coalesce(1).write.mode("append").parquet(ledger_path)
        committed += 1
        if stop_after is not None and committed >= stop_after and b < n_batches - 1:
            raise IngestStopped(f"stopped after {committed} batch(es)")
    return read_committed(spark, out)


def read_committed(spark: SparkSession, out: str) -> DataFrame:
    """The triples of committed batches of a resumable ingest."""
    ledger = spark.read.parquet(os.path.join(out, "ledger")).select("batch", "attempt")
    paths = [os.path.join(out, "triples", f"batch={r['batch']}", f"attempt={r['attempt']}")
             for r in ledger.collect()]
    return spark.read.parquet(*paths).select(
        *PAGE_KEY, "pos", "subject", "predicate", "kind", "value", "datatype", "lang")

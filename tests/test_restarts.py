"""Streams and restartable ingests survive stops and late arrivals.

Input tables are split into several files that arrive in two waves; the
split and the arrival order are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tests.oracle import diff
from tripleframes.plans import runs
from tripleframes.sources import pages as pg
from tripleframes.streaming import jobs


def _split(spark, df, folder, files, seed=3):
    """Write ``df`` as ``files`` Parquet files in a shuffled row order."""
    (df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(files)
     .write.parquet(folder))
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _arrive(paths, inbox):
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(inbox, os.path.basename(p)))


def test_triple_counts_stream_restart(spark):
    src = data_folder("sf0.001")
    table = spark.read.parquet(os.path.join(src, "entity_graph.parquet"))
    tmp = tempfile.mkdtemp(prefix="run-")
    files = _split(spark, table, os.path.join(tmp, "split"), 4)
    inbox, out = os.path.join(tmp, "inbox"), os.path.join(tmp, "out")
    _arrive(files[:2], inbox)
    jobs.start_triple_counts(jobs.file_stream(spark, inbox, jobs.GRAPH_TABLE, 1), out)
    _arrive(files[2:], inbox)
    jobs.start_triple_counts(jobs.file_stream(spark, inbox, jobs.GRAPH_TABLE, 1), out)
    got = jobs.triple_counts_view(spark, out).collect()
    want = table.groupBy(jobs.utc_day("harvested_at").alias("day")).agg(
        F.count("*").alias("triples"), F.countDistinct("subject").alias("subjects")).collect()
    assert not diff(got, want)


def test_page_ingest_stream_prefers_later_good_fetch(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    body = ('{"head":{"vars":["subject","predicate","object"]},"results":{"bindings":['
            '{"subject":{"type":"uri","value":"http://s"},"predicate":{"type":"uri","value":"http://p"},'
            '"object":{"type":"literal","value":"%s"}}]}}')
    # Made-up fetches: a good fetch, a 503 retry, a truncated body and a better later fetch.
    rows = [
        (1, "j", 0, "http://e", 0, 0, 10, "2026-05-01 00:00:00", 200, body % "old"),
        (2, "j", 0, "http://e", 1, 10, 10, "2026-05-01 00:00:00", 503, None),
        (3, "j", 0, "http://e", 1, 10, 10, "2026-05-01 00:00:30", 200, body[:40]),
        (4, "j", 0, "http://e", 0, 0, 10, "2026-05-02 00:00:00", 200, body % "new"),
        (5, "j", 0, "http://e", 2, 20, 10, "2026-05-02 00:00:00", 500, "<html>oops</html>"),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, job_name string, source_rank int, "
                               "endpoint string, page int, page_offset long, page_size int, "
                               "fetched_at string, http_status int, body string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    inbox, out = os.path.join(tmp, "inbox"), os.path.join(tmp, "out")
    for fid in (1, 2, 3):
        df.filter(F.col("fetch_id") == fid).write.mode("append").parquet(inbox)
    jobs.start_page_ingest(jobs.pages_stream(spark, inbox, 1), out)
    first = jobs.page_ingest_view(spark, out).collect()
    assert [(r.page, r.value) for r in first] == [(0, "old")]
    for fid in (4, 5):
        df.filter(F.col("fetch_id") == fid).write.mode("append").parquet(inbox)
    jobs.start_page_ingest(jobs.pages_stream(spark, inbox, 1), out)
    final = jobs.page_ingest_view(spark, out).collect()
    assert not diff(final, pg.ingest_rows(df).collect())
    assert [(r.page, r.value) for r in final] == [(0, "new")]
    audit = {r.page: r for r in pg.page_fetch_audit(df).collect()}
    assert (audit[1].failed, audit[1].broken, audit[1].usable, audit[1].chosen_fetch_id) == (1, 1, 0, None)
    assert (audit[0].fetches, audit[0].chosen_fetch_id, audit[0].bindings) == (2, 4, 1)


def test_subject_documents_stream_matches_batch(spark):
    src = data_folder("sf0.001")
    tmp = tempfile.mkdtemp(prefix="run-")
    inbox = {}
    waves = []
    for name in ("entity_graph", "alt_graph"):
        table = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        files = _split(spark, table, os.path.join(tmp, "split", name), 2, seed=11)
        inbox[name] = os.path.join(tmp, "inbox", name)
        waves.append((files[:1], files[1:], inbox[name]))
    out = os.path.join(tmp, "out")
    build = runs.org_documents_builder(spark, src)
    for first, _, box in waves:
        _arrive(first, box)
    jobs.start_subject_documents(jobs.graph_stream(spark, inbox), build, out)
    for _, rest, box in waves:
        _arrive(rest, box)
    jobs.start_subject_documents(jobs.graph_stream(spark, inbox), build, out)
    got = jobs.served_documents(spark, out).collect()
    assert not diff(got, runs.subject_documents(spark, src).collect())


def test_resumable_ingest_after_stop(spark):
    src = data_folder("sf0.01")
    result_pages = spark.read.parquet(os.path.join(src, "result_pages.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "ingest")
    with pytest.raises(pg.IngestStopped):
        pg.resumable_ingest(spark, result_pages, out, pages_per_batch=1, stop_after=1)
    ledger = spark.read.parquet(os.path.join(out, "ledger")).collect()
    assert len(ledger) == 1
    final = pg.resumable_ingest(spark, result_pages, out, pages_per_batch=1)
    ledger = spark.read.parquet(os.path.join(out, "ledger")).collect()
    assert sorted(r.batch for r in ledger) == list(range(ledger[0].n_batches))
    assert not diff(final.collect(), pg.ingest_rows(result_pages).collect())

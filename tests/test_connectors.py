"""The endpoint source and the index sinks, through stand-in transports."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import transports
from tripleframes.sinks import http
from tripleframes.sources import sparql


def _solutions(n):
    # Made-up solutions; one blank-node object and one legacy typed literal.
    rows = []
    for i in range(n):
        obj = {"type": "literal", "value": f"v{i}", "xml:lang": "en"}
        if i == 3:
            obj = {"type": "bnode", "value": "b3"}
        if i == 4:
            obj = {"type": "typed-literal", "value": "4", "datatype": "http://x/int"}
        rows.append({"subject": {"type": "uri", "value": f"http://s/{i:02d}"},
                     "predicate": {"type": "uri", "value": "http://p"}, "object": obj})
    return rows


def _endpoint(n=42):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "solutions.json"), "w") as fh:
        json.dump(_solutions(n), fh)
    return folder


def _scan(spark, folder, **opts):
    sparql.register(spark)
    r = (spark.read.format("sparql").option("endpoint", "fake:" + folder)
         .option("query", "?subject ?predicate ?object")
         .option("prefixes", json.dumps([["kb", "http://kb.example.org/"]]))
         .option("transport", "tests.transports:answer"))
    for k, v in opts.items():
        r = r.option(k, v)
    return r.load()


@pytest.mark.parametrize("opts,rows,count_request,pages", [
    ({"page_size": "10"}, 42, True, 5),
    ({"page_size": "10", "limit": "25"}, 30, False, 3),
    ({"page_size": "10", "limit": "0"}, 0, False, 0),
    ({"page_size": "none"}, 42, True, 1),
])
def test_paged_scan(spark, opts, rows, count_request, pages):
    folder = _endpoint()
    df = _scan(spark, folder, **opts)
    assert df.count() == rows
    reqs = transports.requests(folder)
    counts = [q for q in reqs if "COUNT(*)" in q]
    assert bool(counts) == count_request
    page_reqs = [q for q in reqs if "COUNT(*)" not in q]
    assert len(page_reqs) == pages
    assert all(q.startswith("PREFIX kb: <http://kb.example.org/>\n") for q in reqs)


def test_scan_decodes_terms(spark):
    df = _scan(spark, _endpoint(), page_size="100")
    rows = {r.subject.value: r.object for r in df.collect()}
    assert tuple(rows["http://s/03"]) == ("bnode", "_:b3", None, None)
    assert tuple(rows["http://s/04"]) == ("literal", "4", "http://x/int", None)
    assert tuple(rows["http://s/00"])[2:] == ("http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", "en")


def test_failed_page_fails_or_skips(spark):
    folder = _endpoint()
    open(os.path.join(folder, "fail"), "w").close()
    with pytest.raises(Exception):
        _scan(spark, folder, page_size="10", limit="20").count()
    assert _scan(spark, folder, page_size="10", limit="20", on_error="skip").count() == 0
    assert _scan(spark, folder, page_size="10", on_error="skip").count() == 0


def _docs(spark):
    return spark.createDataFrame(
        [("a", "T", "k1", 1, "y"), ("a", "T", "k1", 0, "x"), ("a", "T", "k0", 0, "é"),
         ("b", "none", None, None, None)],
        "id string, type string, key string, pos int, value string")


def test_bulk_index_data_source_batches(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    http.register(spark)
    recs = spark.range(25).select(F.col("id").cast("string").alias("id"),
                                  F.to_json(F.struct("id")).alias("doc")).repartition(2)
    (recs.write.format("bulkindex").option("endpoint", "rec:" + folder)
     .option("target", "kg_demo/resources").option("batch_size", "10")
     .option("transport", "tests.transports:record_bulk").mode("append").save())
    bodies = [open(os.path.join(folder, f)).read() for f in os.listdir(folder)]
    lines = [ln for b in bodies for ln in b.splitlines()]
    assert len(lines) == 50
    assert all(len(b.splitlines()) <= 20 for b in bodies)
    ids = {json.loads(ln)["index"]["_id"] for ln in lines if ln.startswith('{"index"')}
    assert ids == {str(i) for i in range(25)}

"""Decoding recorded result pages, including broken and odd bodies.

Every body here is made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.plans import runs
from tripleframes.sources import pages as pg

GOOD = {"head": {"vars": ["subject", "predicate", "object", "extra"]}, "results": {"bindings": [
    {"subject": {"type": "uri", "value": "http://s/1"},
     "predicate": {"type": "uri", "value": "http://p"},
     "object": {"type": "typed-literal", "value": "+0000-00-00T00:00:00Z",
                "datatype": "http://www.w3.org/2001/XMLSchema#dateTime"},
     "extra": {"type": "literal", "value": "ignored"}},
    {"subject": {"type": "bnode", "value": "b7"},
     "predicate": {"type": "uri", "value": "http://p"},
     "object": {"type": "literal", "value": "Åsa", "xml:lang": "sv"}},
    {"subject": {"type": "uri", "value": "http://s/3"},
     "predicate": {"type": "uri", "value": "http://p"}},
    {"subject": {"type": "uri", "value": "http://s/4"},
     "predicate": {"type": "uri", "value": "http://p"},
     "object": {"type": "bnode", "value": "x"}},
]}}


def _pages(spark):
    rows = [
        (1, 200, json.dumps(GOOD, ensure_ascii=False)),
        (2, 200, json.dumps(GOOD)[:100]),
        (3, 500, "<html>server error</html>"),
        (4, 503, None),
        (5, 200, '{"head":{"vars":[]},"results":{"bindings":[]}}'),
        (6, 200, '{"error":"not sparql"}'),
        (7, 200, None),
    ]
    return spark.createDataFrame(
        [(fid, "j", 0, "http://e", fid, 0, 10, "2026-05-01 00:00:00", st, body)
         for fid, st, body in rows],
        "fetch_id long, job_name string, source_rank int, endpoint string, page int, "
        "page_offset long, page_size int, fetched_at string, http_status int, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_classify(spark):
    status = {r.fetch_id: r.status for r in pg.classify(_pages(spark)).collect()}
    assert status == {1: "usable", 2: "broken", 3: "failed", 4: "failed", 5: "usable",
                      6: "broken", 7: "broken"}


def test_text_after_the_results_breaks_a_body(spark):
    body, empty = json.dumps(GOOD), '{"head":{"vars":[]},"results":{"bindings":[]}}'
    bodies = {body: 4, f" {body}\n": 4, empty: 0, body + "<html>": None, body + body: None,
              f"{body},{empty}": None, body + "] x": None, body[:-1]: None, "": None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        "body", F.size(pg.parsed_bindings("body")).alias("n")).collect()
    assert {r.body: r.n if r.n != -1 else None for r in rows} == bodies


def test_decode_terms(spark):
    rows = pg.decode_terms(_pages(spark)).collect()
    got = {(r.pos, r.variable): (r.kind, r.value, r.datatype, r.lang) for r in rows}
    assert got[(0, "object")] == ("literal", "+0000-00-00T00:00:00Z",
                                  "http://www.w3.org/2001/XMLSchema#dateTime", None)
    assert got[(0, "extra")] == ("literal", "ignored", vocab.XSD_STRING, None)
    assert got[(1, "subject")] == ("bnode", "_:b7", None, None)
    assert got[(1, "object")] == ("literal", "Åsa", vocab.RDF_LANG_STRING, "sv")
    assert (2, "object") not in got
    assert {r.fetch_id for r in rows} == {1}


def test_project_triples_needs_all_three(spark):
    rows = pg.project_triples(_pages(spark)).collect()
    assert sorted(r.pos for r in rows) == [0, 1, 3]
    by_pos = {r.pos: r for r in rows}
    assert by_pos[1].subject == "_:b7"
    assert (by_pos[3].kind, by_pos[3].value) == ("bnode", "_:x")


def test_audit_and_quarantine(spark):
    audit = {r.page: r for r in pg.page_fetch_audit(_pages(spark)).collect()}
    assert (audit[1].usable, audit[1].bindings, audit[1].chosen_fetch_id) == (1, 4, 1)
    assert (audit[2].broken, audit[2].chosen_fetch_id, audit[2].bindings) == (1, None, None)
    assert (audit[5].usable, audit[5].bindings) == (1, 0)
    q = {r.fetch_id: r.reason for r in pg.quarantine(_pages(spark)).collect()}
    assert q == {2: "broken", 3: "failed", 4: "failed", 6: "broken", 7: "broken"}
    missing = sorted(r.page for r in pg.missing_pages(_pages(spark)).collect())
    assert missing == [2, 3, 4, 6, 7]


def test_load_graph_files_rejects_other_schemas(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    bad = spark.createDataFrame([("s", "p", "o")], "subject string, predicate string, object string")
    for name in ("entity_graph", "alt_graph"):
        bad.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(ValueError, match="differs"):
        runs.load_graph_files(spark, folder, out=os.path.join(folder, "out"))

"""Inputs that would lose rows unnoticed are errors or are read in full.

All rows, endpoints and broken bodies here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import transports
from tests.conftest import data_folder
from tests.oracle import diff
from tests.test_connectors import _endpoint, _scan
from tripleframes.operators import patterns, snapshots
from tripleframes.plans import runs
from tripleframes.sources import pages as pg
from tripleframes.streaming.ledger import EpochLedger


def capped(endpoint: str, query: str) -> str:
    """An endpoint that never returns more than 4 rows at once."""
    body = json.loads(transports.answer(endpoint, query))
    body["results"]["bindings"] = body["results"]["bindings"][:4]
    return json.dumps(body)


@pytest.mark.parametrize("opts,rows", [
    ({"page_size": "10"}, 42), ({"page_size": "none"}, 42), ({"page_size": "10", "limit": "25"}, 30)])
def test_capped_endpoint_is_read_in_full(spark, opts, rows):
    df = _scan(spark, _endpoint(), transport="tests.test_silent_loss:capped", **opts)
    assert df.select("subject.value").distinct().count() == rows


def test_a_file_with_a_renamed_column_fails_the_load(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    for name in ("entity_graph", "alt_graph"):
        spark.read.parquet(os.path.join(data_folder("odd"), f"{name}.parquet")).limit(50) \
            .write.parquet(os.path.join(tmp, f"{name}.parquet"))
    assert runs.load_graph_files(spark, tmp).agg(F.sum("rows")).first()[0] == 100
    path = os.path.join(tmp, "entity_graph.parquet")
    spark.read.parquet(path).withColumnRenamed("object", "obj").write.mode("append").parquet(path)
    with pytest.raises(ValueError):
        runs.load_graph_files(spark, tmp)


@pytest.mark.parametrize("column", ["predicate", "object", "harvested_at"])
@pytest.mark.parametrize("short_first", [True, False])
def test_a_file_that_lacks_a_column_fails_the_load(spark, column, short_first):
    tmp = tempfile.mkdtemp(prefix="run-")
    for name in ("entity_graph", "alt_graph"):
        rows = spark.read.parquet(os.path.join(data_folder("odd"), f"{name}.parquet")).limit(20)
        path = os.path.join(tmp, f"{name}.parquet")
        for part in sorted([rows.drop(column), rows], key=lambda r: len(r.columns), reverse=not short_first):
            part.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError):
        runs.load_graph_files(spark, tmp)


def test_a_lost_epoch_is_an_error(spark):
    ledger = EpochLedger(spark, tempfile.mkdtemp(prefix="run-"))
    df = spark.range(3)
    assert ledger.read("t", df.schema).count() == 0
    for epoch in (0, 1):
        ledger.write(df, "t", epoch, f"a{epoch}")
        ledger.commit(epoch, f"a{epoch}")
    assert sorted(map(tuple, ledger.read("t", df.schema).collect())) == [
        (i, e) for i in range(3) for e in (0, 1)]
    shutil.rmtree(ledger.table_path("t", 1, "a1"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ledger.read("t", df.schema).count()


def test_finished_pages_are_not_read_again(spark):
    pages = spark.read.parquet(os.path.join(data_folder("odd"), "result_pages.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "ingest")
    with pytest.raises(pg.IngestStopped):
        pg.resumable_ingest(spark, pages, out, pages_per_batch=1, stop_after=1)
    broken = pages.withColumn("body", F.lit("<html>"))
    got = pg.resumable_ingest(spark, broken, out, pages_per_batch=1)
    assert not diff(got.collect(), pg.ingest_rows(pages).collect())


def test_documents_are_compared_by_value(spark):
    old = spark.createDataFrame(
        [("same", "T", [("k", ["x", "y"])]), ("order", "T", [("k", ["y", "x"])]),
         ("type", "U", [("k", ["x"])]), ("bare", "T", [("k", ["x"]), ("e", [])]),
         ("none", "T", []), ("filled", "T", []), ("gone", "T", [("k", ["x"])])],
        "doc_id string, doc_type string, features array<struct<name string, values array<string>>>")
    new = spark.createDataFrame(
        [("same", "T", "k", 0, "x"), ("same", "T", "k", 1, "y"), ("order", "T", "k", 0, "x"),
         ("order", "T", "k", 1, "y"), ("type", "T", "k", 0, "x"), ("bare", "T", "k", 0, "x"),
         ("none", "T", None, None, None), ("filled", "T", "k", 0, "x"), ("fresh", "T", "k", 0, "x")],
        "id string, type string, key string, pos int, value string")
    got = {r.id: (r.change, r.old_type, r.new_type) for r in snapshots.document_diff(old, new).collect()}
    assert got == {
        "same": ("unchanged", "T", "T"), "order": ("changed", "T", "T"), "type": ("changed", "U", "T"),
        "bare": ("changed", "T", "T"), "none": ("unchanged", "T", "T"), "filled": ("changed", "T", "T"),
        "gone": ("removed", "T", None), "fresh": ("added", None, "T")}


def test_a_path_with_a_space(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "a graph.parquet")
    spark.createDataFrame(
        [("s", "p", ("uri", "c", None, None)), ("t", "p", ("literal", "c", None, None))],
        "subject string, predicate string, object struct<kind string, value string, "
        "datatype string, lang string>").write.parquet(path)
    assert [r.subject for r in patterns.describe_class(spark.read.parquet(path), "c", "p").collect()] == ["s"]

"""Upserts, diffs, reachability and sketch accuracy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_folder
from tripleframes.operators import grouping, profiles, reach, snapshots
from tripleframes.plans import runs


def _old(spark):
    return spark.createDataFrame(
        [("a", "T", [("k", ["1"])]), ("b", "T", [("k", ["2", "3"])])],
        "doc_id string, doc_type string, features array<struct<name string, values array<string>>>"
    ).withColumn("indexed_at", F.current_timestamp())


def _new(spark):
    return spark.createDataFrame(
        [("b", "T", "k", 0, "2"), ("b", "T", "k", 1, "3"), ("c", "U", None, None, None)],
        "id string, type string, key string, pos int, value string")


def test_upsert_replaces_by_id_and_is_idempotent(spark):
    old, new = _old(spark), _new(spark)
    summary = {r.id: (r.origin, r.type) for r in snapshots.upsert_summary(snapshots.upsert(old, new), new).collect()}
    assert summary == {"a": ("kept", "T"), "b": ("new", "T"), "c": ("new", "U")}
    once = snapshots.upsert(old, new)
    twice = snapshots.upsert(once, new)
    cols = ["doc_id", "doc_type", "features"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())


def test_document_diff(spark):
    old = _old(spark)
    new = spark.createDataFrame(
        [("b", "T", "k", 0, "2"), ("b", "T", "k", 1, "3"), ("a", "T", "k", 0, "9"),
         ("c", "U", None, None, None)],
        "id string, type string, key string, pos int, value string")
    got = {r.id: r.change for r in snapshots.document_diff(old, new).collect()}
    assert got == {"a": "changed", "b": "unchanged", "c": "added"}
    got = {r.id: r.change for r in snapshots.document_diff(old, _new(spark)).collect()}
    assert got["a"] == "removed"
    # A stored feature with no values makes the stored document differ.
    with_empty = spark.createDataFrame(
        [("b", "T", [("k", ["2", "3"]), ("e", [])])],
        "doc_id string, doc_type string, features array<struct<name string, values array<string>>>"
    ).withColumn("indexed_at", F.current_timestamp())
    got = {r.id: r.change for r in snapshots.document_diff(with_empty, _new(spark)).collect()}
    assert got["b"] == "changed"


def test_sameas_self_link_is_a_node(spark):
    t = spark.createDataFrame(
        [("http://x", "http://www.w3.org/2002/07/owl#sameAs", ("uri", "http://x", None, None)),
         ("http://y", "http://www.w3.org/2002/07/owl#sameAs", ("uri", "http://z", None, None))],
        "subject string, predicate string, "
        "object struct<kind string, value string, datatype string, lang string>")
    got = {r.node: (r.cluster, r.size) for r in reach.sameas_clusters([t]).collect()}
    assert got == {"http://x": ("http://x", 1), "http://y": ("http://y", 2),
                   "http://z": ("http://y", 2)}


def test_connected_components_on_a_chain(spark):
    links = [(f"n{i}", f"n{i + 1}") for i in range(9)] + [("x", "y")]
    edges = spark.createDataFrame(links, "a string, b string")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = dict(reach.connected_components(both).collect())
    assert {labels[f"n{i}"] for i in range(10)} == {"n0"}
    assert labels["y"] == "x"


def test_approx_distinct_within_five_percent(spark):
    folder = data_folder("sf0.1")
    t = {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet"))
         for n in ("entity_graph", "alt_graph")}
    est = {(r.table_name, r.predicate): r.subjects_est
           for r in profiles.approx_distinct_subjects(t).collect()}
    exact = {}
    for n, df in t.items():
        for r in df.groupBy("predicate").agg(F.countDistinct("subject").alias("c")).collect():
            exact[(n, r.predicate)] = r.c
    assert est.keys() == exact.keys()
    for k, c in exact.items():
        assert abs(est[k] - c) <= 0.05 * c, (k, est[k], c)


def test_size_quantiles_within_one_percent_of_rank(spark):
    folder = data_folder("sf0.01")
    _, sol = runs.org_solutions(spark, folder)
    sizes = sorted(r.n_values for r in grouping.subject_sizes(sol).collect())
    got = {r.q: r.n_values_est for r in runs.approx_subject_size_quantiles(spark, folder).collect()}
    n = len(sizes)
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        lo = sizes[max(0, int((q - 0.01) * n) - 1)]
        hi = sizes[min(n - 1, int((q + 0.01) * n))]
        assert lo <= got[q] <= hi, (q, got[q], lo, hi)

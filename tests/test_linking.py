"""Linking jobs and their operators on small cases made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tests.oracle import bag
from tripleframes import vocab
from tripleframes.operators import rank, similar
from tripleframes.plans import runs
from tripleframes.schema import GRAPH_TABLE
from tripleframes.sinks import buckets, ntriples
from tripleframes.tables import Tables


def test_similar_names_equal_brute_force(spark):
    draw = random.Random(7)
    common, rare = ["group", "the", "of"], [f"w{i}" for i in range(40)]
    names = [" ".join(draw.choices(common, k=draw.randint(0, 3)) + draw.choices(rare, k=draw.randint(0, 4)))
             for _ in range(300)]
    names += ["", None, " \t", "ACME Group", "acme  group", "Group", "GROUP", "Ünï-Code x", "ünï-code X"]
    names += [" ".join(rare[i:i + 25]) for i in range(0, 16, 4)]
    sides = [[(f"{side}{i % 200}", n) for i, n in enumerate(names)] for side in "ab"]
    got = similar.similar_names(*(spark.createDataFrame(s, "id string, name string") for s in sides))
    want = {}
    sets = [[(i, set((n or "").lower().split())) for i, n in side] for side in sides]
    for i, a in sets[0]:
        for j, b in sets[1]:
            if a & b and 2 * len(a & b) >= len(a | b):
                want[i, j] = max(want.get((i, j), 0), len(a & b) / len(a | b))
    assert {(r.left_id, r.right_id): r.score for r in got.collect()} == want


def test_a_word_in_many_names_brings_none_together(spark):
    names = spark.range(4000).select(F.col("id"), F.concat(F.lit("common word w"), "id").alias("name"))
    alone = spark.range(4000).select(F.col("id"), F.concat(F.lit("common x"), "id").alias("name"))
    assert similar.similar_names(names, alone).count() == 0


def graph(spark, links, extra=()):
    rows = [(a, "p", ("uri" if b[0] != "_" else "bnode", b, None, None), None) for a, b in links]
    return spark.createDataFrame(rows + list(extra), GRAPH_TABLE)


def exact_ranks(links, nodes):
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in set(links):
        step[at[b], at[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(nodes))
    return np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))


def test_every_rank_is_within_one_percent(spark):
    parts = [[("a", "b"), ("b", "c"), ("c", "a")], [("self", "self"), ("d", "self")],
             [(f"n{i}", f"n{i + 1}") for i in range(30)],
             [(f"m{i}", "_:hub") for i in range(50)] + [("_:hub", "m0"), ("_:hub", "n1"), ("m0", "_:hub")],
             [(f"r{a}", f"r{a * b % 37}") for a in range(40) for b in range(2, 5)]]
    links = [link for part in parts for link in part]
    extra = [("alone", "p", ("literal", "a", vocab.XSD_STRING, None), None), ("null", "p", None, None)]
    nodes = sorted({n for link in links for n in link} | {"alone", "null"})
    got = dict(rank.page_rank(graph(spark, links + links[:2], extra)).collect())
    assert sorted(got) == nodes and sum(got.values()) == pytest.approx(1)
    assert np.allclose([got[n] for n in nodes], exact_ranks(links, nodes), rtol=0.01, atol=0)


def test_ntriples_lines(spark):
    xsd = "http://www.w3.org/2001/XMLSchema#"
    rows = [
        ("http://e/a b", "http://p", ("uri", 'http://o/<x>"{}|^`\\', None, None)),
        ("_:b1", "http://p", ("literal", 'say "hi"\\\n\r\té', vocab.XSD_STRING, None)),
        ("http://e", "http://p", ("literal", "x", vocab.RDF_LANG_STRING, "en")),
        ("http://e", "http://p", ("literal", "1", xsd + "int", None)),
        ("http://e", "http://p", ("literal", "n", None, None)), ("http://e", "http://p", ("literal", "n", None, None)),
        ("http://e", "http://p", ("bnode", "_:x", None, None)), ("http://e", "http://p", ("uri", None, None, None)),
        ("http://e", "http://p", None)]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object "
                                          "struct<kind:string,value:string,datatype:string,lang:string>")
    code = {c: "\\" + f"u{n}" for c, n in {
        " ": "0020", "<": "003C", ">": "003E", '"': "0022", "{": "007B", "}": "007D", "|": "007C",
        "^": "005E", "`": "0060", "\\": "005C"}.items()}
    odd = "".join(code.get(c, c) for c in 'http://o/<x>"{}|^`\\')
    assert sorted(r.line for r in ntriples.lines(triples).collect()) == sorted([
        f"<http://e/a{code[' ']}b> <http://p> <{odd}> .",
        '_:b1 <http://p> "say \\"hi\\"\\\\\\n\\r\té" .', '<http://e> <http://p> "x"@en .',
        f'<http://e> <http://p> "1"^^<{xsd}int> .', '<http://e> <http://p> "n" .'])


def test_bucketed_copies_join_without_a_shuffle(spark):
    folder = data_folder("odd")
    tables = {n: Tables(spark, folder)[n] for n in ("entity_graph", "alt_graph")}
    out = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):  # the second copy adds no rows
        stored = buckets.write_buckets(tables, out, 4)
    for name, table in tables.items():
        copy = spark.table(f"{name}_by_subject")
        assert bag(copy.select(*runs.row_columns()).collect()) == bag(table.select(*runs.row_columns()).collect())
        file_bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")
        assert spark.table(stored[name]).filter(file_bucket != buckets.bucket_of("subject", 4)).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a, b = (spark.table(t) for t in stored.values())
        plan = a.join(b.select("subject", "predicate"), "subject")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    from tripleframes.plans.sources import job_solutions
    _, j = runs.job(spark, folder, runs.ORG_INDEX)
    copies = buckets.BucketedGraphs(spark, stored)
    assert bag(job_solutions(spark, copies, j).collect()) == bag(
        job_solutions(spark, Tables(spark, folder), j).collect())

"""Document values are dealt out once, and in the same way for large subjects."""

from __future__ import annotations

import json

import pytest

from tripleframes.operators import documents, inference, snapshots
from tripleframes.sinks import buckets

FIELD = "http://kb.example.org/"


@pytest.fixture(scope="module")
def solutions(spark):
    """Made-up triples: two subjects, one with colliding predicates and repeats."""
    def row(subject, predicate, value, n=1, rank=0, kind="literal", datatype="xsd:string"):
        return rank, "entity", subject, predicate, (kind, value, datatype, None), n

    rows = [row("a", FIELD + "x", v, n, rank) for v, n, rank in (("2", 3, 0), ("1", 1, 0), ("9", 2, 1))]
    rows += [row("a", FIELD.replace("http:", "https:") + "x", "lost", datatype="xsd:date"),
             row("a", FIELD + "y", None), row("b", FIELD + "x", "http://i", kind="uri")]
    return spark.createDataFrame(rows, "source_rank int, role string, subject string, predicate string, "
                                 "object struct<kind:string,value:string,datatype:string,lang:string>, n long")


def test_large_subjects_give_the_same_documents_and_schema(solutions):
    few, many = (documents.document_values(solutions, (), n) for n in (100, 2))
    flat = [sorted(map(str, documents.flat_documents(documents.weighted_documents(v)).collect()))
            for v in (few, many)]
    schema = [sorted(map(str, inference.schema_of_values(v).collect())) for v in (few, many)]
    assert flat[0] == flat[1] and len(flat[0]) == 8
    assert schema[0] == schema[1] and len(schema[0]) == 3


@pytest.mark.parametrize("gathered", [snapshots.documents_to_snapshot])
def test_documents_are_gathered_in_one_exchange(solutions, gathered):
    weighted = documents.weighted_documents(documents.document_values(solutions))
    whole = gathered(weighted)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    flat = gathered(documents.flat_documents(weighted))
    assert sorted(map(str, whole.drop("indexed_at").collect())) == sorted(
        map(str, flat.drop("indexed_at").collect()))


def test_snapshots_are_compared_without_sorting_values(solutions):
    new = documents.subject_documents(solutions)
    found = snapshots.document_diff(snapshots.documents_to_snapshot(new), new)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("SortAggregate" in line and "pos#" in line.split("functions")[0]
                   for line in plan.splitlines())
    assert {(r.id, r.change) for r in found.collect()} == {("a", "unchanged"), ("b", "unchanged")}


def test_a_bucket_holds_a_million_rows(spark):
    assert buckets.bucket_count({"graph": spark.range(3_000_001)}) == 4

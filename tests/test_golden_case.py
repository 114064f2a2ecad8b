"""A small hand-made job whose documents and schema are known exactly.

Source 0 is an entity source that excludes predicates containing
``wdt-statement``; source 1 is an enrichment with no exclusions; the job
excludes ``p:secret`` from features. The graph rows are made up for the
test, each showing one rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.operators import documents, grouping, inference
from tripleframes.operators.clean import clean_solutions
from tripleframes.plans.sources import WEIGHTED_SOLUTIONS

E = "http://kg.example.org/entity/"
P = "http://kg.example.org/prop/"
C = "http://kg.example.org/class/"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
FOAF_NAME = "http://xmlns.com/foaf/0.1/name"
SKOS_PREF = "http://www.w3.org/2004/02/skos/core#prefLabel"
XSD = "http://www.w3.org/2001/XMLSchema#"


def lit(v, dt=vocab.XSD_STRING, lang=None):
    return ("literal", v, dt, lang)


def iri(v):
    return ("uri", v, None, None)


RANK0 = [
    (E + "a", vocab.RDF_TYPE, iri(C + "Company")),
    (E + "a", RDFS_LABEL, lit("Acme", vocab.RDF_LANG_STRING, "en")),
    (E + "a", RDFS_LABEL, lit("Acme", vocab.RDF_LANG_STRING, "de")),
    (E + "a", P + "owner", iri(E + "b")),
    (E + "a", P + "address", ("bnode", "_:b1", None, None)),
    (E + "a", P + "founded", lit("+0000-00-00t00:00:00z", XSD + "dateTime")),
    (E + "a", P + "WDT-Statement/x", lit("x")),
    (E + "a", P + "secret", lit("s")),
    (E + "b", P + "owner", iri(E + "a")),
    (E + "c", P + "size", None),
    ("_:b1", P + "city", lit("Oslo")),
]
RANK1 = [
    (E + "a", vocab.RDF_TYPE, iri(C + "Organisation")),
    (E + "a", FOAF_NAME, lit("ACME")),
    (E + "a", P + "size", lit("10", XSD + "integer")),
    (E + "d", vocab.RDF_TYPE, iri(C + "Organisation")),
    (E + "d", P + "size", lit("ten")),
    (E + "d", P + "WDT-Statement/x", lit("y")),
    (E + "d", SKOS_PREF, lit("Dee", vocab.RDF_LANG_STRING, "en")),
    (E + "f", vocab.RDF_TYPE, iri(C + "Empty")),
]
EXCLUDED = [P + "secret"]


def solutions(spark) -> DataFrame:
    frames = []
    for rank, role, rows, pats in [(0, "entity", RANK0, ["wdt-statement"]),
                                   (1, "enrichment", RANK1, None)]:
        df = spark.createDataFrame([(rank, role, s, p, o, 1) for s, p, o in rows],
                                   WEIGHTED_SOLUTIONS)
        frames.append(clean_solutions(df, pats))
    return reduce(DataFrame.unionByName, frames)


def test_triple_counts(spark):
    sol = solutions(spark)
    counts = dict(sol.groupBy("role").agg(F.sum("n")).collect())
    assert counts == {"entity": 7, "enrichment": 8}


def test_documents(spark):
    docs = documents.subject_documents(solutions(spark), EXCLUDED).collect()
    got = {}
    types = {}
    for r in docs:
        types[r.id] = r.type
        if r.key is not None:
            got.setdefault(r.id, {}).setdefault(r.key, {})[r.pos] = r.value
    flat = {i: {k: [v[p] for p in sorted(v)] for k, v in f.items()} for i, f in got.items()}
    assert types == {"_:b1": "none", E + "a": C + "Organisation", E + "b": "none",
                     E + "d": C + "Organisation", E + "f": C + "Empty"}
    assert flat == {
        "_:b1": {"kg_example_org:prop:city": ["Oslo"]},
        E + "a": {"kg_example_org:prop:size": ["10"],
                  "www_w3_org:2000:01:rdf-schema#label": ["Acme", "Acme"],
                  "xmlns_com:foaf:0_1:name": ["ACME"]},
        E + "d": {"kg_example_org:prop:WDT-Statement:x": ["y"],
                  "kg_example_org:prop:size": ["ten"],
                  "www_w3_org:2004:02:skos:core#prefLabel": ["Dee"]},
    }


def test_search_groups(spark):
    sol = solutions(spark)
    labels = documents.labels_group(sol, EXCLUDED).orderBy("id", "pos").collect()
    names = documents.names_group(sol, EXCLUDED).collect()
    assert [(r.id, r.pos, r.value) for r in labels] == [(E + "a", 0, "Acme"), (E + "a", 1, "Acme")]
    assert [(r.id, r.pos, r.value) for r in names] == [(E + "a", 0, "ACME")]


def test_schema(spark):
    rows = inference.infer_schema(solutions(spark), EXCLUDED).collect()
    got = {(r.name, r.predicate): r.datatype for r in rows}
    assert got == {
        (None, P + "city"): vocab.XSD_STRING,
        (C + "Empty", None): None,
        (C + "Organisation", P + "WDT-Statement/x"): vocab.XSD_STRING,
        (C + "Organisation", P + "size"): XSD + "integer",
        (C + "Organisation", RDFS_LABEL): vocab.RDF_LANG_STRING,
        (C + "Organisation", SKOS_PREF): vocab.RDF_LANG_STRING,
        (C + "Organisation", FOAF_NAME): vocab.XSD_STRING,
    }
    names = {r.name for r in inference.schema_documents(
        inference.infer_schema(solutions(spark), EXCLUDED)).collect()}
    assert names == {"none", C + "Empty", C + "Organisation"}


def test_type_ignores_feature_exclusion(spark):
    sol = solutions(spark)
    types = dict(grouping.subject_type(sol).collect())
    assert types[E + "a"] == C + "Organisation"
    docs = documents.subject_documents(sol, [vocab.RDF_TYPE]).select("id", "type").distinct()
    assert dict(docs.collect())[E + "a"] == C + "Organisation"


def test_group_subjects_round_trip(spark):
    sol = solutions(spark)
    grouped = grouping.group_subjects(sol)
    back = sorted((r.subject, r.predicate, r.kind, r.value, r.datatype, r.lang)
                  for r in grouped.collect())
    want = sorted((r.subject, r.predicate, *r.object) for r in sol.collect())
    assert back == want
    size = [r.value for r in grouped.filter(
        (F.col("subject") == E + "a") & (F.col("predicate") == vocab.RDF_TYPE)).orderBy("pos")
        .collect()]
    assert size == [C + "Organisation", C + "Company"]

"""Field names, schema targets, term accessors and cleaning rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.functions import keys, terms
from tripleframes.operators import clean

KEY_CASES = [
    ("http://www.w3.org/2000/01/rdf-schema#label", "www_w3_org:2000:01:rdf-schema#label"),
    ("http://a.org/r/http://b.org/p", "a_org:r:http"),
    ("http://a.org/p", "a_org:p"),
    ("https://a.org/p", "a_org:p"),
    ("urn:x:y.z", "urn:x:y_z"),
    ("urn:kb:legacy.id", "urn:kb:legacy_id"),
    ("http://", "http:::"),
    ("http://ü.example/Ä.b", "ü_example:Ä_b"),
]


def test_clean_key(spark):
    df = spark.createDataFrame([(p,) for p, _ in KEY_CASES], "p string")
    got = dict(df.select("p", keys.clean_key("p").alias("k")).collect())
    for p, want in KEY_CASES:
        assert got[p] == want == keys.clean_key_py(p)


def test_schema_target(spark):
    df = spark.createDataFrame([("kg_demo/resources",), ("A/b/c",)], "t string")
    got = [r[0] for r in df.select(keys.schema_target("t")).collect()]
    assert got == ["schemas/kg_demo:resources", "schemas/A:b:c"]
    assert keys.schema_target_py("kg_demo/resources") == "schemas/kg_demo:resources"


def test_search_group_suffixes(spark):
    df = spark.createDataFrame([("x#label",), ("x#prefLabel",), ("foaf:0_1:name",), ("x:Name",)],
                               "k string")
    got = df.select("k", keys.in_group("k", "label").alias("l"),
                    keys.in_group("k", ":name").alias("n")).collect()
    assert [(r.l, r.n) for r in got] == [(True, False), (False, False), (False, True),
                                        (False, False)]


def test_term_builders_and_accessors(spark):
    df = spark.range(1).select(
        terms.iri(F.lit("http://x")).alias("a"),
        terms.literal(F.lit("v")).alias("b"),
        terms.literal(F.lit("v"), lang=F.lit("en")).alias("c"),
        terms.literal(F.lit("1"), datatype=F.lit("http://www.w3.org/2001/XMLSchema#integer"))
        .alias("d"),
        terms.blank(F.lit("b1")).alias("e"),
    )
    r = df.select(
        terms.is_uri("a"), terms.is_literal("b"), terms.literal_datatype("b"),
        terms.literal_datatype("c"), terms.literal_datatype("d"), terms.literal_datatype("a"),
        terms.is_blank("e"), F.col("e.value"),
    ).first()
    assert list(r) == [True, True, vocab.XSD_STRING, vocab.RDF_LANG_STRING,
                       "http://www.w3.org/2001/XMLSchema#integer", None, True, "_:b1"]


def _rows(spark, rows):
    return spark.createDataFrame(
        rows, "subject string, predicate string, "
              "object struct<kind string, value string, datatype string, lang string>")


def test_cleaning_rules_in_order(spark):
    # Made-up statements, one per rule.
    df = _rows(spark, [
        ("s", "http://p/a", None),
        ("s", "http://p/a", ("bnode", "_:b", None, None)),
        ("s", "http://p/WDT-Statement/x", ("literal", "+0000-00-00t00:00:00z",
                                            "http://www.w3.org/2001/XMLSchema#dateTime", None)),
        ("s", "http://p/WDT-Statement/x", ("literal", "x", vocab.XSD_STRING, None)),
        ("s", "http://p/a", ("uri", "+0000-00-00T00:00:00Z", None, None)),
        ("s", "http://p/a", ("literal", " +0000-00-00T00:00:00Z", vocab.XSD_STRING, None)),
        ("_:s", "http://p/a", ("literal", "kept", vocab.XSD_STRING, None)),
    ])
    rules = [r[0] for r in df.select(clean.cleaning_rule(["wdt-statement"])).collect()]
    assert rules == ["unbound", "blank_object", "sentinel", "excluded_predicate", "kept",
                     "kept", "kept"]


def test_exclusion_patterns_edge_cases(spark):
    df = _rows(spark, [("s", "http://p/A.b", ("literal", "x", vocab.XSD_STRING, None))])
    assert clean.exclude_predicates(df, [""]).count() == 0
    assert clean.exclude_predicates(df, None).count() == 1
    assert clean.exclude_predicates(df, ["a.B"]).count() == 0
    assert clean.exclude_predicates(df, ["a*"]).count() == 1


def test_blank_and_sentinel_filters_keep_nulls(spark):
    df = _rows(spark, [("s", "p", None)])
    assert clean.drop_blank_objects(df).count() == 1
    assert clean.drop_sentinel_values(df).count() == 1

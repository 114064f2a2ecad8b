"""Properties over random small graphs and over the sample tables."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_folder
from tripleframes import vocab
from tripleframes.operators import grouping, patterns
from tripleframes.plans.sources import WEIGHTED_SOLUTIONS

P31 = vocab.KB_INSTANCE_OF
Q100 = "http://kb.example.org/entity/Q100"


def _table(spark):
    return spark.read.parquet(os.path.join(data_folder("sf0.001"), "entity_graph.parquet"))


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_general_pattern_equals_members_pattern(spark):
    t = _table(spark)
    general = patterns.match_pattern(t, [("?subject", P31, Q100),
                                         ("?subject", "?predicate", "?object")])
    general = general.selectExpr("subject.value AS subject", "predicate.value AS predicate", "object")
    fixed = patterns.describe_class(t, Q100).filter("object IS NOT NULL")
    assert _bag(general, ["subject", "predicate", "object"]) == \
        _bag(fixed, ["subject", "predicate", "object"])


def test_general_pattern_equals_neighbours_pattern(spark):
    t = _table(spark)
    general = patterns.match_pattern(t, [("?root", P31, Q100), ("?root", "?p_root", "?subject"),
                                         ("?subject", "?predicate", "?object")])
    general = general.selectExpr("root.value AS root", "p_root.value AS p_root",
                                 "subject.value AS subject", "predicate.value AS predicate", "object")
    fixed = patterns.describe_neighbours(t, Q100).filter("object IS NOT NULL")
    cols = ["root", "p_root", "subject", "predicate", "object"]
    assert _bag(general, cols) == _bag(fixed, cols)


terms = st.one_of(
    st.tuples(st.just("uri"), st.sampled_from(["http://a", "http://b", "http://c"]),
              st.none(), st.none()),
    st.tuples(st.just("literal"), st.sampled_from(["x", "y", "X", "é", ""]),
              st.sampled_from([vocab.XSD_STRING, vocab.RDF_LANG_STRING]),
              st.sampled_from([None, "en", "de"])),
)
solution = st.tuples(st.integers(0, 3), st.sampled_from(["s1", "s2", "_:b"]),
                     st.sampled_from(["p", "q", vocab.RDF_TYPE]), terms, st.integers(1, 4))


@settings(max_examples=5, deadline=None)
@given(st.lists(solution, min_size=1, max_size=40), st.integers(1, 6))
def test_grouping_returns_the_input_bag_in_order(spark, rows, parts):
    data = [(r, "entity" if r < 2 else "enrichment", s, p, o, n) for r, s, p, o, n in rows]
    sol = spark.createDataFrame(data, WEIGHTED_SOLUTIONS).repartition(parts)
    grouped = grouping.group_subjects(sol).collect()
    want = Counter()
    for r, s, p, o, n in rows:
        want[(s, p, *o)] += n
    assert Counter((g.subject, g.predicate, g.kind, g.value, g.datatype, g.lang)
                   for g in grouped) == want
    expected = {}
    for r, s_, p, o, n in rows:
        expected.setdefault((s_, p), []).extend([(r, o)] * n)
    for key, vals in expected.items():
        vals.sort(key=lambda v: (-v[0], v[1][0] != "uri", v[1][1] or "", v[1][2] or "",
                                 v[1][3] or ""))
        got = sorted((g for g in grouped if (g.subject, g.predicate) == key), key=lambda g: g.pos)
        assert [g.pos for g in got] == list(range(len(vals)))
        assert [(g.kind, g.value, g.datatype, g.lang) for g in got] == [v[1] for v in vals]

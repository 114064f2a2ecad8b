"""Connected components over chains of any length and numbering."""

from __future__ import annotations

from tripleframes.operators.reach import connected_components


def test_a_long_chain_in_an_unlucky_order(spark):
    n = 400
    order = [0, *range(n - 1, 0, -1)]
    links = [(a, b) for a, b in zip(order, order[1:], strict=False)]
    links += [(1000, 1001), (1002, 1001), (2000, 2000)]
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "a long, b long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(range(n), 0), 1000: 1000, 1001: 1000, 1002: 1000, 2000: 2000}

"""Skew-safe positions agree with a plain window, whatever the layout."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripleframes.operators.ordering import expand_weights, ordered_positions


def brute(rows):
    out = []
    groups = {}
    for g, v, n in rows:
        groups.setdefault(g, []).extend([v] * n)
    for g, vals in groups.items():
        for i, v in enumerate(sorted(vals)):
            out.append((g, v, i))
    return sorted(out)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "c"]),
                          st.text(alphabet="xyzé", max_size=3),
                          st.integers(min_value=1, max_value=5)), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_weighted_positions_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v string, n long").repartition(parts)
    for hot_rows in (0, 10, 1_000_000):  # every group large, some large, none large
        got = ordered_positions(df, ["g"], [F.col("v").alias("k")], weight_col="n",
                                hot_group_rows=hot_rows)
        assert sorted(tuple(r) for r in got.select("g", "v", "pos").collect()) == brute(rows)


def test_hot_group_and_copies_spread_over_tasks(spark):
    random.seed(7)
    rows = [("hot" if i % 2 else f"g{i % 50}", "copy" if i % 3 == 0 else f"v{random.randint(0, 99)}")
            for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, v string").repartition(5)
    got = ordered_positions(df, ["g"], [F.col("v").alias("k")], hot_group_rows=100)
    want = df.withColumn("pos", (F.row_number().over(Window.partitionBy("g").orderBy("v")) - 1)
                         .cast("int"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_expand_weights_heavy_rows(spark):
    df = spark.createDataFrame([("a", 10000), ("b", 1), ("c", 4097)], "k string, n long")
    got = expand_weights(df, "n", "i").groupBy("k").agg(
        F.count("*").alias("c"), F.countDistinct("i").alias("d"), F.max("i").alias("m"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 10000, 10000, 9999),
                                                       ("b", 1, 1, 0), ("c", 4097, 4097, 4096)]

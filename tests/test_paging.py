"""Row limits in whole pages and the pages a scan requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripleframes.operators import limits
from tripleframes.operators.limits import bounded, page_plan_rows
from tripleframes.plans.settings import page_cap
from tripleframes.sources.sparql import plan_pages

# (limit, page size) -> (count request needed, offsets, rows read), over 42 solutions.
CASES = [
    (None, 10, True, [0, 10, 20, 30, 40], 42),
    (20, 10, False, [0, 10], 20),
    (25, 10, False, [0, 10, 20], 30),
    (60, 20, False, [0, 20, 40], 42),
    (0, 10, False, [], 0),
    (None, None, True, [0], 42),
]


@pytest.mark.parametrize("limit,size,count_needed,offsets,rows", CASES)
def test_page_plan(spark, limit, size, count_needed, offsets, rows):
    plan = page_plan_rows(spark, [("j", 0, limit, size, 42)]).orderBy("page").collect()
    assert [r.page_offset for r in plan] == offsets
    assert all(r.count_needed == count_needed for r in plan)
    n = limit if limit is not None else 42
    assert [o for o, _ in plan_pages(n, size)] == offsets


@pytest.mark.parametrize("limit,size,count_needed,offsets,rows", CASES)
def test_bounded_rows(spark, limit, size, count_needed, offsets, rows):
    df = spark.range(42).select(
        F.format_string("s%02d", "id").alias("subject"), F.lit("p").alias("predicate"),
        F.struct(F.lit("uri").alias("kind"), F.lit("v").alias("value"),
                 F.lit(None).cast("string").alias("datatype"),
                 F.lit(None).cast("string").alias("lang")).alias("object"))
    assert bounded(df, limit, size).count() == rows
    weighted = df.withColumn("n", F.lit(3).cast("long"))
    cap = page_cap(limit, size)
    expect = 126 if cap is None else min(cap, 126)
    total = bounded(weighted, limit, size, weight_col="n").agg(F.sum("n")).first()[0] or 0
    assert total == expect


def test_page_size_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        page_cap(10, 0)
    with pytest.raises(ValueError):
        page_plan_rows(spark, [("j", 0, 10, 0, 42)])


def test_first_rows_in_scan_order(spark):
    df = spark.createDataFrame(
        [("b", "p", ("uri", "x", None, None)), ("a", "q", None), ("a", "p", ("literal", "z", "d", None)),
         ("a", "p", ("literal", "y", "d", None))],
        "subject string, predicate string, object struct<kind string, value string, "
        "datatype string, lang string>")
    got = [(r.subject, r.predicate, r.object and r.object.value)
           for r in bounded(df, 2, 1).collect()]
    assert sorted(got) == [("a", "p", "y"), ("a", "p", "z")]


@pytest.mark.parametrize("weight", [None, 7])
def test_a_large_limit_is_cut_across_tasks(spark, monkeypatch, weight):
    # Every solution is there four times.
    df = spark.range(200_000).select(
        F.format_string("s%06d", F.col("id") % 50_000).alias("subject"),
        F.lit("p").alias("predicate"),
        F.struct(F.lit("uri").alias("kind"), F.lit("v").alias("value"),
                 F.lit(None).cast("string").alias("datatype"),
                 F.lit(None).cast("string").alias("lang")).alias("object"),
        F.lit(weight or 1).cast("long").alias("n"))
    column = weight and "n"
    got = bounded(df, 150_001, None, weight_col=column)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "TakeOrdered" not in plan
    monkeypatch.setattr(limits, "ONE_TASK_ROWS", 1_000_000)
    expected = bounded(df, 150_001, None, weight_col=column)
    assert got.agg(F.sum("n")).first()[0] == 150_001
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()

"""Row limits counted in whole pages, and the page plan of a paged scan.

A configured query may cap its raw solutions (before any cleaning) at a
row limit; the scan reads whole pages, so the cap is the limit rounded up
to a multiple of the page size. On a table the capped rows are the first
ones in a fixed order, so the result is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripleframes.plans.settings import page_cap
from tripleframes.session import cut_lineage

SCAN_ORDER = ["subject", "predicate", "object.kind", "object.value",
              "object.datatype", "object.lang"]

# Limits above this many rows are cut across tasks.
ONE_TASK_ROWS = 100_000

_TIE = "_bd_tie"
_PART = "_bd_part"
_ROOM = "_bd_room"


def bounded(solutions: DataFrame, row_limit: int | None, page_size: int | None,
            weight_col: str | None = None) -> DataFrame:
    """Keep the first ``page_cap(row_limit, page_size)`` solutions in scan
    order (subject, predicate, kind, value, datatype, lang; nulls first).

    With ``weight_col`` each row stands for that many solutions and the last
    kept row may be cut down. Only the first ``cap`` rows can contribute,
    so up to ``ONE_TASK_ROWS`` the cut is made in one task on a top-``cap``
    selection whose size is the limit itself, not the data. Beyond that,
    rows are range partitioned and no task gets all that are kept.
    """
    cap = page_cap(row_limit, page_size)
    if cap is None:
        return solutions
    if cap == 0:
        return solutions.filter(F.lit(False))
    order = [F.col(c).asc_nulls_first() for c in SCAN_ORDER]
    if cap > ONE_TASK_ROWS:
        return _cut_in_ranges(solutions, cap, order, weight_col)
    top = solutions.orderBy(*order).limit(cap)
    if weight_col is None:
        return top
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(weight_col).over(w), F.lit(0))
    cut = F.least(F.col(weight_col), F.lit(cap) - before)
    return (top.withColumn(weight_col, cut.cast("long"))
            .filter(F.col(weight_col) > 0))


def _cut_in_ranges(solutions: DataFrame, cap: int, order: list[Column],
                   weight_col: str | None) -> DataFrame:
    """The first ``cap`` solutions: whole ranges of the scan order, and the
    beginning of the one in which the limit falls."""
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    # The tie-breaker spreads a pile of equal solutions over tasks.
    ranged = cut_lineage(
        solutions.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(*order, _TIE).withColumn(_PART, F.spark_partition_id()), "ranged")
    # One row per task.
    sizes = ranged.groupBy(_PART).agg(F.sum(weight).alias("n")).collect()
    before = 0
    for last, n in sorted(sizes):
        if before + n > cap:
            break
        before += n
    else:
        return ranged.select(solutions.columns)
    w = (Window.partitionBy(_PART).orderBy(*order, _TIE)
         .rowsBetween(Window.unboundedPreceding, -1))
    room = F.lit(cap - before) - F.coalesce(F.sum(weight).over(w), F.lit(0))
    cut = ranged.filter(F.col(_PART) == last).withColumn(_ROOM, room).filter(F.col(_ROOM) > 0)
    if weight_col is not None:
        cut = cut.withColumn(weight_col, F.least(weight, _ROOM).cast("long"))
    return (ranged.filter(F.col(_PART) < last).select(solutions.columns)
            .unionByName(cut.select(solutions.columns)))


PAGE_PLAN = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.LongType()),
    T.StructField("count_needed", T.BooleanType()),
])


def check_page_sizes(sizes) -> None:
    """Fail on a configured page size below one."""
    for size in sizes:
        if size is not None and size < 1:
            raise ValueError(f"page size must be at least 1, got {size}")


def page_plan(sources: DataFrame) -> DataFrame:
    """Pages a paged scan requests per source.

    ``sources`` has ``job_name, source_rank, row_limit, page_size`` and
    ``solutions`` (the raw count, used only when ``row_limit`` is null).
    With a page size there are ``ceil(n / page_size)`` pages at offsets
    ``k * page_size``, each asking for ``page_size`` rows; without one, a
    single page asks for all ``n``. A limit of 0 gives no pages.
    """
    n = F.coalesce(F.col("row_limit"), F.col("solutions")).cast("long")
    size = F.when(F.col("page_size") < 1, F.raise_error("page size must be at least 1")) \
        .otherwise(F.col("page_size")).cast("long")
    pages = F.when(n <= 0, F.lit(0)).when(size.isNull(), F.lit(1)).otherwise(
        F.ceil(n / size).cast("long"))
    return sources.select(
        "job_name", "source_rank", n.alias("_n"), size.alias("_size"), pages.alias("_pages"),
        F.col("row_limit").isNull().alias("count_needed"),
    ).filter(F.col("_pages") > 0).select(
        "job_name", F.col("source_rank").cast("int").alias("source_rank"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pages") - 1)).alias("_k"),
        "_n", "_size", "count_needed",
    ).select(
        "job_name", "source_rank", F.col("_k").cast("int").alias("page"),
        (F.col("_k") * F.coalesce(F.col("_size"), F.lit(0))).alias("page_offset"),
        F.coalesce(F.col("_size"), F.col("_n")).alias("page_limit"),
        "count_needed",
    )


def page_plan_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Page plan for settings given as ``(job_name, source_rank, row_limit,
    page_size, solutions)`` tuples."""
    check_page_sizes(row[3] for row in rows)
    schema = T.StructType([
        T.StructField("job_name", T.StringType()),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("row_limit", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("solutions", T.LongType()),
    ])
    return page_plan(spark.createDataFrame(rows, schema))

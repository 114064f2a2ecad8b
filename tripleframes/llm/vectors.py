"""Searching a set of query vectors against all vectors, in blocks.

Both sides are dealt into blocks of bounded size, and every pair of a query
block and a vector block is one group for one task. The best of each query
from all blocks are then ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096


def usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` in double precision, without null ids and without
    vectors that are null, empty or hold null or non-finite components.

    Vectors of another length than most have no distance to them and are
    left out too.
    """
    held = pick(table, id_column, vector_column).toDF("id", "vector").select(
        "id", F.col("vector").cast("array<double>").alias("vector"))
    whole = held.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    usual = (whole.groupBy(F.size("vector").alias("n")).count()
             .orderBy(F.desc("count"), "n").limit(1).collect())
    return whole.filter(F.size("vector") == usual[0]["n"]) if usual else whole


def without_spare_copies(vectors: DataFrame, most: int) -> DataFrame:
    """``vectors`` with the ``most`` smallest ids of each distinct vector.

    Equal vectors score alike and ties go to smaller ids, so no list of
    ``most`` results can hold any other. Spark drops the rest before it
    moves rows, so that a vector with very many copies crowds no task.
    """
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return vectors.withColumn("place", place).filter(F.col("place") <= most).drop("place")


def matrix(table: pa.Table) -> np.ndarray:
    """The column ``vector`` as a matrix."""
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(table), -1)


def search(queries: DataFrame, vectors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table],
           score: str, best_first: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best of each query.

    ``find`` gets a block of queries and a block of vectors, both ``(id,
    vector)``, and returns ``(query_id, vec_id, score)`` with at least each
    query's ``k`` best in the block, the query's own id left out. ``score``
    is the type of the score.
    """
    slices = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    def one(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            kind = pa.float64() if score == "double" else pa.int64()
            return pa.table({"query_id": queries["id"][:0], "vec_id": vectors["id"][:0],
                             "score": pa.array([], kind)})
        return find(queries, vectors)

    found = (dealt(queries, "block", blocks, "slice", slices).groupBy("block", "slice")
             .cogroup(dealt(vectors, "slice", slices, "block", blocks).groupBy("block", "slice"))
             .applyInArrow(one, f"query_id long, vec_id long, score {score}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best_first, "vec_id"))
    return (found.dropDuplicates().withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

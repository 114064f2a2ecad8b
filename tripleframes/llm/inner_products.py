"""Exact top-k search by inner product, pruned by lengths and partial sums.

Vectors are taken by descending length. A rotation from their singular
vectors moves most of each product into its first terms. By Cauchy and
Schwarz, the terms left out add at most the product of the two remaining
lengths; a pair whose partial sum can't reach the query's k-th best score
that way is dropped, and once whole lengths can't, the query is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.vectors import matrix, search, usable, without_spare_copies

STEP_ROWS = 1_024
# Parts of the dimensions after which partial sums are tested.
PARTS = (0.25, 0.5, 0.75, 0.95)


class Best:
    """The ``k`` best scores of each query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self._k = k
        self.query = np.empty(0, np.int64)
        self.id = np.empty(0, np.int64)
        self.score = np.empty(0, np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query = np.concatenate([self.query, query])
        ids, score = np.concatenate([self.id, ids]), np.concatenate([self.score, score])
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self._k]
        self.least[query[place == self._k - 1]] = score[order[place == self._k - 1]]
        self.query, self.id, self.score = query[place < self._k], ids[kept], score[kept]


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> Best:
    """The ``k`` best of integer ``vectors`` for each of integer ``queries``,
    leaving out the vector that has the query's own id."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    turn = np.linalg.svd(vectors.astype(float).T @ vectors.astype(float))[0]
    asked, held = queries @ turn, vectors @ turn
    asked_length = np.sqrt((asked ** 2).sum(axis=1))
    cuts = [max(1, int(part * vectors.shape[1])) for part in PARTS]

    def rest(rows: np.ndarray, cut: int) -> np.ndarray:
        return np.sqrt((rows[:, cut:] ** 2).sum(axis=1))

    asked_rest = {cut: rest(asked, cut) for cut in cuts}
    best = Best(len(queries), k)
    for start in range(0, len(vectors), STEP_ROWS):
        step = slice(start, start + STEP_ROWS)
        # Room for rounding in the rotated sums; the final scores are exact.
        slack = 1e-9 * asked_length * length[start] + 1e-6
        open_ = np.flatnonzero(asked_length * length[start] + slack >= best.least)
        if not len(open_):
            break
        needed = (best.least - slack)[open_]
        if np.isinf(needed).any():  # no list is full yet: the best of this step come first
            whole = asked[open_] @ held[step].T
            last = max(0, whole.shape[1] - k - 1)  # one more, for the query itself
            here = np.partition(whole, last, axis=1)[:, last] - slack[open_]
            needed = np.maximum(needed, here)
        stays = np.ones((len(open_), len(ids[step])), bool)
        for cut in cuts:
            most = asked[open_, :cut] @ held[step, :cut].T
            most += np.outer(asked_rest[cut][open_], rest(held[step], cut))
            stays &= most >= needed[:, None]
        q, v = np.nonzero(stays)
        whole = np.einsum("ij,ij->i", asked[open_[q]], held[v + start]) if len(q) else q
        q, v = q[whole >= needed[q]], v[whole >= needed[q]]
        q, v = open_[q], v + start
        other = own[q] != ids[v]
        q, v = q[other], v[other]
        best.add(q, ids[v], np.einsum("ij,ij->i", queries[q], vectors[v]))
    return best


def top_products(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query``
    holds (a condition on ``id``), the ``k`` others with the highest inner
    product of vectors rounded down to whole multiples of ``1 / scale``.

    Scores are exact integers as long as they fit 64 bits; ties go to
    smaller ids. Null and non-finite vectors take no part, zero vectors do.
    Results never include the query's own id.
    """
    vectors = usable(table, id_column, vector_column).select("id", F.transform(
        "vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"))

    def find(queries: pa.Table, block: pa.Table) -> pa.Table:
        own = queries["id"].to_numpy()
        best = best_products(matrix(queries), own, matrix(block), block["id"].to_numpy(), k)
        return pa.table({"query_id": own[best.query], "vec_id": best.id, "score": best.score})

    return search(vectors.filter(is_query), without_spare_copies(vectors, k + 1), find,
                  "long", F.col("score").desc(), k)

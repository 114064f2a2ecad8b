"""Approximate nearest neighbours by multi-index hashing of binary codes.

A rotation learned from a sample turns vectors into binary codes whose
Hamming distance follows the angle between them. Codes are cut into
substrings, each with a table of its own. Codes within a radius of a query's
must come within a part of that radius in at least one substring, so probing
every table at that smaller radius finds all of them. Their exact distances
then decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.vectors import matrix, search, usable, without_spare_copies

SAMPLE = 4_096
ROTATIONS = 4
ITERATIONS = 30
COVERED = 0.98

_BITS = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


class Codes:
    """Binary codes of ``ROTATIONS`` bits for each dimension.

    Each rotation starts at random and is then turned, step by step, to
    bring the sample's points nearest to the corners of the cube that their
    signs name. Substrings are 16 bits long.
    """

    def __init__(self, sample: np.ndarray, k: int):
        self._mean = sample.mean(axis=0)
        centred = sample - self._mean
        random = np.random.default_rng(0)
        turns = []
        for _ in range(ROTATIONS):
            turn = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
            for _ in range(ITERATIONS):
                left, _, right = np.linalg.svd(np.sign(centred @ turn).T @ centred)
                turn = (left @ right).T
            turns.append(turn)
        self._turns = np.concatenate(turns, axis=1)
        self.radius = self._fitting_radius(sample, k)

    def _fitting_radius(self, sample: np.ndarray, k: int) -> int:
        """The radius that covers ``COVERED`` of the sample's neighbours. In
        all vectors, neighbours lie closer than in a sample of them."""
        codes, some = self(sample), sample[:256]
        apart = (some ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * some @ sample.T
        near = np.argsort(apart, axis=1)[:, 1:k + 1]
        far = [_BITS[codes[i] ^ codes[near[i]]].sum(axis=1, dtype=np.int64)
               for i in range(len(some))]
        return int(np.quantile(np.concatenate(far), COVERED)) if near.size else 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = (vectors - self._mean) @ self._turns > 0
        spare = -bits.shape[1] % 16
        packed = np.packbits(np.pad(bits, ((0, 0), (0, spare))), axis=1)
        return np.ascontiguousarray(packed).view(np.uint16)


class MultiIndex:
    """One table per substring: its values, and the codes that have each."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._tables = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self._tables.append((order, values, np.append(starts, len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Numbers of all codes at most ``radius`` bits away from ``code``."""
        reach = radius // len(self._tables)
        found = np.zeros(len(self._codes), bool)
        for part, (order, values, starts) in zip(code, self._tables, strict=True):
            close = _BITS[values ^ part] <= reach
            found[order[np.repeat(close, np.diff(starts))]] = True
        near = np.flatnonzero(found)
        return near[self.distance(code, near) <= radius]

    def distance(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        return _BITS[self._codes[at] ^ code].sum(axis=1, dtype=np.int64)


def nearest(table: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query``
    holds (a condition on ``id``), the ``k`` nearest others that the codes
    lead to, by Euclidean distance; ties go to smaller ids.

    Null, zero and non-finite vectors take no part. The rotation and the
    radius are fitted to at most ``SAMPLE`` vectors, chosen by a hash of
    their ids; every vector is indexed. Where a radius holds fewer than
    ``k`` codes of a block, it grows until it holds them. Results never
    include the query's own id; a table without queries gives none.
    """
    vectors = usable(table, id_column, vector_column).filter(
        F.exists("vector", lambda x: x != 0))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    codes = Codes(np.array([r["vector"] for r in sample]), k) if sample else None

    def find(queries: pa.Table, block: pa.Table) -> pa.Table:
        held, ids = matrix(block), block["id"].to_numpy()
        index = MultiIndex(codes(held))
        rows = []
        asked = matrix(queries)
        for own, query, code in zip(queries["id"].to_pylist(), asked, codes(asked), strict=True):
            near = index.within(code, codes.radius)
            if len(near) <= k < len(ids):
                enough = np.partition(index.distance(code, np.arange(len(ids))), k)[k]
                near = index.within(code, int(enough))
            elif len(near) <= k:
                near = np.arange(len(ids))
            near = near[ids[near] != own]
            apart = np.sqrt(((held[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], apart))[:k]
            rows.append((np.full(len(best), own), ids[near][best], apart[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"),
                                 map(np.concatenate, zip(*rows, strict=True)), strict=True)))

    return search(vectors.filter(is_query), without_spare_copies(vectors, k + 1), find,
                  "double", F.col("score").asc(), k)

"""Joins whose small side is broadcast only behind a size check.

The key sets of pattern joins (class members, reached nodes, sameAs roots)
are usually far smaller than the graph, and broadcasting them avoids
shuffling the whole graph by subject. Their size grows with the data,
though, so each is counted first, stopping at the bound: at most
``max_rows`` rows are broadcast, and a larger set falls back to an
ordinary shuffled join (which AQE may still convert at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS_CONF = "tripleframes.broadcast.maxRows"
DEFAULT_MAX_ROWS = 2_000_000


def max_broadcast_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows
    (counted with an early stop), else ``df`` unchanged."""
    limit = max_broadcast_rows(df) if max_rows is None else max_rows
    if limit <= 0:
        return df
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def semi_join(big: DataFrame, keys: DataFrame, on, max_rows: int | None = None) -> DataFrame:
    """Rows of ``big`` with a match in the key set ``keys``."""
    return big.join(bounded_broadcast(keys, max_rows), on, "left_semi")

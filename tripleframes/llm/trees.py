"""Arrays that every task makes of its rows, combined into one as a tree.

Neither a task nor the driver ever holds more than a few of them, however
many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes.session import cut_lineage

# How many arrays one task combines.
FAN = 32


def combined(parts: DataFrame, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """One array from the column ``state`` of ``parts``, which has a row for
    each task: combined as a tree, in tasks. Nothing if there are no rows."""
    def some(rows: pa.Table) -> pa.Table:
        states = (s.values.to_numpy() for s in rows.sort_by("part")["state"])
        return pa.table({"part": [rows["part"][0].as_py() // FAN],
                         "state": pa.array([reduce(combine, states)], pa.list_(pa.float64()))})

    schema = "part long, state array<double>"
    parts = cut_lineage(parts, "states")
    while True:
        count, most = parts.agg(F.count("part"), F.max("part")).first()
        if count < 2:
            held = parts.collect()  # one row
            return np.array(held[0]["state"]) if held else None
        parts = cut_lineage(parts.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(
            some, schema), "states")


def per_task(rows: DataFrame, of: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> DataFrame:
    """One row for each task with the array that ``of`` makes of its rows."""
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = of(batches)
        if state is not None:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                "state": pa.array([state], pa.list_(pa.float64()))})

    return rows.mapInArrow(one, "part long, state array<double>")



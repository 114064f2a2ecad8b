"""Positions within ordered groups, without putting a large group in one task.

``ordered_positions`` numbers the rows of each group 0, 1, 2, ... in a
given order. A window ``row_number() OVER (PARTITION BY g ORDER BY o)``
sends every row of a group to one task, and one subject of a harvested
graph can hold a large share of all rows.

Groups are first counted (an aggregation with map-side partial counts).
Groups of at most ``HOT_GROUP_ROWS`` rows are numbered with the window,
each in one task, which that bound makes safe. Larger groups, if any, are
range-partitioned on (group, order, tie-breaker) instead, so a hot group,
and even a pile of identical copies, is spread over many tasks. Each task
numbers its rows locally in one vectorised pass and reports the first and
last group it holds; the running count of a group that crosses task
boundaries is then added from a table with at most two rows per task,
which is the only thing that reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripleframes.session import cut_lineage

_PID = "_op_pid"
_LPOS = "_op_lpos"
_SUMMARY = "_op_summary"
_TIE = "_op_tie"
_OFF = "_op_off"

# Rows of larger weight are expanded in chunks of this many copies.
EXPAND_CHUNK = 4096
# Groups with more rows than this are numbered across tasks.
HOT_GROUP_ROWS = 1_000_000
# Groups are counted together in so many buckets before any is counted by itself.
_BUCKETS = 1 << 16


def _local_numbering(group_cols: list[str], out_cols: list[str], weight_col: str | None):
    """Per-task pass: number rows within groups of a sorted partition.

    With a weight column, a row stands for that many equal rows and the
    position is the first of its run.
    """

    def run(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry_key = None
        carry_n = 0
        first_key = None
        first_n = 0
        first_closed = False
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = [pdf[c].to_numpy(dtype=object) for c in group_cols]
            change = np.zeros(n, dtype=bool)
            for k in keys:
                change[1:] |= k[1:] != k[:-1]
            row0 = tuple(k[0] for k in keys)
            change[0] = carry_key is None or row0 != carry_key
            gid = np.cumsum(change)
            starts = np.flatnonzero(change)
            if weight_col is None:
                w = np.ones(n, dtype=np.int64)
            else:
                w = pdf[weight_col].to_numpy(dtype=np.int64)
            excl = np.cumsum(w) - w
            if len(starts):
                start_of = excl[starts[np.maximum(gid - 1, 0)]]
            else:
                start_of = np.zeros(n, dtype=np.int64)
            lpos = np.where(gid == 0, excl + carry_n, excl - start_of).astype(np.int64)
            if first_key is None:
                first_key = row0
            if not first_closed:
                later = np.flatnonzero(change[1:])
                if len(later):
                    first_n = int(lpos[later[0]] + w[later[0]])
                    first_closed = True
            carry_key = tuple(k[-1] for k in keys)
            carry_n = int(lpos[-1] + w[-1])
            out = pdf.copy()
            out[_PID] = np.int32(pid)
            out[_LPOS] = lpos
            out[_SUMMARY] = None
            yield out[out_cols]
        if first_key is None:
            return
        if not first_closed:
            first_n = carry_n
        summary = pd.DataFrame({c: pd.Series([None, None], dtype=object) for c in out_cols})
        for i, c in enumerate(group_cols):
            summary[c] = pd.Series([first_key[i], carry_key[i]], dtype=object)
        summary[_PID] = np.array([pid, pid], dtype=np.int32)
        summary[_LPOS] = np.array([first_n, carry_n], dtype=np.int64)
        summary[_SUMMARY] = ["first", "last"]
        yield summary[out_cols]

    return run


def _carry_offsets(summary_rows, n_group: int) -> list[tuple]:
    """Offsets of groups that continue from earlier tasks, from the
    per-task first/last summaries (at most two rows per task)."""
    first, last = {}, {}
    for r in summary_rows:
        key = tuple(r[1 + i] for i in range(n_group))
        target = first if r[n_group + 1] == "first" else last
        target[r[0]] = (key, r[n_group + 2])
    out = []
    run_key, run_total = None, 0
    for pid in sorted(first):
        fk, _ = first[pid]
        lk, ln = last[pid]
        off = run_total if run_key is not None and fk == run_key else 0
        if off:
            out.append((pid, *fk, off))
        if fk == lk:
            run_key, run_total = lk, off + ln
        else:
            run_key, run_total = lk, ln
    return out


def expand_weights(df: DataFrame, weight_col: str, index_col: str | None = None,
                   chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row of weight ``n`` into ``n`` rows (the weight column is
    dropped; ``index_col``, when given, numbers the copies 0..n-1).

    Rows heavier than ``chunk`` are first cut into chunks that are spread
    over tasks, so one very heavy row is not expanded by a single task.
    """
    cols = [c for c in df.columns if c != weight_col]
    idx = index_col or "_ew_i"
    w = F.col(weight_col)
    light = df.filter(w <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(0).cast("long"), w - 1)).alias(idx)
    )
    heavy = (
        df.filter(w > chunk)
        .select(*cols, w.alias("_ew_n"),
                F.explode(F.sequence(F.lit(0).cast("long"), ((w - 1) / F.lit(chunk)).cast("long")))
                .alias("_ew_c"))
        .repartition("_ew_c", *cols)
        .select(
            *cols,
            F.explode(
                F.sequence(F.col("_ew_c") * chunk,
                           F.least(F.col("_ew_n"), (F.col("_ew_c") + 1) * chunk) - 1)
            ).alias(idx),
        )
    )
    out = light.unionByName(heavy)
    return out if index_col else out.drop(idx)


def hot_groups(df: DataFrame, group_cols: list[str], hot_group_rows: int) -> DataFrame | None:
    """The groups of more than ``hot_group_rows`` rows, or None if there are none.

    Counts of buckets of groups come first, at most one row per bucket and task.
    Only groups of a bucket with that many rows are counted by themselves."""
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(_BUCKETS))
    crowded = [r[0] for r in df.groupBy(bucket.alias("_op_bucket")).count()
               .filter(F.col("count") > hot_group_rows).select("_op_bucket").collect()]
    if not crowded:
        return None
    hot = cut_lineage(df.filter(bucket.isin(crowded)).groupBy(*group_cols).agg(
        F.count("*").alias("_op_rows")).filter(F.col("_op_rows") > hot_group_rows).select(*group_cols), "hot")
    return None if hot.isEmpty() else hot


def ordered_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    pos_col: str = "pos",
    weight_col: str | None = None,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row within its group,
    in ``order_cols`` order. Rows equal in group and order get consecutive
    positions in an arbitrary order, so those columns should decide every
    output column.

    With ``weight_col``, each row stands for that many equal rows; the
    result has them expanded, each with its own position.

    ``df`` must have flat (non-struct) columns. ``order_cols`` are aliased
    column expressions; they are dropped from the result. Groups of more
    than ``hot_group_rows`` rows are numbered across tasks.
    """
    hot = hot_groups(df, group_cols, hot_group_rows)
    if hot is None:
        return _window_positions(df, group_cols, order_cols, pos_col, weight_col)
    normal = df.join(hot, group_cols, "left_anti")
    large = df.join(hot, group_cols, "left_semi")
    return _window_positions(normal, group_cols, order_cols, pos_col, weight_col).unionByName(
        _range_positions(large, group_cols, order_cols, pos_col, weight_col))


def _window_positions(df, group_cols, order_cols, pos_col, weight_col):
    """Positions of groups small enough for one task each."""
    base_cols = df.columns
    keyed = df.select(*base_cols, *order_cols)
    order_names = [c for c in keyed.columns if c not in base_cols]
    w = Window.partitionBy(*group_cols).orderBy(*order_names)
    if weight_col is None:
        return keyed.select(*base_cols, (F.row_number().over(w) - 1).cast("int").alias(pos_col))
    keep = [c for c in base_cols if c != weight_col]
    before = F.coalesce(F.sum(weight_col).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    started = keyed.select(*keep, weight_col, before.alias("_op_start"))
    expanded = expand_weights(started, weight_col, index_col="_op_i")
    return expanded.select(*keep, (F.col("_op_start") + F.col("_op_i")).cast("int").alias(pos_col))


def _range_positions(df, group_cols, order_cols, pos_col, weight_col):
    """Positions of large groups, numbered across range partitions."""
    spark = df.sparkSession
    base_cols = df.columns
    keyed = df.select(*base_cols, *order_cols, F.monotonically_increasing_id().alias(_TIE))
    order_names = [c for c in keyed.columns if c not in base_cols and c != _TIE]
    sort_keys = [*group_cols, *order_names, _TIE]
    ranged = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    out_fields = [T.StructField(f.name, f.dataType, True) for f in ranged.schema.fields] + [
        T.StructField(_PID, T.IntegerType()),
        T.StructField(_LPOS, T.LongType()),
        T.StructField(_SUMMARY, T.StringType()),
    ]
    out_schema = T.StructType(out_fields)
    out_cols = [f.name for f in out_fields]
    numbered = cut_lineage(
        ranged.mapInPandas(_local_numbering(group_cols, out_cols, weight_col), out_schema)
    )

    summary = (
        numbered.filter(F.col(_SUMMARY).isNotNull())
        .select(_PID, *group_cols, _SUMMARY, _LPOS)
        .collect()
    )
    offsets = _carry_offsets(summary, len(group_cols))
    rows = numbered.filter(F.col(_SUMMARY).isNull())
    if offsets:
        group_fields = [numbered.schema[c] for c in group_cols]
        off_schema = T.StructType(
            [T.StructField(_PID, T.IntegerType())]
            + [T.StructField(f.name, f.dataType) for f in group_fields]
            + [T.StructField(_OFF, T.LongType())]
        )
        # At most one row per task, so the broadcast size is bounded by the
        # number of partitions, not by the data.
        off_df = spark.createDataFrame(offsets, off_schema)
        cond = [rows[_PID] == off_df[_PID]] + [
            rows[c].eqNullSafe(off_df[c]) for c in group_cols
        ]
        rows = rows.join(F.broadcast(off_df), cond, "left").select(
            *[rows[c] for c in rows.columns], off_df[_OFF]
        )
        pos = rows[_LPOS] + F.coalesce(F.col(_OFF), F.lit(0))
    else:
        pos = F.col(_LPOS)
    if weight_col is None:
        return rows.select(*base_cols, pos.cast("int").alias(pos_col))
    keep = [c for c in base_cols if c != weight_col]
    started = rows.select(*keep, weight_col, pos.alias("_op_start"))
    expanded = expand_weights(started, weight_col, index_col="_op_i")
    return expanded.select(*keep, (F.col("_op_start") + F.col("_op_i")).cast("int").alias(pos_col))

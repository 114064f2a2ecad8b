"""Positions of pattern matches in texts, with Spark SQL functions only.

A span is ``struct<start int, end int, found string, before string>``: code
points from 0, end exclusive, the matched text, and up to 40 characters in
front of it (back to the previous match of the same pattern).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,found:string,before:string>"
CONTEXT = 40
# Appending copies an array, so long lists of matches are built in blocks.
BLOCK = 256


def find(text: Column, pattern: str, when: Column) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``.

    Splitting at the matches gives the text between them, so running sums of
    lengths give each match's place without searching for it again. Texts
    for which the cheap test ``when`` fails are not searched.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    none = F.array().cast(f"array<{SPAN}>")

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["hit"].alias("found"),
                        F.right(piece["gap"], F.lit(CONTEXT)).alias("before")).cast(SPAN)
        return F.when(piece["hit"].isNull(), so_far).otherwise(
            F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans")))

    def placed(some: Column, start: Column) -> Column:
        return F.aggregate(some, F.struct(start.alias("at"), none.alias("spans")), step,
                           lambda done: done["spans"])

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.coalesce(
            F.length(p["hit"]), F.lit(0)))

    def starts(blocks: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(blocks, first, lambda so_far, block: F.struct(
            (so_far["at"] + length(block)).alias("at"),
            F.array_append(so_far["starts"], so_far["at"]).alias("starts")), lambda done: done["starts"])

    found = once(pieces, lambda p: F.when(F.size(p) <= BLOCK, placed(p, F.lit(0))).otherwise(
        once(in_blocks(p), lambda b: F.flatten(F.zip_with(b, starts(b), placed)))))
    return F.when(when, found).otherwise(none)


def in_blocks(items: Column) -> Column:
    """A filled array as an array of arrays of up to ``BLOCK`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                       lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))


def once(value: Column, of: Callable[[Column], Column]) -> Column:
    """``of`` a value that is computed only once."""
    return F.get(F.transform(F.array(value), of), 0)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def written(spans: Column) -> Column:
    """``kind:start:end`` of spans ``struct<start, rank, end, kind, ...>``, in
    order of start and then rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

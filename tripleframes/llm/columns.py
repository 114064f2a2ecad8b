"""Picking columns from tables whose other columns are not ours to know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Only the columns ``names``, found by exact spelling.

    Columns that differ from a wanted one only in case, or repeat its name,
    would make ``df[name]`` ambiguous; the first exact match is taken.
    """
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return plain.select(*(F.col(f"c{df.columns.index(n)}").alias(n) for n in names))


def with_row(df: DataFrame, *names: str) -> DataFrame:
    """The columns ``names`` and ``row``, a struct of all columns by position.

    A job adds columns of its own beside ``row`` without clashing with any
    column of the table; ``rows_of`` restores the table.
    """
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return plain.select(
        *(F.col(f"c{df.columns.index(n)}").alias(n) for n in names),
        F.struct(*plain.columns).alias("row"))


def rows_of(df: DataFrame, columns: list[str]) -> DataFrame:
    """The table that ``with_row`` packed, under its own column names."""
    return df.select("row.*").toDF(*columns)

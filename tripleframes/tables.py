"""Reading the input tables of a graph build from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

GRAPH_TABLES = ("entity_graph", "alt_graph")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder, each read at most once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def graph_table(self, name: str) -> DataFrame:
        if name not in GRAPH_TABLES:
            raise ValueError(f"unknown graph table {name!r}")
        return self[name]

"""Exactly-once micro-batch outputs without deleting anything.

``foreachBatch`` may run an epoch again after a failure. Each run of an
epoch writes its tables to a new folder ``<table>/epoch=<e>/attempt=<a>``
and, only once every table of the epoch is written, appends ``(epoch,
attempt)`` to the ``ledger`` table. Readers take one committed attempt per
epoch (the first recorded), so a half-written attempt is never read and a
re-run epoch is never counted twice. The streaming checkpoint records which
input an epoch covered, so a restarted query resumes after the last
committed epoch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframes.session import path_exists


class EpochLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.path = os.path.join(root, "ledger")

    def committed(self) -> list[tuple[int, str]]:
        """One ``(epoch, attempt)`` per committed epoch (a bounded list: one
        row per micro-batch)."""
        if not path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.parquet(self.path).groupBy("epoch").agg(
            F.min(F.struct("committed_at", "attempt")).alias("c")).collect()
        return sorted((int(r["epoch"]), r["c"]["attempt"]) for r in rows)

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def table_path(self, table: str, epoch: int, attempt: str) -> str:
        return os.path.join(self.root, table, f"epoch={epoch}", f"attempt={attempt}")

    def write(self, df: DataFrame, table: str, epoch: int, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(self.table_path(table, epoch, attempt))

    def commit(self, epoch: int, attempt: str) -> None:
        self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string") \
            .withColumn("committed_at", F.current_timestamp()) \
            .coalesce(1).write.mode("append").parquet(self.path)

    def read(self, table: str, schema) -> DataFrame:
        """All committed rows of ``table``, with the ``epoch`` they came from.

        Every epoch writes each of its tables, so a committed folder that is
        not there means lost rows and is an error."""
        paths = [self.table_path(table, epoch, attempt) for epoch, attempt in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn(
                "epoch", F.lit(None).cast("long"))
        rows = (self.spark.read.schema(schema).option("basePath", os.path.join(self.root, table))
                .parquet(*paths))
        return rows.select(*schema.fieldNames(), F.col("epoch").cast("long").alias("epoch"))

"""Graph tables stored in buckets by subject.

Tables with the same number of buckets join on subject bucket by bucket, so
that neither is redistributed. A new copy goes to a new folder and a new table;
the view under the plain name then points to it, and older copies stay as they
are until their owner removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One task sorts a bucket, so this bounds its memory.
ROWS_PER_BUCKET = 1_000_000


def bucket_count(tables: dict[str, DataFrame], rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for the largest of some tables, two at least."""
    return max(2, *(-(-table.count() // rows_per_bucket) for table in tables.values()))


def bucket_of(subject, buckets: int):
    """The bucket that Spark puts a subject into."""
    return F.pmod(F.hash(subject), F.lit(buckets)).cast("int")


def write_buckets(tables: dict[str, DataFrame], out: str, buckets: int) -> dict[str, str]:
    """Store each table under ``out`` in ``buckets`` buckets by subject and
    return the names of the stored tables. The temporary views
    ``<name>_by_subject`` show the latest copies."""
    stored = {}
    for name, table in tables.items():
        run = uuid.uuid4().hex
        stored[name] = f"{name}_{run}"
        # One file for each bucket, as rows are dealt the same way beforehand.
        (table.repartition(buckets, "subject").write.bucketBy(buckets, "subject").sortBy("subject")
         .format("parquet").option("path", os.path.join(out, name, run)).saveAsTable(stored[name]))
        table.sparkSession.table(stored[name]).createOrReplaceTempView(f"{name}_by_subject")
    return stored


class BucketedGraphs:
    """Stored copies in place of the graph tables of a folder."""

    def __init__(self, spark: SparkSession, stored: dict[str, str]):
        self._spark, self._stored = spark, stored

    def graph_table(self, name: str) -> DataFrame:
        return self._spark.table(self._stored[name])

"""Session settings, shared work folders and lineage cuts.

Large jobs cut lineage with reliable checkpoints in the folder the cluster
names in ``spark.checkpoint.dir``. Outputs that a query writes as a side
effect (bulk files, snapshots, ingest tables) go to a fresh folder under
``tripleframes.work.dir`` when set, else under the checkpoint folder, so
that they are on shared storage and survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "tripleframes.work.dir"

# Settings a job of this library expects; a cluster may override any.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splits a hot subject in a join even where a later step has to shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` or a folder set on the context. Only a
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripleframes-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for the outputs of one run of ``name``."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "work")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and
    read it back.

    Used where a plan is read twice and both reads must see the same rows,
    and where a retried stage must not recompute a long chain. Parquet keeps
    the copy columnar and compressed, and the read-back is vectorised.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path``, on whatever storage it is."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def local_session(app_name: str = "tripleframes", cores: int | str = "*", **conf) -> SparkSession:
    """A local session with the library's recommended settings (tests, demos)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings.update(
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
        }
    )
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark

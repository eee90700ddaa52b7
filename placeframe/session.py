"""Session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured below the threshold) and
# splits skewed shuffle partitions such as the densest grid cells.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: File bytes per partition where a table is repartitioned as a whole.
PARTITION_BYTES = 128 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "placeframe", driver_memory: str = "8g") -> SparkSession:
    """A session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). If
    none is set, a session in a single process gets a temporary folder; on a
    cluster, whose machines would not share it, this raises.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "placeframe needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call spark.sparkContext.setCheckpointDir(...)")
    return root


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` for checkpoints only when the session names none."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
            "spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/placeframe-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a table as Parquet in the shared folder and read it back.

    Cuts lineage, lets later steps read single columns, and gives the planner
    the true size.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_partitions(spark: SparkSession, scanned: DataFrame | None = None) -> int:
    """Partition count for explicit repartitions.

    The session's shuffle partitions, but no more than the cluster's
    parallelism, so small inputs do not become hundreds of near-empty tasks. A
    table read from files gets more if its size asks for it.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = max(1, min(shuffle, spark.sparkContext.defaultParallelism))
    if scanned is None:
        return least
    size = scanned._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(least, -(-size // PARTITION_BYTES)) if scanned.inputFiles() else least

"""Session settings and the shared work folder.

Jobs that checkpoint, stage output or keep streaming state do so under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage (HDFS, object store). When the
setting is absent, as in a local test session, a folder under the warehouse is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library expects; each is applied only when the session has not set it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Short rows that a task can group and sort in a few hundred megabytes.
TASK_ROWS = 500_000


def apply_recommended_conf(spark: SparkSession) -> None:
    """Fill in the recommended settings that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged output and streaming state.

    Uses ``spark.checkpoint.dir`` when set; otherwise a folder under the warehouse, which is
    then registered as the checkpoint folder so ``DataFrame.checkpoint`` works. On a cluster, a
    warehouse on one machine's disk can't stand in, and a ``ValueError`` is raised.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse.rstrip("/") + "/_epiflow_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the work root, unique to this call."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and return the reliable copy.

    Survives the loss of any executor, unlike a local checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(rows: DataFrame, rows_each: int = 1) -> int:
    """How many tasks should group or sort a table whose rows become ``rows_each`` rows: one per ``TASK_ROWS``.

    A fixed number of partitions would make each task's memory grow with the table. Small tables get one
    task per core.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() * rows_each // TASK_ROWS))


def hadoop_files(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the constructor of its path objects."""
    place = spark._jvm.org.apache.hadoop.fs.Path
    return place(path).getFileSystem(spark._jsc.hadoopConfiguration()), place

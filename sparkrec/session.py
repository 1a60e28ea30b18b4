"""Session-level helpers: the shared work folder used for written tables.

Jobs that write a table or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is read from the
session; only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Rows that one task groups in memory.
TASK_ROWS = 250_000
# Whether Spark removes the shuffle files of a query at its end; else they stay until the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide work folder, creating a local one only in local mode."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster run needs a shared folder for written tables"
        )
    value = tempfile.mkdtemp(prefix="sparkrec-")
    spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one run's output."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(table: DataFrame, path: str) -> None:
    """Write a Parquet table and free the disk that its shuffles took."""
    conf = table.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        table.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared folder and read back with its own schema."""
    path = new_work_path(table.sparkSession, name)
    write_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class PassTables:
    """Tables of a job in passes, of which only the newest are read again."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._written: list[str] = []

    def stored(self, table: DataFrame, name: str) -> DataFrame:
        path = new_work_path(self.spark, name)
        self._written.append(path)
        write_table(table, path)
        return self.spark.read.schema(table.schema).parquet(path)

    def keep_newest(self, tables: int) -> None:
        """Remove what was stored here before the newest ``tables``."""
        while len(self._written) > tables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.setCheckpointDir`` points at the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def task_count(table: DataFrame) -> int:
    """How many tasks should group the table, so that each holds about ``TASK_ROWS`` rows however large it is.

    Spark sizes shuffled parts by compressed bytes, and well compressed rows take many times that in memory.
    """
    return max(1, -(-table.count() // TASK_ROWS))

"""Where jobs keep intermediate tables and the files they write.

Intermediate results go to the session's checkpoint folder, which on a
cluster is a shared file system that every executor can reach; a lost
executor then costs a recomputation of its own tasks, never a lost table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local session that names none gets one under its SQL warehouse folder.  On
    a cluster the folder must be named: executors could not read each other's
    files in a folder of their own machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder name under the shared folder for one run."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialized(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` computed once, written as Parquet to a new folder under the shared folder, and read back.

    For a table that several branches of one plan read: they then read the
    written rows instead of each recomputing them from the input.  Unlike an
    RDD checkpoint, which computes the plan a second time to write it, this
    runs the plan once, and later reads prune columns and push filters like
    any Parquet scan.  The folder outlives the returned DataFrame, which reads
    it lazily; it sits in the session's checkpoint folder with the rest of the
    session's intermediate data.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``materialized`` for tables that nothing reads after the ``with`` block: their folders are removed at its end."""
    root = new_run_folder(spark, "tables")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    try:
        yield written
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

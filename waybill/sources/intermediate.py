"""Intermediate results of jobs that go over a table many times."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the driver and all executors share.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). A session on a single machine may go without
    one and then gets a temporary folder; on a cluster that would be a different disk for each executor, so it
    is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="waybill-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back, so that nothing before is computed again.

    The files stay until the folder is cleaned.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/waybill-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

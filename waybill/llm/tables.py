"""Intermediate tables that outlive a lost executor, and columns that only pass through."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that driver and executors share.

    It is the session's checkpoint folder. Without one, which only suits a session on a
    single machine, a temporary folder is made and set as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="waybill-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def settle(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    What follows starts from these files: nothing before is computed again, by a later job
    or after an executor is lost. The files stay until the folder is cleaned.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/waybill-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def passing_others(*used: str) -> Callable:
    """Make an operator see only the columns ``used`` of its first argument.

    All others go through it as one struct and come back after its own columns, so they can have
    any names. One named like a column of the result is replaced by that.
    """

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            others = [c for c in docs.columns if c not in used]
            if not others:
                return operator(docs, *args, **kwargs)
            packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")
            result = operator(docs.select(*[c for c in docs.columns if c in used], packed), *args, **kwargs)
            own = [c for c in result.columns if c != "_others"]
            return result.select(*own, *[F.col("_others")[c].alias(c) for c in others if c not in own])

        return run

    return wrap


#: Rows that go to a Python worker at once while a stage runs. Spark's default of 10,000 texts takes tens of
#: megabytes, several times over, in the executor and in each worker.
BATCH_ROWS = 1000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make Spark hand at most BATCH_ROWS rows at once to Python workers while ``stage(spark, ...)`` runs.

    It holds for what the stage computes before it returns. A smaller setting of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"

    @functools.wraps(stage)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        before = spark.conf.get(key)
        if not 0 < int(before) <= BATCH_ROWS:
            spark.conf.set(key, str(BATCH_ROWS))
        try:
            return stage(spark, *args, **kwargs)
        finally:
            spark.conf.set(key, before)

    return run

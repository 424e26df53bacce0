"""Scratch space for jobs that write tables: always below the cluster's shared checkpoint folder.

The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory), which a
cluster points at shared storage, so written tables and checkpoints survive the loss of any
executor.  Each call returns a fresh sub-folder so concurrent runs never share files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

R = TypeVar("R")


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage "
            "(for example an object store or HDFS path) before running jobs that write tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's tables below the shared root."""
    return f"{shared_root(spark)}/faregrid/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` (below the shared root) and return it read back.

    This cuts the lineage like a reliable checkpoint, but computes the rows once (a checkpoint
    of an uncached frame computes it twice) and stores them columnar, so later steps read only
    the columns they use.  Lost executors cost nothing: the files are on shared storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unless_missing(read: Callable[[], R], otherwise: R | Callable[[], R]) -> R:
    """The result of ``read``, or ``otherwise`` if its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return otherwise() if callable(otherwise) else otherwise

"""Session helpers: shared storage locations taken from the Spark session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``, or a directory set on the
    context). Jobs that must write intermediate or stream state put it under
    this folder, never under a machine-local temporary folder. Where none is set,
    as in local runs, it lies under the warehouse, which is shared storage too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "reachwise", purpose, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    Used where one result feeds several later branches (an audience feeds its
    seeds and its union): the rows are written once to the shared checkpoint
    folder, the branches read them back, and a lost executor re-reads them
    instead of recomputing the whole upstream plan.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)

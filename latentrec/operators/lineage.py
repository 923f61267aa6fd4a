"""Materialization points that survive the loss of an executor.

Results that must not be recomputed differently (dense ids built from a
sampled range partitioning, model inputs reused across folds) are written with
``DataFrame.checkpoint`` to the session's reliable checkpoint folder, which is
the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the SparkContext's folder if one is set, else ``spark.checkpoint.dir``.
    Raises when neither is configured: a machine-local fallback would not
    survive executor loss on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def free_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished work that nothing refers to any more.

    It does so when the JVM collects garbage. With much memory that can be long after many fits have filled the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()

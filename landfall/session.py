"""Session settings and scratch locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the message parsers rely on.

    JSON messages may repeat a key; the last value wins, as in the producers'
    JSON libraries. Spark's VARIANT parser honours that only when duplicate
    keys are allowed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch space."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir() with a shared path"
        )
    return root.rstrip("/")


def unique_name(stem: str) -> str:
    """A catalog table name not used before: ``stem`` plus a random suffix."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"

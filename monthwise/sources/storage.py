"""Reliable storage for checkpoints and job outputs.

Checkpoints and written tables go under the shared folder the cluster names
in ``spark.checkpoint.dir``, never under a machine-local temporary folder, so
that a lost executor loses no state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from the context or the setting."""
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or context.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running this job")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; returns it."""
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/monthwise-runs/{name}-{uuid.uuid4().hex[:12]}"

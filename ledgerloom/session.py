"""Session helpers: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reliable checkpoints and intermediate tables go there so that a lost
    executor never takes the only copy of materialized data with it.  The
    folder comes from the session (``spark.checkpoint.dir`` or an explicit
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a private scratch folder; a cluster session must name one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared file system to name; a
        # private scratch folder serves the same purpose there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "ledgerloom needs a shared checkpoint folder: set spark.checkpoint.dir "
        "on the session (for example to a folder on the cluster file system)"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerloom-work/{name}-{uuid.uuid4().hex}"

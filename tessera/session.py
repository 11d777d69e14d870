"""Session helpers: building a session and finding the shared work folder.

Jobs that write intermediate tables (quarantines, batch manifests, stream
checkpoints) put them under the folder named by ``spark.checkpoint.dir``, which
on a cluster must be shared storage every executor can reach.  A session
without one only gets a private folder when it runs in local mode; on a
cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tessera", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE stays on so that shuffles are coalesced and skewed joins are split at
    run time; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage that every executor can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write: the parent of the session's checkpoint folder.

    ``SparkContext.setCheckpointDir`` creates a unique sub-folder; its parent is
    the folder the cluster configured.
    """
    ckpt = ensure_checkpoint_dir(spark)
    return ckpt.rstrip("/").rsplit("/", 1)[0]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, unique so that runs never share state."""
    return f"{work_root(spark)}/tessera-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        return None
    return os.path.abspath(uri)

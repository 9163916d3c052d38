"""Session helpers: a local session for tests and tools, and the shared work
folder that jobs write intermediate tables and stream checkpoints into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "clicklake") -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    try:
        return spark.conf.get(CHECKPOINT_CONF, None) or None
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only when none is named.

    A cluster must name a shared folder (``spark.checkpoint.dir``); only a
    local session falls back to a fresh folder under the system temp dir.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="clicklake-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's written tables and stream checkpoints,
    inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "work", f"{label}-{uuid.uuid4().hex[:12]}")
    return path

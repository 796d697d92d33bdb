"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "cadence", cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for.

    On a cluster, build the session from the cluster's own configuration instead;
    the jobs only rely on AQE being on and on ``spark.checkpoint.dir`` naming a
    folder that every executor can reach. ``memory`` counts only for the first
    session of a Python process, which starts the JVM.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, staged files and stream state.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would be invisible to the other executors,
    so a missing setting is an error there.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="cadence-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing, path under the shared folder for one run."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's checkpoint directory for ``DataFrame.checkpoint``.

    Left as it is when already set; otherwise taken from ``shared_folder``.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return spark.sparkContext.getCheckpointDir()

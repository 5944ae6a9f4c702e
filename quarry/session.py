"""Session helpers: building a session, and finding the shared folder that
checkpoints and job outputs go to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE is on so that shuffle partitions coalesce and skewed join partitions
    are split at run time; the session time zone is UTC because every
    timestamp in the feed jobs is a UTC instant; the web UI stays off. The
    driver memory only takes effect when this call starts the JVM (in local
    mode it is the memory of every task).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be shared by all executors.

    It is taken from the running context, else from ``spark.checkpoint.dir``.
    Only a local-mode session, where every task runs on this machine, may fall
    back to a fresh temporary folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-out/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def arrow_batches(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Jobs started inside send batches of about ``size`` bytes to Python workers; the session's own limit returns after."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", size)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started inside delete their shuffle files when they end, not at some later garbage collection."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)

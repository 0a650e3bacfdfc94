"""Session settings and shared storage locations.

Jobs write tables and stream checkpoints under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost executor
never takes written state with it.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class StorageNotConfigured(RuntimeError):
    """Raised when the session names no shared folder for tables and checkpoints."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach")
    if root.startswith("file:/") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quaylake/{job}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Calendar dates and clock hours of the retail load are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextlib.contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes what a query shuffled as soon as the query ends.

    Otherwise it stays on the executors' disks until the driver collects its garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder named by the session."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/quaylake/_rdd_checkpoints")
    return sc.getCheckpointDir()

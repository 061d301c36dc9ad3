"""Spark session and shared-folder helpers.

Marts never read the wall clock or a local folder by themselves.  Jobs that
materialise intermediate tables write them under the folder named by the
session's ``spark.checkpoint.dir`` (the cluster's shared storage), so a lost
executor can recompute from a durable table instead of a long lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders of a partitioned table that one task keeps open for writing at a time.
_OPEN_FOLDERS = 400


def build_session(app_name: str = "vitrine", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and a UTC session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def folder_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose tasks write a partitioned table with a file open in each
    folder.

    Spark otherwise sorts all rows of a task by folder first, which for event-level rows takes
    many times the memory of the compressed files they come from.  Only a task with more than
    ``_OPEN_FOLDERS`` folders still sorts the rows of the others.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _OPEN_FOLDERS)
    return session


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session without that setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="vitrine-ckpt-")
        sc.setCheckpointDir(path)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the shared folder, unique to this call; the first write
    creates it."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"

"""Session-level settings the jobs share: the work folder and size limits."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest side, in rows, that a job broadcasts after counting it.  Beyond this
# the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without the setting gets a fresh temporary folder; a cluster session must
    name a shared folder, so there the absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "checkpoints and intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="chorus-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as file: or s3a: intact."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'dir' or None (absent) for a path on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return "dir" if fs.getFileStatus(hpath).isDirectory() else "file"

"""File-system helpers on Hadoop's FileSystem API, so the same code runs on local disk and HDFS.

Only metadata operations live here (exists, rename, listing, sizes); row data is always read
and written by Spark. Renames publish staged output atomically on file systems with atomic
rename (local, HDFS). On object stores a table format with transactional commits should
replace the rename.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; returns False when the target already exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created earlier in the same run (its intermediate
    copies); never call it on a path that came from a caller, a setting or the data."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if dirs_only and not st.isDirectory():
            continue
        out.append(st.getPath().getName())
    return sorted(out)


def data_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path``, skipping hidden and marker files."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    total = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        total += int(st.getLen())
    return total


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A session that runs in one process may do without: it gets a temporary folder of its own. On a
    cluster that folder would be another one on each machine, so there a missing setting is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a folder every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job's own outputs."""
    return f"{checkpoint_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"

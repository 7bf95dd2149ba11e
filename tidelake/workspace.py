"""Shared working folders.

Jobs that write a lake or a checkpoint need a folder every executor can reach.  The cluster names it
in ``spark.checkpoint.dir``; every job run takes a fresh sub-folder of it, so runs never collide and
nothing has to be deleted.  Only a local-mode session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local sessions if missing)."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tidelake-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in label)
    return f"{shared_root(spark)}/tidelake-runs/{safe}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (any file under it counts)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).schema
        return True
    except AnalysisException:
        return False

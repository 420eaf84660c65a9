"""Session-level helpers: where jobs keep the tables and checkpoints they write."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so layer
    tables, stream checkpoints and cut lineage live there. A local session that
    has no such setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder, for one job run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/strata/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp() -> dt.datetime:
    """One UTC instant for a whole run, so every layer and row agrees on it."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)

"""Session settings and the shared work folder used by jobs that write tables.

Jobs that publish table versions, checkpoints or staged batches write below the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared
storage (HDFS, object store) on a cluster; only a local-mode session without the
setting gets a private folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the JSON functions rely on: duplicate object keys keep the last
# value, as Python's json module does.
SQL_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the library needs; returns the session."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder; any
    other session without it is an error, since executors need shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="chargelake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/chargelake/{job}/{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", None) or os.environ.get("TZ") or "UTC"

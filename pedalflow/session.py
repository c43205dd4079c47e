"""Session helpers: building a session and locating shared folders.

Jobs never pick machine-local scratch space on their own.  Lineage is cut into
the folder the cluster names in ``spark.checkpoint.dir``; tables are written
under the session's warehouse folder.  Both are read from the session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "pedalflow", **conf: str) -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, adaptive execution."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where the jobs keep their tables."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    When the session names none, a folder under the warehouse is used, which on
    a cluster is shared storage like the tables themselves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint folder for one job's files."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Deletes a folder that a job created under ``scratch_path`` in the same run.

    Only paths below the checkpoint folder are accepted; inputs and tables are
    never removed.  Where the JVM file system is out of reach (a remote
    client), the folder is left for the checkpoint folder's own clean-up.
    """
    base = checkpoint_dir(spark).rstrip("/") + "/"
    if not path.startswith(base):
        raise ValueError(f"not a scratch folder of this session: {path}")
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)
    except AttributeError:
        pass


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)

"""Session-level settings shared by every job: where lineage is cut and where outputs live."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Conservative defaults for any session the library creates itself; a cluster session keeps its own.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "saltmarsh", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session, or create one with the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Dense numbering cuts lineage with ``DataFrame.checkpoint`` so a lost executor cannot change the
    numbering half way through. The folder must be shared storage on a cluster, so it is read from the
    session and never invented here.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3) "
        "before building keyed tables"
    )


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which jobs write their tables: the argument, else the session's warehouse folder."""
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir")


def join_path(root: str, *parts: str) -> str:
    """Join path segments for local paths and URIs alike."""
    root = root.rstrip("/")
    return "/".join([root, *[p.strip("/") for p in parts]])


def new_version() -> str:
    """A fresh, sortable folder name for one write of a table."""
    import time

    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def table_path(folder: str, name: str) -> str:
    """Path of one of the Parquet tables in a folder of input tables."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else join_path(folder, f"{name}.parquet")

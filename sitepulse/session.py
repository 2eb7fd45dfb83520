"""Spark session defaults and shared storage locations.

Every job here is written for a cluster: tables and checkpoints live under
folders that the session names (``spark.sql.warehouse.dir`` or
``spark.sitepulse.warehouse.dir``, and ``spark.checkpoint.dir``), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.sitepulse.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "sitepulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    UTC session time zone (all feed timestamps are UTC), adaptive execution
    with partition coalescing and skew-join splitting, and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.sitepulse.warehouse.dir`` when set, else the session's
    ``spark.sql.warehouse.dir`` (shared storage on a cluster).
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/sitepulse"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """Identifier of one job run, used to name the folders a run writes."""
    return uuid.uuid4().hex[:16]

"""Session settings and shared work folders.

All jobs interpret zone-less time text as UTC, so they pin the session time
zone.  Jobs that write (stream checkpoints, sink tables, cursors) put their
output under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
falling back to the session warehouse when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TIME_ZONE = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone so text times and calendar parts are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the cluster's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder when
    it is set, otherwise use one under the session warehouse."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/quaystone/checkpoints")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/quaystone/{name}/{uuid.uuid4().hex}"


def build_session(app_name: str = "quaystone", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect.

    Adaptive execution re-plans joins and shuffle widths at runtime and
    splits skewed join partitions; stream state lives in RocksDB, off the
    JVM heap, so large dedup and join state does not pressure executors;
    the UI is off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

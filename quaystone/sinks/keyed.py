"""A table with one row per key, kept current by merging changes into it.

Keys are spread over hash buckets, each a folder of its own.  A merge rewrites only
the buckets that hold changed keys and then lists their new folders in a log.  Each
merge adds to the log in one file, so readers see all of a merge or nothing, and a
merge that fails halfway leaves the table as it was.  Earlier folders stay on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets of a new table; an existing one keeps the number it was made with.
BUCKETS = 64

LOG = "merge bigint, bucket int, buckets int, load string"


def live_buckets(spark: SparkSession, root: str) -> DataFrame:
    """``(merge, bucket, buckets, load)`` of the newest folder of each bucket."""
    try:
        log = spark.read.schema(LOG).parquet(f"{root}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG)
    return log.groupBy("bucket").agg(F.max(F.struct("merge", "buckets", "load")).alias("last")).select(
        "last.merge", "bucket", "last.buckets", "last.load")


def _read(spark: SparkSession, root: str, schema: T.StructType, live: list) -> DataFrame:
    if not live:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/data/load={r.load}/bucket={r.bucket}" for r in live])


def read_keyed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table as the last finished merge left it."""
    return _read(spark, root, schema, live_buckets(spark, root).collect())


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_keyed(spark: SparkSession, changes: DataFrame, key: str, root: str, schema: T.StructType,
                winner: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``changes`` into the table at ``root`` and return the table.

    ``winner`` picks one row per ``key`` from the stored and the changed rows
    together.  Only buckets with changed keys are read and written.
    """
    live = live_buckets(spark, root).collect()  # one short row per bucket
    buckets = live[0].buckets if live else buckets
    touched = {r[0] for r in changes.select(_bucket(key, buckets)).distinct().collect()}
    if not touched:
        return _read(spark, root, schema, live)
    stored = _read(spark, root, schema, [r for r in live if r.bucket in touched])
    merged = winner(stored.unionByName(changes.select(*schema.names)))
    load = uuid.uuid4().hex
    (merged.withColumn("bucket", _bucket(key, buckets)).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(f"{root}/data/load={load}"))
    number = max((r.merge for r in live), default=-1) + 1
    (spark.createDataFrame([(number, b, buckets, load) for b in sorted(touched)], LOG)
     .coalesce(1).write.mode("append").parquet(f"{root}/log"))
    return read_keyed(spark, root, schema)

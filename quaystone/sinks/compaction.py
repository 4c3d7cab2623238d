"""Keeps the number of files behind a streamed table bounded.

A stream stores each micro-batch in a folder of its own, so a table that has been fed
for long has very many small files.  From time to time all batches so far are merged
into one folder.  A log says which folder that is and which batches it covers; one new
file in the log switches readers to it, so they never see a batch twice or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches that may wait beside the merged folder.
MAX_WAITING = 20

LOG = "covered bigint, folder string"


def _parts(spark: SparkSession, stored: str, schema: str) -> tuple[DataFrame | None, DataFrame]:
    """The merged rows, if there are any, and the rows of later batches."""
    batches = spark.read.schema(f"{schema}, batch_id bigint").parquet(stored)
    try:
        last = spark.read.schema(LOG).parquet(f"{stored}_merged/log").orderBy(F.col("covered").desc()).first()
    except AnalysisException:
        return None, batches
    return (spark.read.schema(schema).parquet(f"{stored}_merged/{last.folder}"),
            batches.where(F.col("batch_id") > last.covered))


def read_batches(spark: SparkSession, stored: str, schema: str) -> DataFrame:
    """All rows of the batch folders under ``stored``, most of them from the merged
    folder once there is one."""
    merged, waiting = _parts(spark, stored, schema)
    waiting = waiting.drop("batch_id")
    return waiting if merged is None else merged.unionByName(waiting)


def compact_batches(spark: SparkSession, stored: str, schema: str,
                    merge: Callable[[DataFrame], DataFrame], max_waiting: int = MAX_WAITING) -> None:
    """Merge all batches when more than ``max_waiting`` wait.

    ``merge`` may shrink the rows, as long as merging again with later ones gives the
    same result.  Call it between runs of the stream.  A compaction that fails leaves
    readers with what they had; folders that are no longer read stay on disk."""
    waiting = _parts(spark, stored, schema)[1].agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
    if waiting[0] <= max_waiting:
        return
    folder = f"rows-{uuid.uuid4().hex}"
    merge(read_batches(spark, stored, schema)).write.parquet(f"{stored}_merged/{folder}")
    (spark.createDataFrame([(waiting[1], folder)], LOG).coalesce(1)
     .write.mode("append").parquet(f"{stored}_merged/log"))

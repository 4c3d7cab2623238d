"""Incremental extraction by a change-time cursor.

The cursor is a small append-only state table: each save adds a row and the
newest row wins, so saving never deletes anything and a crash between the
publish and the save only repeats work, never skips it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.time import time_literal

# Cursors travel as text at microsecond precision, so no precision is cut
# and the Python process's time zone never applies.
DEFAULT_CURSOR = "1900-01-01 00:00:00.000000"
CURSOR_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_cursor(spark: SparkSession, path: str, source: str,
                default: str = DEFAULT_CURSOR) -> str:
    """The saved cursor of ``source``, or ``default`` when none is saved."""
    try:
        state = spark.read.parquet(path)
    except AnalysisException:
        return default
    row = (state.where(F.col("source") == source)
           .orderBy(F.col("saved_seq").desc())
           .select(F.date_format("last_read_timestamp", CURSOR_TEXT)).first())
    return default if row is None else row[0]


def save_cursor(spark: SparkSession, path: str, source: str, value: str) -> None:
    """Append the new cursor of ``source`` (full precision) to the state."""
    seq = dt.datetime.now(dt.timezone.utc).timestamp()
    (spark.range(1).select(F.lit(source).alias("source"),
                           time_literal(value).alias("last_read_timestamp"),
                           F.lit(seq).alias("saved_seq"))
     .write.mode("append").parquet(path))


def changed_between(df: DataFrame, column: str, low: str, high: str) -> DataFrame:
    """Rows with ``low < column <= high``; the filter reaches the source
    (Parquet row-group pruning, or the JDBC WHERE clause)."""
    c = F.col(column)
    return df.where((c > time_literal(low)) & (c <= time_literal(high)))


def latest_change(df: DataFrame, column: str) -> str | None:
    """Greatest non-NULL ``column`` as cursor text (one aggregate row)."""
    return df.agg(F.date_format(F.max(column), CURSOR_TEXT)).first()[0]


def next_cursor(df: DataFrame, column: str, cursor: str) -> DataFrame:
    """One row: ``next_cursor`` (the newest change if after ``cursor``, else
    ``cursor``) and ``changed`` (rows in ``(cursor, next_cursor]``)."""
    cur = time_literal(cursor)
    c = F.col(column)
    agg = df.agg(F.max(c).alias("_hi"), F.count(F.when(c > cur, 1)).alias("changed"))
    return agg.select(F.when(F.col("_hi") > cur, F.col("_hi")).otherwise(cur).alias("next_cursor"),
                      F.col("changed").cast("bigint"))


def read_jdbc_changed(spark: SparkSession, url: str, table: str, column: str,
                      low: str, high: str,
                      properties: Mapping[str, str] | None = None,
                      partition_column: str | None = None, num_partitions: int = 8,
                      bounds: tuple[int, int] | None = None) -> DataFrame:
    """Rows of a database table changed in ``(low, high]``, read by
    ``num_partitions`` parallel range queries when a numeric
    ``partition_column`` and its ``bounds`` are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
                  .option("numPartitions", num_partitions))
    return changed_between(reader.load(), column, low, high)

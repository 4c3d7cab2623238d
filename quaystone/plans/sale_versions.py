"""Sales that landed in several differing versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.time import parse_time
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table


def repeated_sales(records: DataFrame) -> DataFrame:
    """Sales with more than one version, and the revenue counted beyond the greatest
    of them.  Exact repeats are one version; they go by a hash of the whole row, so
    the copies of one sale are spread before they are counted by id."""
    revenue = F.coalesce(F.col("quantity").cast("long") * F.col("unit_price"), F.lit(0))
    return (records.where("transaction_id IS NOT NULL").distinct()
            .select("transaction_id", parse_time("timestamp").alias("time"), revenue.alias("revenue"))
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"), F.sum("revenue").alias("counted"),
                 (F.sum("revenue") - F.max("revenue")).alias("surplus"))
            .where("versions > 1"))


def double_counted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that reports count more than once because their versions differ."""
    ensure_utc(spark)
    return repeated_sales(read_table(spark, tables_dir, "retail_txns"))

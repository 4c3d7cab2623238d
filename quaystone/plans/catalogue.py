"""The product catalogue over time, and whether its copy behind the message feed is true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.time import parse_time
from quaystone.plans.change_feed import change_feed_drain, latest_versions
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table
from quaystone.sources.incremental import changed_between

FIELDS = ("name", "category", "price")


def changes_between(changes: DataFrame, start: str, end: str) -> DataFrame:
    """Products whose state at ``end`` differs from that at ``start``, with both.

    Only products with a change in between can differ, so the new state comes from
    those changes alone, and older rows are read for the old state only.
    """
    new = latest_versions(changed_between(changes, "last_update", start, end)).select(
        "id", *[F.col(f).alias(f"new_{f}") for f in FIELDS])
    old = latest_versions(changes.where(F.col("last_update") <= F.lit(start).cast("timestamp"))).select(
        F.col("id").alias("old_id"), *[F.col(f).alias(f"old_{f}") for f in FIELDS])
    same = F.lit(True)
    for f in FIELDS:
        same = same & F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))
    added = F.col("old_id").isNull()
    return (new.join(old, F.col("id") == F.col("old_id"), "left").where(added | ~same)
            .select("id", F.when(added, "added").otherwise("changed").alias("change"),
                    *[f"old_{f}" for f in FIELDS], *[f"new_{f}" for f in FIELDS]))


def catalogue_changes(spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00",
                      end: str = "2025-01-01 00:00:00") -> DataFrame:
    """Products added or changed between two moments, with old and new values."""
    ensure_utc(spark)
    return changes_between(read_table(spark, tables_dir, "product_changes"), start, end)


def copy_differences(source: DataFrame, records: DataFrame) -> DataFrame:
    """Products whose newest version in ``records``, as drained from the feed, is not
    the newest one of ``source``: missing, outdated or changed.

    The feed carries times in whole seconds and prices as floats, so both are
    compared in that form.  A NULL in the source differs from every value.
    """
    copy = latest_versions(records.withColumn("last_update", parse_time("last_update"))).select(
        F.col("id").alias("copy_id"), F.col("last_update").alias("copy_time"),
        *[F.col(f).alias(f"copy_{f}") for f in FIELDS])
    same = ((F.col("name") == F.col("copy_name")) & (F.col("category") == F.col("copy_category"))
            & (F.col("price").cast("float") == F.col("copy_price")))
    difference = (F.when(F.col("copy_id").isNull(), "missing")
                  .when(F.col("copy_time") < F.date_trunc("second", "last_update"), "outdated")
                  .when(~F.coalesce(same, F.lit(False)), "changed"))
    return (latest_versions(source).join(copy, F.col("id") == F.col("copy_id"), "left")
            .select("id", difference.alias("difference"), F.col("last_update").alias("source_time"), "copy_time")
            .where("difference IS NOT NULL"))


def product_feed_audit(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Send all product changes through the message feed, rebuild the products from
    the drained files and list those that differ from the source."""
    records = change_feed_drain(spark, tables_dir, output_root)
    return copy_differences(read_table(spark, tables_dir, "product_changes"), records)

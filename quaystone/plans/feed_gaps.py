"""Breaks in what should run on without one: message numbers and restock months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.time import parse_time
from quaystone.operators.quality import sequence_gaps
from quaystone.plans.flights import BOOKINGS_TOPIC, PAYMENTS_TOPIC
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table

# Feed: its table, id column and the text before the running number.
NUMBERED_FEEDS = {
    "sales": ("retail_txns", "transaction_id", "T"),
    "inventory": ("stock_moves", "inventory_id", "IN"),
    "bookings": ("bookings", "booking_id", "B"),
    "payments": ("payments", "payment_id", "PM"),
}


def id_number(column: str, prefix: str) -> Column:
    """The running number of an id: exactly ``prefix`` and 1 to 18 digits, else NULL."""
    return F.when(F.col(column).rlike(rf"\A{prefix}[0-9]{{1,18}}\z"),
                  F.substring(column, len(prefix) + 1, 18).try_cast("bigint"))


def lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of numbers missing from each feed's ids, and from each partition's
    offsets of the flight topics: messages lost on the way."""
    ensure_utc(spark)
    feeds = [read_table(spark, tables_dir, table).select(
        F.lit(feed).alias("feed"), F.lit(None).cast("int").alias("partition"),
        id_number(column, prefix).alias("number"))
        for feed, (table, column, prefix) in NUMBERED_FEEDS.items()]
    feeds.append(read_table(spark, tables_dir, "flight_messages")
                 .where(F.col("topic").isin(BOOKINGS_TOPIC, PAYMENTS_TOPIC))
                 .select("topic", "partition", "offset"))
    return sequence_gaps(reduce(DataFrame.union, feeds), "number", ["feed", "partition"])


def restock_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a product was restocked nowhere although it was before and
    after, with the units that left stock meanwhile."""
    ensure_utc(spark)
    moved = parse_time("timestamp")
    moves = (read_table(spark, tables_dir, "stock_moves")
             .where(F.col("inventory_id").isNotNull() & F.col("product_id").isNotNull() & moved.isNotNull())
             .dropDuplicates())
    month = (F.year(moved) * 12 + F.month(moved) - 1).cast("bigint")
    # One row per product and month; the rest works on these.
    monthly = moves.groupBy("product_id", month.alias("month")).agg(
        F.max(F.col("quantity_change") > 0).alias("restocked"), F.min(moved).alias("moved"),
        F.coalesce(-F.sum(F.when(F.col("quantity_change") < 0, F.col("quantity_change"))), F.lit(0)).alias("sold"))
    gaps = sequence_gaps(monthly.where("restocked"), "moved", ["product_id"], "month")
    sold = (gaps.withColumn("month", F.explode(F.sequence("first_missing", "last_missing")))
            .join(monthly.select("product_id", "month", "sold"), ["product_id", "month"], "left"))
    first_day = lambda n: F.make_date((n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))
    return (sold.groupBy("product_id", "first_missing", "last_missing", "missing")
            .agg(F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("outbound"))
            .select("product_id", first_day(F.col("first_missing") - 1).alias("last_month"),
                    first_day(F.col("last_missing") + 1).alias("next_month"),
                    F.col("missing").cast("int").alias("missing_months"), "outbound"))

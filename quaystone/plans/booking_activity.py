"""How many bookings wait for payment, and which customers come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.time import parse_time
from quaystone.operators.joins import first_at_or_after
from quaystone.operators.relational import date_spine, top_values
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table
from quaystone.streaming.matching import MATCH_WINDOW


def open_peaks(bookings: DataFrame, payments: DataFrame, first_day: dt.date, end_day: dt.date,
               window: dt.timedelta = MATCH_WINDOW) -> DataFrame:
    """Per day from ``first_day`` to the one before ``end_day``: new bookings, the
    most bookings open at one moment, and the first such moment (NULL for none).

    A booking is open from its time until its first payment, for ``window`` at most.
    Openings and closings shrink to one row per second before they are added up, and
    each day starts from the net change of all days before it.  So a task holds one
    day's seconds at most, however many bookings there are.
    """
    paid = first_at_or_after(bookings.select("booking_id", "booking_time"), payments, "booking_id",
                             "booking_time", "payment_time", {"paid": F.col("payment_time")})
    closed = F.least(F.col("paid"), F.col("booking_time") + F.lit(window))
    opens = F.when(closed > F.col("booking_time"), 1).otherwise(0)
    changes = paid.select(F.explode(F.array(
        F.struct(F.col("booking_time").alias("at"), F.lit(1).alias("bookings"), opens.alias("change")),
        F.struct(closed.alias("at"), F.lit(0).alias("bookings"), (-opens).alias("change")))).alias("c"))
    # Every day has a row at midnight, when bookings of the day before may still be open.
    midnights = date_spine(bookings.sparkSession, "day", first_day, end_day).select(
        F.col("date_day").cast("timestamp").alias("at"), F.lit(0).alias("bookings"), F.lit(0).alias("change"))
    seconds = (changes.select("c.*").unionByName(midnights).groupBy("at")
               .agg(F.sum("bookings").alias("bookings"), F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (seconds.groupBy("day").agg(F.sum("change").alias("change"))
               .select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_open = seconds.withColumn("open", F.sum("change").over(so_far)).join(carried, "day").withColumn(
        "open", F.col("open") + F.col("carried"))
    peak = F.max(F.struct("open", (-F.unix_seconds("at")).alias("before")))
    return (is_open.where((F.col("day") >= F.lit(first_day)) & (F.col("day") < F.lit(end_day)))
            .groupBy("day").agg(F.sum("bookings").alias("bookings"), peak.alias("top"))
            .select("day", "bookings", F.col("top.open").alias("peak"),
                    F.when(F.col("top.open") > 0, F.timestamp_seconds(-F.col("top.before"))).alias("peak_at")))


def open_bookings_peak(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2023, 1, 1),
                       end_day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Each day's highest number of bookings that await payment at once: payment
    outages show as peaks, and a matching stream must hold that many bookings."""
    ensure_utc(spark)
    bookings = (read_table(spark, tables_dir, "bookings")
                .select("booking_id", parse_time("booking_time").alias("booking_time"))
                .dropna().distinct())
    payments = (read_table(spark, tables_dir, "payments")
                .select("booking_id", parse_time("payment_time").alias("payment_time"))
                .dropna().distinct())
    return open_peaks(bookings, payments, first_day, end_day)


def retention(activity: DataFrame) -> DataFrame:
    """Per month in which customers first appear and month since: how many of them
    are active, down to the latest month of all; ``activity`` has rows
    ``(customer_id, month)``.

    A customer shrinks to one row per month, so the search for the first month
    never meets more rows of a customer than there are months.
    """
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (activity.distinct().withColumn("cohort", first)
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    # One row per pair of months: small enough for one task.
    latest = F.max("month").over(Window.partitionBy(F.lit(0)))
    grid = active.withColumn("latest", latest).where("month = cohort").select(
        "cohort", F.col("active").alias("customers"),
        F.explode(F.expr("sequence(cohort, latest, interval 1 month)")).alias("month"))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("share"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of the customers of each first-booking month books again in every
    later month."""
    ensure_utc(spark)
    month = F.trunc(parse_time("booking_time"), "month")
    return retention(read_table(spark, tables_dir, "bookings").where("booking_id IS NOT NULL")
                     .select("customer_id", month.alias("month")).dropna())


def frequent_customers(spark: SparkSession, tables_dir: str, customers: int = 20) -> DataFrame:
    """The customers named in most booking records, repeats included."""
    known = read_table(spark, tables_dir, "bookings").where("customer_id IS NOT NULL")
    return top_values(known, "customer_id", customers)

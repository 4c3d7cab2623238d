"""Store activity: days without sales, monthly sales beside stock movements, and
the weekly balance of units received and sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.numeric import line_revenue, safe_add, safe_divide, safe_subtract
from quaystone.functions.time import parse_time
from quaystone.operators.relational import date_spine
from quaystone.plans.retail_tables import CALENDAR_END, CALENDAR_START
from quaystone.plans.sales import distinct_sales
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table


def store_sales_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days on which a store reported no sale, between two days on
    which it did: outages and lost files.

    Sales shrink to distinct days per store before the shuffle, so a window holds
    at most one row per calendar day however many sales a store has.
    """
    ensure_utc(spark)
    days = (read_table(spark, tables_dir, "retail_txns")
            .where(F.col("transaction_id").isNotNull() & F.col("store_id").isNotNull())
            .select("store_id", F.to_date(parse_time("timestamp")).alias("next_day"))
            .where(F.col("next_day").isNotNull()).distinct())
    last = F.lag("next_day").over(Window.partitionBy("store_id").orderBy("next_day"))
    missing = F.date_diff("next_day", "last_day") - 1
    return (days.withColumn("last_day", last)
            .select("store_id", "last_day", "next_day", missing.alias("missing_days"))
            .where(F.col("missing_days") > 0))


def store_stock_reconciliation(spark: SparkSession, tables_dir: str,
                               start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
                               ) -> DataFrame:
    """Each known store's sales and stock movements per month, months without any
    included.  ``unexplained`` is what left the stock beyond the units sold.

    Both streams are stacked and summed once per store and month; only those sums
    meet the grid of stores and months.
    """
    ensure_utc(spark)
    sales = distinct_sales(read_table(spark, tables_dir, "retail_txns"))
    moves = (read_table(spark, tables_dir, "stock_moves")
             .where(F.col("inventory_id").isNotNull()).distinct()
             .withColumn("timestamp", parse_time("timestamp")))
    units, change = F.col("quantity").cast("bigint"), F.col("quantity_change").cast("bigint")
    activity = sales.select("store_id", "timestamp", units.alias("units"),
                            (units * F.col("unit_price")).alias("revenue")).unionByName(
        moves.select("store_id", "timestamp", F.when(change > 0, change).alias("inbound"),
                     F.when(change < 0, -change).alias("outbound")), allowMissingColumns=True)
    measures = ("units", "revenue", "inbound", "outbound")
    monthly = (activity.where(F.to_date("timestamp").between(F.lit(start), F.lit(end)))
               .groupBy("store_id", F.to_date(F.trunc("timestamp", "month")).alias("month"))
               .agg(*[F.sum(m).alias(m) for m in measures]))
    months = F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    grid = read_table(spark, tables_dir, "store_dim").select(
        "store_id", F.explode(months).alias("month"))
    filled = grid.join(monthly, ["store_id", "month"], "left").select(
        "store_id", "month", *[F.coalesce(m, F.lit(0).cast("bigint")).alias(m) for m in measures])
    return filled.select("*", (F.col("outbound") - F.col("units")).alias("unexplained"),
                         F.try_divide(F.col("revenue").cast("double"),
                                      F.col("units").cast("double")).alias("avg_price"))


def weekly_supply(spark: SparkSession, tables_dir: str,
                  start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Units received and sold by all stores in each week of the calendar, quiet
    weeks included.  ``surplus`` is what was received beyond the units sold, and
    ``avg_price`` is NULL in weeks without sales.

    Weeks are counted from ``start``.  Both streams shrink to one partial row per
    week and task before they are shuffled.
    """
    ensure_utc(spark)
    sales = distinct_sales(read_table(spark, tables_dir, "retail_txns"))
    moves = (read_table(spark, tables_dir, "stock_moves")
             .where(F.col("inventory_id").isNotNull() & (F.col("quantity_change") > 0)).distinct())
    day = F.to_date("timestamp")
    week = F.date_add(F.lit(start), (F.floor(F.date_diff(day, F.lit(start)) / 7) * 7).cast("int"))
    weekly = (sales.select("timestamp", F.col("quantity").alias("sold"),
                           line_revenue("quantity", "unit_price").alias("revenue"))
              .unionByName(moves.select(parse_time("timestamp").alias("timestamp"),
                                        F.col("quantity_change").alias("received")),
                           allowMissingColumns=True)
              .where(day.between(F.lit(start), F.lit(end)))
              .groupBy(week.alias("week"))
              .agg(*[F.sum(c).alias(c) for c in ("received", "sold", "revenue")]))
    weeks = date_spine(spark, "week", start, end + dt.timedelta(days=1))
    return (weeks.select(F.col("date_week").cast("date").alias("week")).join(weekly, "week", "left")
            .select("week", *[safe_add(c).alias(c) for c in ("received", "sold", "revenue")],
                    safe_subtract("received", "sold").alias("surplus"),
                    safe_divide("revenue", "sold").alias("avg_price")))

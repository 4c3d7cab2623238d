"""The periods in which each product was sold at each of its prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.time import parse_time
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table


def price_periods(records: DataFrame) -> DataFrame:
    """First and last sale at each price of a product."""
    sold = parse_time("timestamp")
    return (records.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("unit_price").isNotNull())
            .groupBy("product_id", "unit_price")
            .agg(F.min(sold).alias("first_sale"), F.max(sold).alias("last_sale"))
            .where("first_sale IS NOT NULL"))


def overlapping_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods during which another price of the product was charged too, with
    the number of these others: promotions and till errors.

    Others that began by the end of a period, less those that ended before its
    start, overlap it.  Both are running counts over the starts and ends of a
    product's periods, so no two periods are paired.  Sales shrink to one row per
    price before the shuffle.
    """
    ensure_utc(spark)
    periods = price_periods(read_table(spark, tables_dir, "retail_txns"))
    marks = periods.select("*", F.explode(F.array(
        F.struct(F.col("first_sale").alias("at"), F.lit(0).alias("ends")),
        F.struct(F.col("last_sale").alias("at"), F.lit(1).alias("ends")))).alias("m"))
    # At one moment, starts come before ends.
    before = (Window.partitionBy("product_id").orderBy("m.at", "m.ends")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    counted = marks.withColumn("begun", F.sum(1 - F.col("m.ends")).over(before)).withColumn(
        "ended", F.sum("m.ends").over(before))
    overlaps = (F.max(F.when(F.col("m.ends") == 1, F.col("begun")))
                - F.max(F.when(F.col("m.ends") == 0, F.col("ended"))) - 1)
    return (counted.groupBy("product_id", "unit_price", "first_sale", "last_sale")
            .agg(overlaps.alias("overlaps")).where("overlaps > 0"))

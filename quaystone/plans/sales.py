"""The joined sales fact that every retail report reads.

Sales are the landed sale records with an id, exact repeats counted once,
times parsed as UTC.  Joined to the product and store dimensions they form
the sales view; with calendar parts, revenue and state code they form the
report fact.  Everything here is lazy: one Catalyst plan from the scans to
the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.calendar import calendar_columns
from quaystone.functions.numeric import line_revenue
from quaystone.functions.text import state_code
from quaystone.functions.time import parse_time
from quaystone.operators.joins import star_join
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table


def typed_sales(records: DataFrame) -> DataFrame:
    """Sale records with the time text parsed; nothing filtered."""
    return records.select("transaction_id", "product_id", parse_time("timestamp").alias("timestamp"),
                          "quantity", "unit_price", "store_id")


def distinct_sales(records: DataFrame) -> DataFrame:
    """Sale records with an id, exact repeated rows once, times parsed.

    The dedup hashes whole rows, so a hot store or product does not skew it.
    """
    return typed_sales(records.where(F.col("transaction_id").isNotNull()).dropDuplicates())


def sales_view_of(records: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct sales joined to their product and store (inner)."""
    return star_join(distinct_sales(records), products, stores)


def report_fact(view: DataFrame) -> DataFrame:
    """The sales view with calendar parts, revenue and state code."""
    cal = calendar_columns("timestamp")
    return view.select(
        *view.columns,
        *[c.alias(name) for name, c in cal.items()],
        line_revenue("quantity", "unit_price").alias("revenue"),
        state_code("location").alias("state_code"),
    )


def sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales view over the tables in ``tables_dir``."""
    ensure_utc(spark)
    return sales_view_of(read_table(spark, tables_dir, "retail_txns"),
                         read_table(spark, tables_dir, "product_dim"),
                         read_table(spark, tables_dir, "store_dim"))


def report_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report fact over the tables in ``tables_dir``, unordered."""
    return report_fact(sales_view(spark, tables_dir))

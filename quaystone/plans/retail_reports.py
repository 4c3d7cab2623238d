"""Retail revenue and quantity reports.

Each report has a core function over the report fact (``plans.sales``) and
a job taking the directory of source tables.  Groupings drop rows with a
NULL key; aggregates are partial before the shuffle, so a hot store costs
one partial row per task.  Only the aggregated rows reach windows, and only
single-row results are meant for the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.calendar import month_name_of_number
from quaystone.functions.misc import change_color, change_label
from quaystone.operators.ranking import global_row_number
from quaystone.plans.sales import report_sales


def _non_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_period(rows: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Rows of one year, or of one year and month."""
    cond = F.col("year") == year
    if month is not None:
        cond = cond & (F.col("month") == month)
    return rows.where(cond)


# --- the ordered fact --------------------------------------------------------------

def ordered_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched sale, ordered by time then id (NULLs first).

    The sort is a range-partitioned global sort; reports read the unordered
    fact instead.
    """
    return report_sales(spark, tables_dir).orderBy(
        F.col("timestamp").asc_nulls_first(), F.col("transaction_id").asc_nulls_first())


# --- core aggregates ---------------------------------------------------------------

def avg_revenue_by_category_of(fact: DataFrame) -> DataFrame:
    """Mean revenue by year, month, location and category, rounded to a
    whole number with halves to even."""
    keys = ["year", "month", "location", "category"]
    return (_non_null(fact, keys).groupBy(*keys)
            .agg(F.bround(F.avg("revenue"), 0).alias("revenue_avg")))


def avg_revenue_by_state_of(fact: DataFrame) -> DataFrame:
    """Unrounded mean revenue by year, month and state code, all periods."""
    keys = ["year", "month", "state_code"]
    return _non_null(fact, keys).groupBy(*keys).agg(F.avg("revenue").alias("revenue_avg"))


def monthly_quantity_of(fact: DataFrame) -> DataFrame:
    """Total quantity by year, month and location (0 when all NULL)."""
    keys = ["year", "month", "location"]
    return (_non_null(fact, keys).groupBy(*keys)
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Revenue, rows with a revenue, and quantity by every report key: a small
    table from which the monthly sums and means follow without reading sales."""
    return fact.groupBy("year", "month", "location", "category", "state_code").agg(
        F.sum("revenue").alias("revenue"), F.count("revenue").alias("revenue_rows"),
        F.sum("quantity").alias("quantity"))


def monthly_quantity_change_of(monthly: DataFrame) -> DataFrame:
    """Change against the previous month present for the same location.

    Absent months are skipped, across year ends.  The fraction is NULL
    without an earlier month or when that month's quantity is 0.  The
    window runs on monthly rows (at most one per location and month).
    """
    w = Window.partitionBy("location").orderBy("year", "month")
    prev = F.lag("quantity").over(w)
    return monthly.select(
        "location", "year", "month", "quantity", prev.alias("prev_quantity")
    ).withColumn("pct_change", F.try_divide((F.col("quantity") - F.col("prev_quantity")).cast("double"),
                                            F.col("prev_quantity").cast("double")))


# --- jobs --------------------------------------------------------------------------

def avg_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean revenue by year, month, location and category."""
    return avg_revenue_by_category_of(report_sales(spark, tables_dir)).select(
        "year", "month", "location", "category", "revenue_avg")


def avg_revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue by year, month and state code."""
    return avg_revenue_by_state_of(report_sales(spark, tables_dir)).select(
        "year", "month", "state_code", "revenue_avg")


def monthly_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity by year, month and location."""
    return monthly_quantity_of(report_sales(spark, tables_dir)).select(
        "year", "month", "location", "quantity")


def monthly_quantity_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month quantity change per location."""
    return monthly_quantity_change_of(monthly_quantity_of(report_sales(spark, tables_dir)))


def change_labels(spark: SparkSession, tables_dir: str, scale: float = 1.0) -> DataFrame:
    """Arrow label and color of each location's monthly change."""
    change = monthly_quantity_change(spark, tables_dir)
    return change.select("location", "year", "month", "pct_change",
                         change_label("pct_change", scale).alias("label"),
                         change_color("pct_change").alias("color"))


def revenue_heatmap(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """For one year: unrounded mean revenue by month name and location,
    with the month number for calendar order."""
    fact = filter_period(report_sales(spark, tables_dir), year)
    return (_non_null(fact, ["month", "location"])
            .groupBy("month", "location").agg(F.avg("revenue").alias("revenue_avg"))
            .select(month_name_of_number("month").alias("month_name"),
                    F.col("month").alias("month_num"), "location", "revenue_avg"))


def revenue_scale_stats(spark: SparkSession, tables_dir: str, year: int = 2024,
                        month: int = 6) -> DataFrame:
    """One row of color-scale bounds: min, exact median and max of the
    state means, and the largest category mean of ``year``/``month``.

    Sales are read once: their monthly totals are grouped by state and by
    location and category in one pass, then reduced to the row of bounds.
    """
    by_state = ["year", "month", "state_code"]
    by_category = ["year", "month", "location", "category"]
    mean = F.try_divide(F.sum("revenue").cast("double"), F.sum("revenue_rows"))
    means = (monthly_totals(report_sales(spark, tables_dir))
             .withColumns({f"_no_{c}": F.col(c).isNull() for c in ("state_code", "location", "category")})
             .dropna(subset=["year", "month"])
             .groupingSets([[*by_state, "_no_state_code"], [*by_category, "_no_location", "_no_category"]],
                           *by_category, "state_code", "_no_state_code", "_no_location", "_no_category")
             .agg(mean.alias("revenue_avg")))
    # A flag is NULL in the grouping that does not use it.
    st = F.when(~F.col("_no_state_code"), F.col("revenue_avg"))
    ct = F.when(~F.col("_no_location") & ~F.col("_no_category") & (F.col("year") == year)
                & (F.col("month") == month), F.bround("revenue_avg", 0))
    return means.agg(F.min(st).alias("state_min"), F.median(st).cast("double").alias("state_median"),
                     F.max(st).alias("state_max"), F.max(ct).alias("category_max"))


def distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years and months present, for period selection, as ``kind, value,
    label``; sorting by kind and value gives calendar order."""
    fact = report_sales(spark, tables_dir).where(F.col("timestamp").isNotNull())
    years = fact.select("year").distinct().select(
        F.lit("year").alias("kind"), F.col("year").alias("value"),
        F.col("year").cast("string").alias("label"))
    months = fact.select("month").distinct().select(
        F.lit("month").alias("kind"), F.col("month").alias("value"),
        month_name_of_number("month").alias("label"))
    return years.unionByName(months)


def top_location_by_category(spark: SparkSession, tables_dir: str, year: int = 2024,
                             month: int = 6) -> DataFrame:
    """All category means of one month, by location ascending then revenue
    descending (NULLs last) then category, numbered in that order; no
    top-k cut."""
    month_rows = (filter_period(avg_revenue_by_category_of(report_sales(spark, tables_dir)),
                                year, month)
                  .select("location", "category", "revenue_avg"))
    order = [F.col("location").asc(), F.col("revenue_avg").desc_nulls_last(),
             F.col("category").asc()]
    return global_row_number(month_rows, order, "row_num").select(
        "location", "category", "revenue_avg", F.col("row_num").cast("int"))

"""The monthly tables behind the sales dashboard, rebuilt together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.plans.retail_reports import monthly_quantity_change_of, monthly_totals
from quaystone.plans.sales import report_sales
from quaystone.session import fresh_dir
from quaystone.sinks.tables import replace_table

REPORT_COLUMNS = {"year": "int", "month": "int", "location": "string", "category": "string",
                  "state_code": "string", "value": "double"}


def _report(totals: DataFrame, keys: list[str], value: Column) -> DataFrame:
    return totals.dropna(subset=keys).groupBy(*keys).agg(value.alias("value"))


def monthly_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's reports by name, from ``monthly_totals``."""
    place = ["year", "month", "location"]
    mean = F.try_divide(F.sum("revenue").cast("double"), F.sum("revenue_rows"))
    quantity = _report(totals, place, F.coalesce(F.sum("quantity"), F.lit(0)))
    change = monthly_quantity_change_of(quantity.withColumnRenamed("value", "quantity"))
    return {
        "category_revenue": _report(totals, [*place, "category"], F.bround(mean, 0)),
        "state_revenue": _report(totals, ["year", "month", "state_code"], mean),
        "location_revenue": _report(totals, place, mean),
        "quantity": quantity,
        "quantity_change": change.select(*place, F.col("pct_change").alias("value")),
    }


def retail_dashboard_refresh(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                             namespace: str = "retail_dashboard") -> DataFrame:
    """Replace one table per report and return all of them stacked, each row named
    by its ``report``; columns a report does not group by are NULL.

    Sales are scanned and joined once, for a stored table of monthly totals that
    every report then sums up.
    """
    root = output_root or fresh_dir(spark, "dashboard")
    totals_path = f"{root}/monthly_totals"
    monthly_totals(report_sales(spark, tables_dir)).write.mode("overwrite").parquet(totals_path)
    schema = ", ".join(f"{name} {kind}" for name, kind in REPORT_COLUMNS.items())
    stacked = None
    for name, report in monthly_reports(spark.read.parquet(totals_path)).items():
        rows = report.select(*[(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c)
                               for c, kind in REPORT_COLUMNS.items()])
        table = replace_table(spark, rows, f"{namespace}.{name}", schema, root)
        part = table.select(F.lit(name).alias("report"), *REPORT_COLUMNS)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked

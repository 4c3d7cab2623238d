"""Reports that read the stored sales view while it is current.

Every refresh of the view records which files it was built from.  A report compares
that record with the files there are now.  If they are the same it reads the view,
which saves reading, deduplicating and joining all sales; otherwise it computes its
rows from the landed sales.  The rows are the same either way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.plans.retail_reports import avg_revenue_by_category_of
from quaystone.plans.retail_tables import refresh_sales_view
from quaystone.plans.sales import report_fact, sales_view_of

REFRESH = "refresh bigint, view string, built_from string"


def files_version(*tables: DataFrame) -> str:
    """A text that changes whenever a file of one of the tables is added, removed or
    written again.  Only the list of files is read, not what is in them."""
    spark, versions = tables[0].sparkSession, []
    for table in tables:
        paths = table.inputFiles()
        if not paths:
            versions.append("none")
            continue
        files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
        seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*")),
                         F.bit_xor(F.xxhash64("*", F.lit(1)))).first()
        versions.append(":".join(map(str, seen)))
    return "/".join(versions)


def _last_refresh(spark: SparkSession, root: str, view: str):
    try:
        log = spark.read.schema(REFRESH).parquet(f"{root}/refreshes")
    except AnalysisException:
        return None
    return log.where(F.col("view") == view).orderBy(F.col("refresh").desc()).first()


def refresh_recorded_view(spark: SparkSession, records: DataFrame, products: DataFrame,
                          stores: DataFrame, view: str, root: str) -> DataFrame:
    """Rebuild the table ``view`` and record what it was built from.

    The files are noted before the view is built: those that land meanwhile make it
    outdated, even if it happens to hold some of their rows."""
    last, built_from = _last_refresh(spark, root, view), files_version(records, products, stores)
    stored = refresh_sales_view(spark, records, products, stores, view, root)
    number = 0 if last is None else last.refresh + 1
    (spark.createDataFrame([(number, view, built_from)], REFRESH).coalesce(1)
     .write.mode("append").parquet(f"{root}/refreshes"))
    return stored


def current_sales_view(spark: SparkSession, records: DataFrame, products: DataFrame,
                       stores: DataFrame, view: str, root: str) -> tuple[str, DataFrame]:
    """The joined sales and where they come from: ``view`` while the stored one is
    current, otherwise ``sales``."""
    last = _last_refresh(spark, root, view)
    if last is not None and last.built_from == files_version(records, products, stores):
        return "view", spark.table(view)
    return "sales", sales_view_of(records, products, stores)


def category_revenue(spark: SparkSession, records: DataFrame, products: DataFrame, stores: DataFrame,
                     view: str, root: str) -> DataFrame:
    """Mean revenue by month, location and category, with the ``source`` it was
    computed from."""
    source, sales = current_sales_view(spark, records, products, stores, view, root)
    return avg_revenue_by_category_of(report_fact(sales)).select(F.lit(source).alias("source"), "*")

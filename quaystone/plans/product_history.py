"""The version history of each product, built from the change feed.

Every run adds the changes since the last one.  It writes one folder: the
versions it closed, and the current version of every product.  The history is
the closed versions of all finished runs and the current ones of the newest.
Finished runs are listed in an append-only table, so a run that fails halfway
leaves no trace in the history.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.time import time_literal
from quaystone.operators.ranking import running_min
from quaystone.operators.relational import deduplicate_ordered
from quaystone.plans.change_feed import replica_order
from quaystone.session import ensure_utc, fresh_dir
from quaystone.sources.files import read_table
from quaystone.sources.incremental import latest_change

VERSION = ("id int, valid_from timestamp, valid_to timestamp, is_current boolean, name string, "
           "category string, price decimal(5,2)")
RUN = "run bigint, load string, last_update string"


def _runs(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(RUN).parquet(f"{root}/runs")
    except AnalysisException:
        return spark.createDataFrame([], RUN)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions under ``root``, each with the period in which it was valid."""
    # One short row per run.
    loads = [r.load for r in _runs(spark, root).orderBy("run").collect()]
    if not loads:
        return spark.createDataFrame([], VERSION)
    stored = spark.read.schema(f"{VERSION}, load string").parquet(f"{root}/versions")
    kept = (F.col("load").isin(loads) & ~F.col("is_current")) | (
        (F.col("load") == loads[-1]) & F.col("is_current"))
    return stored.where(kept).select(
        "id", "valid_from", "valid_to", "is_current", "name", "category", "price")


def update_history(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Add the changes later than those of the last run and return the history.

    Rows that share an id and a change time are one version.  A version ends when
    the next one of its product begins; the search for that next time splits a
    product with very many versions over several tasks.
    """
    last = _runs(spark, root).orderBy(F.col("run").desc()).first()
    newest = latest_change(changes, "last_update")
    if newest is None or (last is not None and newest <= last.last_update):
        return read_history(spark, root)
    new = changes.where(F.col("last_update") <= time_literal(newest))
    if last is not None:
        new = new.where(F.col("last_update") > time_literal(last.last_update))
    columns = ["id", "valid_from", "name", "category", "price"]
    versions = (deduplicate_ordered(new, ["id", "last_update"], replica_order())
                .withColumnRenamed("last_update", "valid_from").select(*columns))
    current = read_history(spark, root).where("is_current").select(*columns)
    periods = running_min(current.unionByName(versions), "id", [F.col("valid_from").desc()],
                          {"valid_to": "valid_from"}, include_current=False)
    load = uuid.uuid4().hex
    (periods.withColumn("is_current", F.col("valid_to").isNull())
     .write.partitionBy("is_current").parquet(f"{root}/versions/load={load}"))
    run = 0 if last is None else last.run + 1
    spark.createDataFrame([(run, load, newest)], RUN).coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return read_history(spark, root)


def product_history(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Every version of every product with its period of validity."""
    ensure_utc(spark)
    return update_history(spark, read_table(spark, tables_dir, "product_changes"),
                          output_root or fresh_dir(spark, "product_history"))


def value_gaps(history: DataFrame, fields: tuple[str, ...] = ("name", "category", "price")) -> DataFrame:
    """Unbroken runs of versions of a product in which a field is NULL.

    A gap lasts until the next version that has a value; that version is found for
    all fields in one pass, which splits a product with very many versions over
    several tasks.  ``missing_to`` is NULL while the value is still missing.
    """
    begins = history.select("id", "valid_from", *[F.col(f).isNull().alias(f"{f}_missing") for f in fields],
                            *[F.when(F.col(f).isNotNull(), F.col("valid_from")).alias(f"{f}_from")
                              for f in fields])
    known = running_min(begins, "id", [F.col("valid_from").desc()], {f"{f}_until": f"{f}_from" for f in fields},
                        include_current=False)
    missing = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_missing").alias("missing"),
                                           F.col(f"{f}_until").alias("missing_to")) for f in fields]))
    return (known.select("id", "valid_from", missing.alias("f")).where("f.missing")
            .groupBy("id", F.col("f.field").alias("field"), F.col("f.missing_to").alias("missing_to"))
            .agg(F.min("valid_from").alias("missing_from"), F.count(F.lit(1)).alias("versions"))
            .select("id", "field", "missing_from", "missing_to", "versions"))


def product_value_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a product's name, category or price was missing."""
    return value_gaps(product_history(spark, tables_dir))

"""Retail table jobs: staging, dimension loads, the materialized sales view,
inventory derivations and per-store rollups.

Table jobs write to catalog tables or folders under a root the caller
names (``output_root``); by default each run gets a fresh folder under the
session's shared work root.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.functions.time import parse_time
from quaystone.operators.joins import broadcast_if_small, star_join
from quaystone.operators.relational import filter_not_after, pivot_values
from quaystone.plans.sales import distinct_sales, sales_view_of, typed_sales
from quaystone.session import ensure_utc, fresh_dir
from quaystone.sinks.streams import append_batches, batch_folder
from quaystone.sinks.tables import replace_table
from quaystone.sources.files import read_json_typed, read_table, stream_files
from quaystone.streaming.runner import await_all

# Product categories, one report column each, in report order.
CATEGORIES = ("Grocery", "Apparel", "Electronics", "Home", "Toys")

# Calendar the daily rollup covers: the first and last day of sales data.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


# --- staging -----------------------------------------------------------------------

def staging_refresh(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                    namespace: str = "retail_staging") -> DataFrame:
    """Rebuild the staged sales, product and store tables as typed plain
    projections of their sources and return the staged sales.

    Each rebuild replaces the table's contents (a location switch), with no
    filter, join or dedup.
    """
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "staging")
    sales = typed_sales(read_table(spark, tables_dir, "retail_txns"))
    products = read_table(spark, tables_dir, "product_dim").select(*schemas.PRODUCT.names)
    stores = read_table(spark, tables_dir, "store_dim").select(*schemas.STORE.names)
    replace_table(spark, products, f"{namespace}.product", schemas.PRODUCT, root)
    replace_table(spark, stores, f"{namespace}.store", schemas.STORE, root)
    return replace_table(spark, sales, f"{namespace}.transactions", schemas.SALE, root)


# --- dimension loads -----------------------------------------------------------------

def load_dimension(spark: SparkSession, json_path: str, schema, table: str,
                   output_root: str | None = None) -> DataFrame:
    """Replace ``table`` from JSON-lines files read against ``schema``.

    Creates the namespace and typed table when missing; afterwards the table
    holds exactly this load's rows, values unchanged.
    """
    root = output_root or fresh_dir(spark, "dimensions")
    return replace_table(spark, read_json_typed(spark, json_path, schema), table, schema, root)


def product_dimension_load(spark: SparkSession, json_path: str,
                           table: str = "retail_dims.product",
                           output_root: str | None = None) -> DataFrame:
    """Replace the product dimension from JSON-lines files."""
    return load_dimension(spark, json_path, schemas.PRODUCT, table, output_root)


def store_dimension_load(spark: SparkSession, json_path: str, table: str = "retail_dims.store",
                         output_root: str | None = None) -> DataFrame:
    """Replace the store dimension from JSON-lines files."""
    return load_dimension(spark, json_path, schemas.STORE, table, output_root)


# --- the materialized sales view -------------------------------------------------------

def refresh_sales_view(spark: SparkSession, records: DataFrame, products: DataFrame,
                       stores: DataFrame, table: str, output_root: str) -> DataFrame:
    """Full refresh: recompute the view from all sales and switch the table
    to it.  Run after any dimension reload."""
    view = sales_view_of(records, products, stores)
    return replace_table(spark, view, table, schemas.SALES_VIEW, output_root)


def append_new_sales(spark: SparkSession, records_path: str, products: DataFrame,
                     stores: DataFrame, view_path: str, checkpoint: str,
                     trigger: dict | None = None) -> None:
    """Incremental refresh: join sale files that arrived since the last run
    to the (unchanged) dimensions and append them to the view folder.

    However late a sale arrives, it is added once: each batch is compared with
    the records already stored, of which only the months in the batch are read.
    Exact repeats are judged on the records as they arrived, time text included,
    as the full refresh does.  Batches write to folders of their own, so a
    replayed batch replaces its own output.  A dimension reload invalidates this
    path: use ``refresh_sales_view``.  A 240-minute schedule is
    ``trigger={"processingTime": "240 minutes"}``.
    """
    stored = f"{view_path.rstrip('/')}_records"
    names = schemas.SALE_RECORD.names
    stored_schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SALE_RECORD),
                               "batch_id bigint", "sale_month string"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.date_format(parse_time("timestamp"), "yyyy-MM"), F.lit("none"))
        new = batch.where(F.col("transaction_id").isNotNull()).select(*names)
        if batch_id == 0:
            new = new.distinct()
        else:
            # One short text per calendar month.
            months = [r[0] for r in new.select(month.alias("sale_month")).distinct().collect()]
            known = spark.read.schema(stored_schema).parquet(stored).where(
                (F.col("batch_id") < batch_id) & F.col("sale_month").isin(months))
            # One pass finds both repeats within the batch and records stored before.
            new = (new.withColumn("_new", F.lit(True)).union(known.select(*names, F.lit(False)))
                   .groupBy(*names).agg(F.bool_and("_new").alias("_new")).where("_new").drop("_new"))
        new = new.withColumn("sale_month", month)
        new.write.mode("overwrite").partitionBy("sale_month").parquet(batch_folder(stored, batch_id))
        added = spark.read.schema(schemas.SALE_RECORD).parquet(batch_folder(stored, batch_id))
        star_join(typed_sales(added.select(*names)), products, stores).write.mode("overwrite").parquet(
            batch_folder(view_path, batch_id))

    records = stream_files(spark, records_path, schemas.SALE_RECORD)
    await_all([append_batches(records, checkpoint, write_batch, trigger)])


def read_appended_view(spark: SparkSession, view_path: str) -> DataFrame:
    """The view that ``append_new_sales`` keeps, with the number of the ``load``
    (from 1) that added each row."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SALES_VIEW)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(view_path).select(
        *schemas.SALES_VIEW.names, (F.col("batch_id") + 1).cast("int").alias("load"))


def _dimension_fingerprint(*dims: DataFrame) -> str:
    """Identity of the dimension data: plan and exact input files."""
    parts = [f"{d.semanticHash()}:{','.join(sorted(d.inputFiles()))}" for d in dims]
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


def maintain_sales_view(spark: SparkSession, records_path: str, products: DataFrame,
                        stores: DataFrame, output_root: str, trigger: dict | None = None) -> DataFrame:
    """Keep the materialized sales view current and return it.

    While the dimensions are unchanged, sale files that arrived since the
    last run are joined and appended.  After a dimension reload (new
    dimension files) a new version of the view is started from a fresh
    checkpoint, whose first batch reads every sale file: a full refresh.
    Versions are recorded in an append-only state table; earlier versions
    stay on disk and are no longer read.
    """
    ensure_utc(spark)
    state_path = f"{output_root}/state"
    fingerprint = _dimension_fingerprint(products, stores)
    try:
        last = spark.read.parquet(state_path).orderBy(F.col("version").desc()).first()
    except AnalysisException:
        last = None
    if last is None or last["fingerprint"] != fingerprint:
        version = 0 if last is None else last["version"] + 1
        (spark.range(1).select(F.lit(version).cast("int").alias("version"),
                               F.lit(fingerprint).alias("fingerprint"))
         .write.mode("append").parquet(state_path))
    else:
        version = last["version"]
    view_path = f"{output_root}/v{version}/data"
    append_new_sales(spark, records_path, products, stores, view_path,
                     f"{output_root}/v{version}/checkpoint", trigger)
    return spark.read.schema(schemas.SALES_VIEW).parquet(view_path).select(*schemas.SALES_VIEW.names)


def sales_view_refresh(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                       table: str = "retail_core.sales_view") -> DataFrame:
    """Materialize the joined sales view with a full refresh and return it."""
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "sales_view")
    return refresh_sales_view(spark, read_table(spark, tables_dir, "retail_txns"),
                              read_table(spark, tables_dir, "product_dim"),
                              read_table(spark, tables_dir, "store_dim"), table, root)


# --- derivations and filters ----------------------------------------------------------

def derive_inventory_movements_of(records: DataFrame) -> DataFrame:
    """One movement per sale with an id: same product, store and time, the
    quantity negated, id 'IN' + the sale id without its leading 'T'."""
    tid = F.col("transaction_id")
    suffix = F.when(tid.startswith("T"), F.substring(tid, 2, 1 << 30)).otherwise(tid)
    return records.where(tid.isNotNull()).select(
        F.concat(F.lit("IN"), suffix).alias("inventory_id"), "product_id",
        parse_time("timestamp").alias("timestamp"),
        (-F.col("quantity")).alias("quantity_change"), "store_id")


def derive_inventory_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory movements derived from the sale records."""
    ensure_utc(spark)
    return derive_inventory_movements_of(read_table(spark, tables_dir, "retail_txns"))


def filter_future_events(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = dt.datetime(2024, 7, 1),
                         lag: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Sales at or before ``as_of - lag`` (lag 0 or one day), times parsed;
    unparsable times are dropped."""
    ensure_utc(spark)
    return filter_not_after(typed_sales(read_table(spark, tables_dir, "retail_txns")),
                            "timestamp", as_of, lag)


# --- per-store rollups ------------------------------------------------------------------

def daily_store_quantity(spark: SparkSession, tables_dir: str,
                         start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
                         ) -> DataFrame:
    """Quantity sold per store and UTC day over the whole calendar, 0 on
    days without sales.

    The dense grid is generated per store (a date spine exploded per store
    row, no cross join) and left-joined to the pre-aggregated daily totals
    on both keys.
    """
    ensure_utc(spark)
    sales = distinct_sales(read_table(spark, tables_dir, "retail_txns"))
    day = F.to_date("timestamp")
    daily = (sales.where(day.between(F.lit(start), F.lit(end)))
             .groupBy("store_id", day.alias("sale_date"))
             .agg(F.sum("quantity").alias("_q")))
    days = F.sequence(F.lit(start), F.lit(end))
    # The store table may be one file; spread its rows before each one
    # expands into a row per day, so no single task builds the whole grid.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grid = (read_table(spark, tables_dir, "store_dim").select("store_id")
            .repartition(width, "store_id")
            .select("store_id", F.explode(days).alias("sale_date")))
    return (grid.join(daily, ["store_id", "sale_date"], "left")
            .select("store_id", "sale_date",
                    F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("quantity")))


def store_stock_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound, outbound and net stock per product and store, with the
    sell-through ratio (outbound / inbound, NULL without inbound)."""
    moves = (read_table(spark, tables_dir, "stock_moves")
             .where(F.col("inventory_id").isNotNull()).dropDuplicates())
    q = F.col("quantity_change")
    bal = moves.groupBy("product_id", "store_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("inbound"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("outbound"))
    return bal.select("product_id", "store_id", "inbound", "outbound",
                      (F.col("inbound") - F.col("outbound")).alias("net"),
                      F.try_divide(F.col("outbound").cast("double"),
                                   F.col("inbound").cast("double")).alias("sell_through"))


def category_quantity_by_store(spark: SparkSession, tables_dir: str,
                               categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Quantity sold per store (NULL store included), one column per
    category; a store without sales in a category shows 0."""
    ensure_utc(spark)
    sales = (read_table(spark, tables_dir, "retail_txns")
             .where(F.col("transaction_id").isNotNull()).dropDuplicates()
             .select("store_id", "product_id", "quantity"))
    products = broadcast_if_small(read_table(spark, tables_dir, "product_dim")
                                  .select("product_id", "category"))
    tagged = sales.join(products, "product_id", "left")
    return pivot_values(tagged, ["store_id"], "category", list(categories),
                        then_value="quantity", else_value=0, cast_to="bigint")

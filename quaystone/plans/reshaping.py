"""Reshaping and column-derivation jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystone.functions.misc import surrogate_key
from quaystone.functions.text import slugify, url_host, url_parameter, url_path
from quaystone.operators import relational as R
from quaystone.session import ensure_utc
from quaystone.sources.catalog import register_tables, union_by_pattern
from quaystone.sources.files import read_table
from quaystone.streaming.landing import decode_sale_envelopes


def select_star_except(spark: SparkSession, tables_dir: str,
                       exclude: tuple[str, ...] = ("SUPPLIER_ID", "Base_Price"),
                       prefix: str = "p_") -> DataFrame:
    """Product columns except ``exclude`` (any case), renamed with ``prefix``."""
    return R.select_star_except(read_table(spark, tables_dir, "product_dim"), exclude, prefix)


def nullify_empty_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale records with '' turned into NULL in every string column."""
    return R.nullify_empty_strings(read_table(spark, tables_dir, "retail_txns"))


def slugify_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names as identifier-safe slugs."""
    p = read_table(spark, tables_dir, "product_dim")
    return p.select("product_id", slugify("name").alias("name_slug"))


def url_parts(spark: SparkSession, tables_dir: str, parameter: str = "ref") -> DataFrame:
    """Host, path and one query parameter of each page URL."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", url_host("url").alias("url_host"),
                        url_path("url").alias("url_path"),
                        url_parameter("url", parameter).alias(f"url_{parameter}"))


def sale_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hashed key per distinct (transaction id, timestamp text) pair."""
    pairs = read_table(spark, tables_dir, "retail_txns").select(
        "transaction_id", "timestamp").distinct()
    return pairs.select("transaction_id", "timestamp",
                        surrogate_key("transaction_id", "timestamp").alias("sale_key"))


def union_sales_and_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and stock movements stacked by column name with a source column."""
    return R.union_relations({"retail_txns": read_table(spark, tables_dir, "retail_txns"),
                              "stock_moves": read_table(spark, tables_dir, "stock_moves")})


def unpivot_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store table long: one row per store and attribute, NULLs kept."""
    return R.unpivot_columns(read_table(spark, tables_dir, "store_dim"), "string",
                             exclude=["store_id"])


# Tables a pattern search can see: every source table in the folder.
SOURCE_TABLES = ("retail_txns", "stock_moves", "sale_envelopes", "product_dim", "store_dim",
                 "bookings", "payments", "flight_messages", "product_changes", "clinical_lines",
                 "diagnosis_codes")


def union_dimension_tables(spark: SparkSession, tables_dir: str,
                           table_pattern: str = "%_dim") -> DataFrame:
    """Every table whose name matches ``table_pattern`` (SQL LIKE), stacked
    by column name with a source column; by default the dimensions."""
    register_tables(spark, tables_dir, SOURCE_TABLES)
    return union_by_pattern(spark, table_pattern)


def payment_method_values(spark: SparkSession, tables_dir: str, max_records: int | None = None,
                          default: tuple[str, ...] = ("card",)) -> DataFrame:
    """Distinct payment methods, most frequent first."""
    return R.column_values(read_table(spark, tables_dir, "payments"), "payment_method",
                           max_records, list(default))


def decode_sale_envelopes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale envelope decoded into typed sale columns, unfiltered."""
    ensure_utc(spark)
    return decode_sale_envelopes(read_table(spark, tables_dir, "sale_envelopes"))

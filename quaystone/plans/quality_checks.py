"""The data-quality checks run against the landed tables.

Each job returns its violations; an empty result is a pass.  Parameters are
the checks' thresholds, with the defaults the pipelines use.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.time import parse_time
from quaystone.operators import check_suite as S
from quaystone.operators import quality as Q
from quaystone.plans.retail_tables import derive_inventory_movements_of
from quaystone.session import ensure_utc
from quaystone.sources.files import read_table

# Payment status values that must never appear.
FORBIDDEN_STATUSES = ("SUCCEEDED", "unknown")

# A store's newest sale may be this much older than the time of the check.
AS_OF = "2025-01-01 00:00:00"
MAX_AGE = dt.timedelta(days=1)

# Share of payments with a method, and units in one sale.
METHOD_SHARE = (0.99, 1.0)
SALE_QUANTITY = (1, 99)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def check_recency(spark: SparkSession, tables_dir: str,
                  as_of: str = AS_OF, interval: dt.timedelta = MAX_AGE) -> DataFrame:
    """Stores whose newest sale is older than ``as_of - interval``."""
    sales = _t(spark, tables_dir, "retail_txns").select(
        "store_id", parse_time("timestamp").alias("ts"))
    return Q.check_recency(sales, "ts", as_of, interval, ["store_id"]).select("store_id", "newest")


def check_equal_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose sales and stock-movement row counts differ."""
    out = Q.check_equal_rowcount(_t(spark, tables_dir, "retail_txns"),
                                 _t(spark, tables_dir, "stock_moves"), ["store_id"],
                                 ("sales_rows", "move_rows"))
    return out.select("store_id", "sales_rows", "move_rows", "difference")


def check_fewer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose stock movements are not strictly fewer than sales."""
    out = Q.check_fewer_rows(_t(spark, tables_dir, "stock_moves"),
                             _t(spark, tables_dir, "retail_txns"), ["store_id"],
                             ("move_rows", "sales_rows"))
    return out.select("store_id", "move_rows", "sales_rows")


def check_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements present only in stock_moves or only in those derived from
    sales, compared on product, store, time and quantity change."""
    cols = ["product_id", "store_id", "timestamp", "quantity_change"]
    moves = _t(spark, tables_dir, "stock_moves").select(
        "product_id", "store_id", parse_time("timestamp").alias("timestamp"), "quantity_change")
    derived = derive_inventory_movements_of(_t(spark, tables_dir, "retail_txns"))
    return Q.check_equality(moves, derived, cols, ("moves", "derived"))


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with a quantity that is not positive."""
    return Q.check_expression(_t(spark, tables_dir, "retail_txns"), F.col("quantity") > 0,
                              F.col("quantity").isNotNull())


def check_at_least_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores none of whose sales has a unit price."""
    return Q.check_at_least_one(_t(spark, tables_dir, "retail_txns"), "unit_price",
                                ["store_id"]).select("store_id", "rows")


def check_not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that only ever sold one product."""
    return Q.check_not_constant(_t(spark, tables_dir, "retail_txns"), "product_id",
                                ["store_id"]).select("store_id", "product_id")


def check_not_empty_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis codes whose treatment is blank."""
    return Q.check_not_empty_string(_t(spark, tables_dir, "diagnosis_codes"), "treatment", True)


def check_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking ids held by a different number of payment and booking rows."""
    return Q.check_cardinality(_t(spark, tables_dir, "payments"), "booking_id",
                               _t(spark, tables_dir, "bookings"), "booking_id",
                               ("payment_rows", "booking_rows")).select(
        "booking_id", "payment_rows", "booking_rows")


def check_not_null_proportion(spark: SparkSession, tables_dir: str, at_least: float = METHOD_SHARE[0],
                              at_most: float = METHOD_SHARE[1]) -> DataFrame:
    """Payment statuses whose share of payments with a method is out of range."""
    return Q.check_not_null_proportion(_t(spark, tables_dir, "payments"), "payment_method",
                                       at_least, at_most, ["payment_status"])


def check_not_accepted_values(spark: SparkSession, tables_dir: str,
                              values: tuple[str, ...] = FORBIDDEN_STATUSES) -> DataFrame:
    """Forbidden payment statuses present, with their row counts."""
    return Q.check_not_accepted_values(_t(spark, tables_dir, "payments"), "payment_status", values)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale product ids missing from the product dimension."""
    return Q.check_relationships(_t(spark, tables_dir, "retail_txns"), "product_id",
                                 _t(spark, tables_dir, "product_dim"), "product_id").select(
        "product_id", "n")


def check_exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions whose validity ranges overlap (shared change times)."""
    return Q.check_exclusive_ranges(_t(spark, tables_dir, "product_changes"), "last_update",
                                    ["id"]).select("id", "lower", "upper", "rows")


def check_sequential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale ids that do not follow their predecessor by one."""
    tid = F.col("transaction_id")
    numbers = (_t(spark, tables_dir, "retail_txns")
               .where(tid.rlike(r"\AT[0-9]+\z"))
               .select(F.substring(tid, 2, 1 << 30).try_cast("bigint").alias("n")))
    return Q.check_sequential_integers(numbers, "n", 1).select("value", "previous")


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(transaction id, timestamp text) pairs held by more than one sale row."""
    return Q.check_unique_combination(_t(spark, tables_dir, "retail_txns"),
                                      ["transaction_id", "timestamp"])


def check_accepted_range(spark: SparkSession, tables_dir: str, min_value: int = SALE_QUANTITY[0],
                         max_value: int = SALE_QUANTITY[1]) -> DataFrame:
    """Sales whose quantity lies outside [min_value, max_value]."""
    return Q.check_accepted_range(_t(spark, tables_dir, "retail_txns"), "quantity",
                                  min_value, max_value, True)


# Checks that compare tables or whole keys, so they cannot share an aggregation.
CHECKS_OF_THEIR_OWN = {
    "check_equality": check_equality,
    "check_not_empty_string": check_not_empty_string,
    "check_cardinality": check_cardinality,
    "check_relationships": check_relationships,
    "check_exclusive_ranges": check_exclusive_ranges,
    "check_sequential": check_sequential,
    "check_unique_combination": check_unique_combination,
}


def data_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check with its number of violations and whether it passed.

    Checks on the stores' sales share one scan, as do those on payments and those
    that compare row counts."""
    sales = _t(spark, tables_dir, "retail_txns").withColumn("sold", parse_time("timestamp"))
    moves = _t(spark, tables_dir, "stock_moves")
    per_store = S.run_suite(sales, ["store_id"], [
        S.groups_outdated("check_recency", "sold", AS_OF, MAX_AGE),
        S.groups_without_value("check_at_least_one", "unit_price"),
        S.groups_of_one_value("check_not_constant", "product_id"),
        S.rows_breaking("check_expression", F.col("quantity") > 0),
        S.rows_breaking("check_accepted_range", F.col("quantity").between(*SALE_QUANTITY)),
    ])
    both = sales.select("store_id", F.lit(True).alias("sale")).union(moves.select("store_id", F.lit(False)))
    counts = (F.count_if("sale"), F.count_if(~F.col("sale")))
    row_counts = S.run_suite(both, ["store_id"], [
        S.Check("check_equal_rowcount", counts, lambda sold, moved: (sold != moved).cast("int")),
        S.Check("check_fewer_rows", counts, lambda sold, moved: (moved >= sold).cast("int")),
    ])
    per_status = S.run_suite(_t(spark, tables_dir, "payments"), ["payment_status"], [
        S.groups_with_share_outside("check_not_null_proportion", "payment_method", *METHOD_SHARE),
        S.groups_with("check_not_accepted_values", F.col("payment_status").isin(*FORBIDDEN_STATUSES)),
    ])
    alone = [check(spark, tables_dir).agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("violations"))
             for name, check in CHECKS_OF_THEIR_OWN.items()]
    report = reduce(DataFrame.unionByName, [per_store, row_counts, per_status, *alone])
    return report.withColumn("passed", F.col("violations") == 0)

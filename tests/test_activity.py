"""Open bookings, returning customers, frequent values and catalogue changes on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quaystone.operators.relational import column_values, top_values
from quaystone.plans.booking_activity import open_peaks, retention
from quaystone.plans.catalogue import changes_between, copy_differences
from quaystone.plans.sale_versions import repeated_sales

CHANGE = "id int, name string, category string, price int, last_update timestamp"


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_open_bookings_carry_over_midnight(spark):
    bookings = spark.createDataFrame(
        [("a", _at(1, 23, 30)), ("b", _at(1, 23, 45)), ("c", _at(2, 12)), ("d", _at(2, 12))],
        "booking_id string, booking_time timestamp")
    # "b" is paid before midnight, "c" at once; a payment before "d" does not count.
    payments = spark.createDataFrame(
        [("b", _at(1, 23, 50)), ("c", _at(2, 12)), ("d", _at(2, 11)), ("x", _at(2, 12))],
        "booking_id string, payment_time timestamp")
    got = _rows(open_peaks(bookings, payments, dt.date(2024, 3, 1), dt.date(2024, 3, 4)), "day")
    assert got == [(dt.date(2024, 3, 1), 2, 2, _at(1, 23, 45)), (dt.date(2024, 3, 2), 2, 1, _at(2, 0)),
                   (dt.date(2024, 3, 3), 0, 0, None)]
    none = open_peaks(bookings.limit(0), payments, dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    assert _rows(none, "day") == [(dt.date(2024, 3, 1), 0, 0, None)]


def test_retention_counts_months_without_activity(spark):
    months = [("a", "2023-11-01"), ("a", "2023-11-01"), ("a", "2024-01-01"), ("b", "2023-11-01"),
              ("c", "2024-01-01")]
    activity = spark.createDataFrame(months, "customer_id string, month string").withColumn(
        "month", F.col("month").cast("date"))
    old, new = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert _rows(retention(activity), "cohort", "months_since") == [
        (old, 0, 2, 2, 1.0), (old, 1, 2, 0, 0.0), (old, 2, 2, 1, 0.5), (new, 0, 1, 1, 1.0)]
    assert retention(activity.limit(0)).count() == 0


@pytest.mark.parametrize("buckets", [1, 7, 1 << 16])
def test_top_values_equal_a_full_count(spark, buckets):
    # Value v comes 2000 // v times, so that later ones tie; NULL is frequent too.
    df = (spark.range(1, 1500).select(F.col("id").cast("string").alias("v"),
                                      F.explode(F.sequence(F.lit(1), F.floor(2000 / F.col("id")).cast("int"))))
          .select("v").unionAll(spark.range(900).select(F.lit(None).cast("string"))))
    for k in (1, 10, 60, 5000):
        assert _rows(top_values(df, "v", k, buckets), "rank") == _rows(column_values(df, "v", k), "rank")
    assert top_values(df.limit(0), "v", 3).count() == 0


def test_catalogue_changes_ignore_what_was_undone(spark):
    rows = [(1, "cup", "home", 1, _at(1, 0)), (1, "mug", "home", 1, _at(2, 1)), (1, "cup", "home", 1, _at(2, 2)),
            (2, None, "home", 2, _at(1, 0)), (2, "jar", "home", 2, _at(2, 5)),
            (3, None, None, None, _at(2, 5)), (4, "pan", "home", 3, _at(1, 0)), (5, "pot", "home", 3, _at(9, 0)),
            (6, "lid", "home", 3, None)]
    changes = spark.createDataFrame(rows, CHANGE)
    got = changes_between(changes, "2024-03-01 12:00:00", "2024-03-03 00:00:00")
    assert _rows(got.select("id", "change", "old_name", "new_name"), "id") == [
        (2, "changed", None, "jar"), (3, "added", None, None)]


def test_copy_differences_name_each_kind(spark):
    source = spark.sql("""SELECT * FROM VALUES
        (1, 'cup', 'home', 1.10, timestamp'2024-03-01 00:00:00.5'), (2, 'jar', 'home', 2.00, timestamp'2024-03-02'),
        (3, NULL, 'home', 2.00, timestamp'2024-03-02'), (4, 'pan', 'home', 2.00, timestamp'2024-03-02'),
        (5, 'pot', 'home', 2.00, timestamp'2024-03-02') AS t(id, name, category, price, last_update)""")
    records = spark.sql("""SELECT id, last_update, name, category, float(price) AS price FROM VALUES
        (1, '2024-03-01 00:00:00', 'cup', 'home', 1.10), (2, '2024-03-01 00:00:00', 'jar', 'home', 2.00),
        (4, '2024-03-02 00:00:00', 'Pan', 'home', 2.00), (5, '2024-03-02 00:00:00', 'pot', 'home', 2.00)
        AS t(id, last_update, name, category, price)""")
    got = copy_differences(source, records).select("id", "difference")
    assert _rows(got, "id") == [(2, "outdated"), (3, "missing"), (4, "changed")]


def test_repeated_sales_count_exact_repeats_once(spark):
    rows = [("a", "p", "2024-03-01 10:00:00", 2, 5, "s"), ("a", "p", "2024-03-01 10:00:00", 2, 5, "s"),
            ("a", "p", "bad", None, 5, "s"), ("a", None, "2024-03-01 09:00:00", 1, 4, "s"),
            ("b", "p", "2024-03-01 10:00:00", 2, 5, "s"), ("b", "p", "2024-03-01 10:00:00", 2, 5, "s"),
            (None, "p", "x", 1, 1, "s"), (None, "p", "y", 1, 1, "s")]
    sales = spark.createDataFrame(rows, "transaction_id string, product_id string, timestamp string, "
                                        "quantity int, unit_price int, store_id string")
    assert _rows(repeated_sales(sales), "transaction_id") == [("a", 3, _at(1, 9), _at(1, 10), 14, 4)]

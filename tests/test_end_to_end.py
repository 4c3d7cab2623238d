"""End-to-end flows and the line-transform hook."""

from __future__ import annotations

from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.operators.lines import python_line_transform, transform_lines
from quaystone.plans import end_to_end, flights, retail_tables


def test_envelope_flow_equals_record_match(spark, sf001, scratch_dir):
    via_envelopes = flights.flights_via_envelopes(spark, sf001, scratch_dir)
    direct = flights.flights_envelope_match(spark, sf001)
    keys = ["booking_id", "booking_time", "payment_time"]
    a, b = via_envelopes.select(keys), direct.select(keys)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_retail_end_to_end(spark, sf001, scratch_dir):
    out = end_to_end.retail_end_to_end(spark, sf001, scratch_dir)
    sales, view = out["sales"], out["view"]
    assert sales.groupBy("transaction_id", "timestamp").count().where("count > 1").count() == 0
    direct = retail_tables.sales_view_refresh(spark, sf001)
    # Landing keeps one row per (id, time), so the view can only lose rows.
    assert 0 < view.count() <= direct.count()
    assert out["monthly_quantity_change"].count() > 0
    assert out["avg_revenue_by_category"].where(F.col("revenue_avg").isNull()).count() == 0


def test_transform_lines_python_and_column(spark):
    df = spark.createDataFrame([("keep me",), ("drop",), (None,)], "line string")
    py = transform_lines(df, python_line_transform(lambda s: None if s == "drop" else s.upper()))
    assert [r.line for r in py.collect()] == ["KEEP ME"]
    col = transform_lines(df, lambda c: F.when(c != "drop", F.concat(c, F.lit("!"))))
    assert [r.line for r in col.collect()] == ["keep me!"]


def test_schema_of_published_envelopes(spark, sf001, scratch_dir):
    env = flights.flights_envelope_publish(spark, sf001, scratch_dir)
    attrs = env.where(F.col("topic") == "bookings").first().attributes
    assert set(attrs) == set(schemas.BOOKING_RECORD.names) - {"booking_time"} | {"event_timestamp"}

"""Jobs that run again as data arrives: nothing is lost, repeated or left behind."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.plans import clinical, payment_state, product_history
from quaystone.operators.quality import row_differences
from quaystone.sinks import compaction
from quaystone.sinks.tables import replace_table


def _t(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_in_several_runs_equals_one_run(spark, scratch_dir):
    rows = [(1, "a", "x", Decimal("1.00"), _t(1)), (1, "b", "x", Decimal("2.00"), _t(2)),
            (1, "c", None, None, _t(2)), (2, None, "x", Decimal("1.00"), _t(2)),
            (1, "b", "x", Decimal("2.00"), _t(5)), (3, "n", "x", None, None)]
    changes = spark.createDataFrame(rows, schemas.PRODUCT_CHANGE)
    for day in (1, 2, 3, 5):
        seen = changes.where(F.dayofmonth("last_update") <= day)
        parts = product_history.update_history(spark, seen, f"{scratch_dir}/parts")
    whole = product_history.update_history(spark, changes, f"{scratch_dir}/whole")
    assert _rows(parts) == _rows(whole)
    assert [(r.id, r.valid_from, r.valid_to, r.is_current, r.name) for r in
            whole.orderBy("id", "valid_from").collect()] == [
        (1, _t(1), _t(2), False, "a"), (1, _t(2), _t(5), False, "b"), (1, _t(5), None, True, "b"),
        (2, _t(2), None, True, None)]
    empty = product_history.update_history(spark, changes.where("false"), f"{scratch_dir}/none")
    assert empty.count() == 0 and empty.columns == whole.columns


def test_payment_state_survives_restarts(spark, scratch_dir):
    # Made-up bookings and payments for the test.
    def land(kind, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch_dir}/{kind}")

    def state():
        got = payment_state.track_payments(spark, f"{scratch_dir}/bookings", f"{scratch_dir}/payments",
                                           f"{scratch_dir}/out")
        return {r[0]: tuple(r)[1:] for r in got.collect()}

    booking = ("C1", "F1", "2024-01-01 00:00:00", "AAA", "BBB", 10.0)
    land("bookings", [("B1", *booking), (None, *booking)], schemas.BOOKING_RECORD)
    land("payments", [("P1", "B1", "2024-01-02 00:00:00", "card", "failed"),
                      ("P9", "B2", "2024-01-02 00:00:00", "card", "failed"),
                      ("P8", "B1", "no time", "card", "failed")], schemas.PAYMENT_RECORD)
    assert state() == {"B1": (1, _t(2), "P1", "failed")}
    land("bookings", [("B2", *booking), ("B3", *booking)], schemas.BOOKING_RECORD)
    land("payments", [("P2", "B1", "2024-01-01 00:00:00", "card", "succeeded"),
                      ("P1", "B1", "2024-01-02 00:00:00", "card", "failed")], schemas.PAYMENT_RECORD)
    want = {"B1": (2, _t(2), "P1", "failed"), "B2": (1, _t(2), "P9", "failed"), "B3": (0, None, None, None)}
    assert state() == want and state() == want


def test_row_differences(spark):
    one = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "s string, n int")
    two = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "s string, n int")
    assert row_differences(one, one).count() == 0
    assert _rows(row_differences(one, two)) == [("a", 1, 1), ("b", 3, -1)]
    many = spark.range(20_000).selectExpr("id", "cast(id % 7 as string) AS s", "cast(id as double) AS d")
    changed = many.where("id != 77").union(many.where("id IN (5, 9000)")).withColumn(
        "s", F.when(F.col("id") == 123, None).otherwise(F.col("s")))
    assert row_differences(many, many.orderBy(F.col("id").desc())).count() == 0
    assert sorted((r.id, r.surplus) for r in row_differences(many, changed, buckets=64).collect()) == [
        (5, -1), (77, 1), (123, -1), (123, 1), (9000, -1)]


def test_state_reads_few_files_after_many_runs(spark, scratch_dir):
    # Bookings and payments made up for the test; each run brings one payment.
    spark.createDataFrame([("B1",), ("B2",)], "booking_id string").write.parquet(f"{scratch_dir}/bookings")
    for n in range(1, 8):
        row = (f"P{n % 5}", f"B{n % 2 + 1}", f"2024-01-01 00:00:0{n}", "card", "failed")
        spark.createDataFrame([row], schemas.PAYMENT_RECORD).coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/payments")
        state = payment_state.track_payments(spark, f"{scratch_dir}/bookings", f"{scratch_dir}/payments",
                                             f"{scratch_dir}/state", max_waiting=2)
    assert _rows(state.select("booking_id", "attempts", "last_payment_id")) == [("B1", 3, "P1"), ("B2", 4, "P2")]
    merged, waiting = compaction._parts(spark, f"{scratch_dir}/state/payments", payment_state.EVENT)
    assert merged.count() == 9 - waiting.count() and waiting.select("batch_id").distinct().count() <= 2


def test_replacing_a_table_declares_its_new_types(spark, scratch_dir):
    replace_table(spark, spark.range(1).selectExpr("cast(id as int) id"), "typed_test.t", "id INT", scratch_dir)
    wide = spark.range(2).selectExpr("id", "'x' as name")
    for _ in range(2):
        got = replace_table(spark, wide, "typed_test.t", "id BIGINT, name VARCHAR(5)", scratch_dir)
        assert got.count() == 2 and dict(got.dtypes)["id"] == "bigint"


def test_text_files_are_loaded_once_and_accounted_for(spark, scratch_dir):
    # Made-up clinical lines for the test.
    good = '{"patient_id": "P1", "disease": "Lung Cancer", "diagnosis_date": "2024/01/02"}'
    bad_date = '{"patient_id": "P2", "disease": "lung cancer", "diagnosis_date": "soon"}'
    other = '{"patient_id": "P3", "disease": "Flu"}'
    arrivals = f"{scratch_dir}/arrivals"
    os.makedirs(arrivals)

    def arrive(name, lines):
        with open(f"{arrivals}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
        clinical.ingest_clinical_files(spark, arrivals, "clinical_test.patients", scratch_dir,
                                       f"{scratch_dir}/rejects", f"{scratch_dir}/checkpoint", text=True,
                                       outcomes=f"{scratch_dir}/outcomes")

    arrive("a.json", [good, "", bad_date, other, good + " x"])
    arrive("b.json", [other])
    arrive("c.json", [good])
    outcomes = spark.read.schema(clinical.OUTCOME).parquet(f"{scratch_dir}/outcomes")
    assert _rows(clinical.load_audit_of(outcomes)) == [
        ("a.json", 5, 2, 1, 1, 1), ("b.json", 1, 0, 1, 0, 0), ("c.json", 1, 0, 0, 0, 1)]
    assert spark.table("clinical_test.patients").count() == 2
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 3

"""Streaming jobs: lateness across micro-batches, interval bounds, reruns,
and stream results equal to the batch form."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quaystone import schemas


def _write_batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def _t(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


EVENT = "id string, ts timestamp"


# Made-up booking and payments for the test, one payment at each bound.
BOOKINGS = [("B1", "C1", "F1", _t(10), "AAA", "BBB", 1000.0)]
PAYMENTS = [("P0", "B1", _t(9, 59, 59), "card", "succeeded"),
            ("P1", "B1", _t(10), "card", "failed"),
            ("P2", "B1", _t(11), "card", "succeeded"),
            ("P3", "B1", _t(11, 0, 1), "card", "succeeded"),
            ("P4", None, _t(10, 30), "card", "succeeded")]


def test_incremental_view_equals_full_refresh(spark, scratch_dir):
    from quaystone.plans import retail_tables
    products = spark.createDataFrame([("P1", "Lamp", "Home", 10, "S1"), ("P2", "Ball", "Toys", 3, "S2")],
                                     schemas.PRODUCT)
    stores = spark.createDataFrame([("W1", "Austin, TX", 100, "Ann")], schemas.STORE)
    first = [("T1", "P1", "2024-01-01 10:00:00", 2, 10, "W1"),
             ("T1", "P1", "2024-01-01 10:00:00", 2, 10, "W1"),
             ("T2", "P9", "2024-01-01 11:00:00", 1, 3, "W1"),
             (None, "P2", "2024-01-01 12:00:00", 1, 3, "W1")]
    second = [("T1", "P1", "2024-01-01 10:00:00", 2, 10, "W1"),
              ("T3", "P2", "2024-01-02 09:00:00", 4, 3, "W1"),
              ("T4", "P2", "bad time", 1, 3, "W1"),
              ("T4", "P2", "", 1, 3, "W1"),
              ("T5", "P2", "2023-03-01 09:00:00", 1, 3, "W1"),  # months late
              ("T6", "P2", "2030-03-01 09:00:00", 1, 3, "W1")]
    src = f"{scratch_dir}/sales"
    _write_batches(spark, src, [first], schemas.SALE_RECORD)
    view, ckpt = f"{scratch_dir}/view", f"{scratch_dir}/ckpt"
    retail_tables.append_new_sales(spark, src, products, stores, view, ckpt)
    _write_batches(spark, f"{src}/later", [second], schemas.SALE_RECORD)
    retail_tables.append_new_sales(spark, src, products, stores, view, ckpt)
    _write_batches(spark, f"{src}/again", [first + second], schemas.SALE_RECORD)
    retail_tables.append_new_sales(spark, src, products, stores, view, ckpt)
    incremental = sorted((tuple(r) for r in spark.read.parquet(view).drop("batch_id").collect()), key=str)
    full = retail_tables.refresh_sales_view(
        spark, spark.createDataFrame(first + second, schemas.SALE_RECORD), products, stores,
        "view_test.sales", f"{scratch_dir}/full")
    assert incremental == sorted((tuple(r) for r in full.collect()), key=str)
    assert [r[0] for r in incremental] == ["T1", "T3", "T4", "T4", "T5", "T6"]


def test_large_file_keeps_its_line_numbers_over_several_tasks(spark, scratch_dir):
    from quaystone.sources.files import read_text_lines
    lines = {f"f{k}.txt": [f"{k} line {i} " + "x" * (i % 90) for i in range(1, n + 1)]
             for k, n in ((1, 6000), (2, 3), (3, 900), (4, 0))}
    os.makedirs(f"{scratch_dir}/big")
    for name, body in lines.items():
        with open(f"{scratch_dir}/big/{name}", "w") as f:
            f.writelines(line + "\n" for line in body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(f"{scratch_dir}/big").rdd.getNumPartitions() > 10
        found = read_text_lines(spark, f"{scratch_dir}/big").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found)) == sorted(
        (name, i, line) for name, body in lines.items() for i, line in enumerate(body, 1))


def test_view_appends_then_rebuilds_after_dimension_reload(spark, scratch_dir):
    from quaystone.plans import retail_tables
    def dims(tag):
        p = f"{scratch_dir}/dims/{tag}"
        spark.createDataFrame([("P1", f"Lamp {tag}", "Home", 10, "S1")], schemas.PRODUCT) \
            .write.parquet(f"{p}/product")
        spark.createDataFrame([("W1", "Austin, TX", 100, "Ann")], schemas.STORE) \
            .write.parquet(f"{p}/store")
        return spark.read.parquet(f"{p}/product"), spark.read.parquet(f"{p}/store")
    src, root = f"{scratch_dir}/sales", f"{scratch_dir}/view"
    _write_batches(spark, src, [[("T1", "P1", "2024-01-01 10:00:00", 2, 10, "W1")]],
                   schemas.SALE_RECORD)
    p1, s1 = dims("a")
    first = retail_tables.maintain_sales_view(spark, src, p1, s1, root)
    assert [r.name for r in first.collect()] == ["Lamp a"]
    _write_batches(spark, f"{src}/later", [[("T2", "P1", "2024-01-02 10:00:00", 1, 10, "W1")]],
                   schemas.SALE_RECORD)
    same = retail_tables.maintain_sales_view(spark, src, p1, s1, root)
    assert sorted((r.transaction_id, r.name) for r in same.collect()) == [("T1", "Lamp a"),
                                                                         ("T2", "Lamp a")]
    p2, s2 = dims("b")
    rebuilt = retail_tables.maintain_sales_view(spark, src, p2, s2, root)
    assert sorted((r.transaction_id, r.name) for r in rebuilt.collect()) == [("T1", "Lamp b"),
                                                                            ("T2", "Lamp b")]


def test_patients_table_shows_loaded_rows(spark, scratch_dir):
    from quaystone.plans import clinical
    from tests.conftest import data_root
    for run in range(2):
        rows = clinical.clinical_file_ingest(spark, os.path.join(data_root(), "sf0.001"),
                                             f"{scratch_dir}/{run}", "clinical_test.patients")
        assert spark.table("clinical_test.patients").count() == rows.count() > 0

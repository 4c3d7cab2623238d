"""Change feed: cursor rules, exactly-once drain, replica merges, table load."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.plans import change_feed as C
from quaystone.sinks import keyed
from quaystone.sources.incremental import read_cursor

D = decimal.Decimal


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT_CHANGE)


# Made-up product versions for the test.
BASE = [(1, "Lamp", "home", D("10.00"), dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
        (2, "Mug", "home", D("5.50"), dt.datetime(2024, 1, 2)),
        (3, None, "toys", D("1.00"), dt.datetime(2024, 1, 2)),
        (4, "Ghost", "toys", D("2.00"), None)]


def test_publish_cursor_rules(spark, scratch_dir):
    src = _rows(spark, BASE)
    state, topics = f"{scratch_dir}/state", f"{scratch_dir}/topics"
    first = C.publish_changes(spark, src, state, topics, f"{scratch_dir}/rejects")
    assert first["delivered"] == 2  # the NULL-name row is rejected, NULL time never read
    assert read_cursor(spark, state, C.SOURCE) == "2024-01-02 00:00:00.000000"
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 1
    # A rerun without new changes publishes nothing and keeps the cursor.
    again = C.publish_changes(spark, src, state, topics, f"{scratch_dir}/rejects")
    assert again["delivered"] == 0 and again["next_cursor"] == first["next_cursor"]
    # A row at the cursor is skipped; one after it is published.
    more = _rows(spark, BASE + [(5, "At", "x", D("1.00"), dt.datetime(2024, 1, 2)),
                                (6, "After", "x", D("1.00"), dt.datetime(2024, 1, 2, 0, 0, 1))])
    third = C.publish_changes(spark, more, state, topics, f"{scratch_dir}/rejects")
    assert third["delivered"] == 1
    msgs = C.read_change_messages(spark, topics).orderBy("id").collect()
    assert [(m.key, m.id, m.last_update) for m in msgs] == [
        ("1", 1, "2024-01-01 00:00:00"), ("2", 2, "2024-01-02 00:00:00"),
        ("6", 6, "2024-01-02 00:00:01")]


def test_drain_writes_each_record_once(spark, scratch_dir):
    src = _rows(spark, BASE)
    topics = f"{scratch_dir}/topics"
    C.publish_changes(spark, src, f"{scratch_dir}/state", topics, f"{scratch_dir}/rejects")
    for _ in range(2):
        C.drain_changes(spark, topics, f"{scratch_dir}/records", f"{scratch_dir}/ckpt",
                        f"{scratch_dir}/bad")
    rows = spark.read.schema(schemas.PRODUCT_CHANGE_MESSAGE).json(f"{scratch_dir}/records")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1, "2024-01-01 00:00:00", "Lamp", "home", 10.0),
                   (2, "2024-01-02 00:00:00", "Mug", "home", 5.5)]


def test_replica_in_runs_equals_one_run(spark, scratch_dir):
    rows = BASE + [(1, "Lamp v2", "home", D("11.00"), dt.datetime(2024, 2, 1)),
                   (2, "Mug b", "home", D("7.00"), dt.datetime(2024, 1, 2)),
                   (2, "Mug a", "home", D("7.00"), dt.datetime(2024, 1, 2))]
    one = C.upsert_replica(spark, _rows(spark, rows), "cf_test.one", f"{scratch_dir}/s1",
                           f"{scratch_dir}/one")
    want = sorted(tuple(r) for r in one.collect())
    early = _rows(spark, rows).where(F.col("last_update") < F.lit("2024-01-02").cast("timestamp"))
    C.upsert_replica(spark, early, "cf_test.two", f"{scratch_dir}/s2", f"{scratch_dir}/two")
    two = C.upsert_replica(spark, _rows(spark, rows), "cf_test.two", f"{scratch_dir}/s2",
                           f"{scratch_dir}/two")
    assert sorted(tuple(r) for r in two.collect()) == want
    assert [r for r in want if r[0] == 2][0][1] == "Mug a"
    assert [r for r in want if r[0] == 1][0][1] == "Lamp v2"


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    rows = [(i, f"n{i}", "home", D("1.00"), dt.datetime(2024, 1, 1)) for i in range(2000)]
    args = ("replica", f"{scratch_dir}/state", f"{scratch_dir}/replica")
    C.upsert_replica(spark, _rows(spark, rows), *args)
    first = {r.bucket: r.load for r in keyed.live_buckets(spark, args[2]).collect()}
    later = [(i, "changed", "home", D("2.00"), dt.datetime(2024, 1, 2)) for i in (3, 70, 5000)]
    got = C.upsert_replica(spark, _rows(spark, rows + later), *args)
    second = {r.bucket: r.load for r in keyed.live_buckets(spark, args[2]).collect()}
    assert len(first) == keyed.BUCKETS and 1 <= sum(first[b] != second[b] for b in first) <= 3
    rebuilt = C.latest_versions(_rows(spark, rows + later))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_failed_merge_changes_nothing(spark, scratch_dir):
    schema, root = schemas.PRODUCT_CHANGE, f"{scratch_dir}/keyed"
    keyed.merge_keyed(spark, _rows(spark, BASE[:1]), "id", root, schema, C.latest_versions)
    before = keyed.read_keyed(spark, root, schema).collect()
    broken = lambda rows: C.latest_versions(rows).withColumn("name", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        keyed.merge_keyed(spark, _rows(spark, BASE[:2]), "id", root, schema, broken)
    assert keyed.read_keyed(spark, root, schema).collect() == before


def test_product_table_load_rejects_long_text(spark, scratch_dir):
    long_name = "x" * 51
    rows = BASE + [(7, long_name, "toys", D("3.00"), dt.datetime(2024, 3, 1)),
                   (8, 'Comma, "quote"\nline', "TOYS ", D("4.00"), dt.datetime(2024, 3, 1))]
    out = C.load_product_table(spark, _rows(spark, rows), "cf_test.products", scratch_dir)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(tuple(r) for r in _rows(spark, rows).where("id <> 7").collect())
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 1

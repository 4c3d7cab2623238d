"""Relational operators and distributed orderings against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quaystone.operators import quality as Q
from quaystone.operators import relational as R
from quaystone.operators.ranking import global_row_number, previous_value


def test_select_star_except(spark):
    df = spark.createDataFrame([(1, "a", 2)], "Id int, Name string, base_price int")
    assert R.select_star_except(df, ["BASE_PRICE"], "p_").columns == ["p_Id", "p_Name"]


def test_nullify_empty_strings(spark):
    df = spark.createDataFrame([("", " ", 1), (None, "x", None)], "a string, b string, c int")
    assert [tuple(r) for r in R.nullify_empty_strings(df).collect()] == [(None, " ", 1),
                                                                         (None, "x", None)]


def test_deduplicate_keeps_winner_with_nulls(spark):
    df = spark.createDataFrame([(1, None, 5), (1, "b", 3), (2, None, None)],
                               "k int, v string, o int")
    out = R.deduplicate_ordered(df, ["k"], [F.col("o").desc_nulls_last()])
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, 5), (2, None, None)]


def test_union_relations(spark):
    a = spark.createDataFrame([(1, "x")], "id int, A string")
    b = spark.createDataFrame([("y", 2.5)], "a string, w double")
    out = R.union_relations({"a": a, "b": b})
    assert out.columns == ["_dbt_source_relation", "id", "A", "w"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "x", None), ("b", None, "y", 2.5)]
    with pytest.raises(ValueError):
        R.union_relations({"a": a}, include=["id"], exclude=["A"])


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("W1", "X, Y", None)], "store_id string, location string, size bigint")
    got = [tuple(r) for r in R.unpivot_columns(df, exclude=["store_id"]).collect()]
    assert got == [("W1", "location", "X, Y"), ("W1", "size", None)]


def test_pivot_values_zero_not_null(spark):
    df = spark.createDataFrame([("s1", "A", 2), ("s1", "B", None), ("s2", None, 4)],
                               "s string, c string, q int")
    out = R.pivot_values(df, ["s"], "c", ["A", "B"], then_value="q", cast_to="bigint")
    assert sorted(tuple(r) for r in out.collect()) == [("s1", 2, 0), ("s2", 0, 0)]


def test_column_values_limit_and_default(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,), (None,), ("z",)], "v string")
    got = [tuple(r) for r in R.column_values(df, "v").collect()]
    assert sorted(got, key=lambda r: r[2]) == [("x", 2, 1), (None, 2, 2), ("y", 1, 3), ("z", 1, 4)]
    top = [tuple(r) for r in R.column_values(df, "v", max_records=1).collect()]
    assert top == [("x", 2, 1)]
    empty = df.where("false")
    assert [tuple(r) for r in R.column_values(empty, "v", default=["d1", "d2"]).collect()] == [
        ("d1", None, 1), ("d2", None, 2)]


def test_scalar_or_default(spark):
    df = spark.createDataFrame([(3,), (5,)], "v int")
    assert R.scalar_or_default(df.orderBy(F.col("v").desc()), "none").first()[0] == "5"
    assert R.scalar_or_default(df.where("false"), "none").first()[0] == "none"


def test_series_and_spine(spark):
    assert [r[0] for r in R.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        R.generate_series(spark, 0)
    days = R.date_spine(spark, "day", dt.date(2024, 2, 27), dt.date(2024, 3, 2))
    assert days.columns == ["date_day"]
    assert [r[0].date() for r in days.collect()] == [dt.date(2024, 2, 27), dt.date(2024, 2, 28),
                                                     dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    months = R.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 4, 1))
    assert [r[0].date() for r in months.collect()] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29),
                                                       dt.date(2024, 3, 31)]
    months = R.date_spine(spark, "month", dt.date(2024, 1, 1), dt.date(2024, 2, 15))
    assert [r[0].date() for r in months.collect()] == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert R.date_spine(spark, "month", dt.date(2024, 5, 1), dt.date(2024, 2, 1)).count() == 0


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(7)
    order = [F.col("k").asc(), F.col("s").asc_nulls_last()]
    got = global_row_number(df, order).collect()
    assert sorted(r.row_num for r in got) == list(range(1, 3001))
    by_num = [(r.k, r.s) for r in sorted(got, key=lambda r: r.row_num)]
    want = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    assert by_num == want


def test_previous_value_matches_brute_force(spark):
    rnd = random.Random(3)
    # Clustered and far-flung values, so partitions cannot be equal ranges.
    values = sorted(set(rnd.randint(0, 5_000) for _ in range(2000)) | {10**15, 2**62, -7})
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    got = {r.v: r.previous for r in previous_value(df, "v", "previous").collect()}
    want = {v: (values[i - 1] if i else None) for i, v in enumerate(values)}
    assert got == want


def test_check_sequential_and_ranges(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (5,), (6,), (9,), (None,)], "n long")
    got = sorted(tuple(r) for r in Q.check_sequential_integers(df, "n").collect())
    assert got == [(5, 2), (9, 6)]
    versions = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (1, 30), (2, 5)], "id int, t int")
    out = [tuple(r) for r in Q.check_exclusive_ranges(versions, "t", ["id"]).collect()]
    assert out == [(1, 10, 20, 2)]


def test_grouped_checks_keep_null_group(spark):
    a = spark.createDataFrame([("s1",), (None,), (None,)], "store_id string")
    b = spark.createDataFrame([("s1",), ("s2",)], "store_id string")
    got = sorted([tuple(r) for r in Q.check_equal_rowcount(a, b, ["store_id"]).collect()],
                 key=str)
    assert got == sorted([(None, 2, 0, 2), ("s2", 0, 1, -1)], key=str)
    fewer = sorted(tuple(r) for r in Q.check_fewer_rows(b, a, ["store_id"]).collect())
    assert fewer == [("s1", 1, 1), ("s2", 1, 0)]


def test_running_min_splits_hot_key(spark):
    from quaystone.operators.ranking import running_min
    rnd = random.Random(11)
    rows = [("hot", i, rnd.randint(0, 10_000)) for i in range(4000)]
    rows += [(f"k{j}", i, rnd.randint(0, 10_000)) for j in range(50) for i in range(5)]
    rows += [(None, i, rnd.randint(0, 10_000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = running_min(df, "k", [F.col("t").desc()], {"m": "v"}, include_current=False).collect()
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: -r[1])
        best = None
        for _, t, v in seq:
            want[(k, t)] = best
            best = v if best is None else min(best, v)
    assert {(r.k, r.t): r.m for r in got} == want


def test_sequence_breaks(spark):
    from quaystone.operators.quality import check_sequential_integers
    top = 2 ** 63 - 1
    values = [1, 2, 2, 3, 7, 9, 10, None, top]
    df = spark.createDataFrame([(v,) for v in values], "n bigint").repartition(3)
    assert sorted(tuple(r) for r in check_sequential_integers(df, "n").collect()) == [
        (7, 3), (9, 7), (top, 10)]
    by_two = check_sequential_integers(df.where("n < 8"), "n", 2).collect()
    assert sorted(tuple(r) for r in by_two) == [(2, 1), (3, 2), (7, 3)]
    assert check_sequential_integers(df.where("false"), "n").count() == 0


def test_follow_ups_at_the_bounds(spark):
    from quaystone.operators.joins import with_follow_ups
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)

    def when():
        return rnd.choice([None, *[base + dt.timedelta(minutes=30 * rnd.randint(0, 40))] * 9])

    events = [(i, rnd.choice(["a", "b", None]), when()) for i in range(60)]
    later = [(rnd.choice(["a", "b", None]), when(), rnd.random() < 0.3) for _ in range(12)]
    got = with_follow_ups(spark.createDataFrame(events, "i int, k string, t timestamp"),
                          spark.createDataFrame(later, "k string, u timestamp, ok boolean"),
                          "k", "t", "u", hour, {"any": F.lit(True), "good": F.col("ok")}).collect()
    assert len(got) == len(events)
    for r in got:
        hits = [ok for k, u, ok in later if None not in (k, u, r.t) and k == r.k and r.t <= u <= r.t + hour]
        assert (r["any"], r["good"]) == (bool(hits), any(hits))


def test_catalog_pattern_and_prefix(spark, sf001):
    from quaystone.sources.catalog import (register_tables, relations_by_prefix, relations_like,
                                           union_by_pattern)
    found = register_tables(spark, sf001, ["product_dim", "store_dim", "stock_moves", "no_such"])
    assert found == ["product_dim", "store_dim", "stock_moves"]
    assert relations_like(spark, "%_dim") == ["product_dim", "store_dim"]
    assert relations_like(spark, "st%", exclude="%_moves") == ["store_dim"]
    assert relations_by_prefix(spark, "stock") == ["stock_moves"]
    stacked = union_by_pattern(spark, "%_dim")
    assert stacked.columns[0] == "_dbt_source_relation"
    assert {r[0] for r in stacked.select("_dbt_source_relation").distinct().collect()} == {
        "product_dim", "store_dim"}


@pytest.mark.parametrize("gaps,want", [
    ("allowed", [(1, 50, "overlap"), (1, 2, "overlap"), (2, 5, "bounds"), (2, 7, "bounds")]),
    ("not_allowed", [(1, 50, "overlap"), (1, 2, "overlap"), (1, 300, "gap"), (2, 5, "bounds"), (2, 7, "bounds")]),
    ("required", [(1, 50, "overlap"), (1, 2, "overlap"), (1, 100, "overlap"), (2, 5, "bounds"), (2, 7, "bounds")]),
])
def test_ranges_meet_every_earlier_range(spark, gaps, want):
    rows = [(1, 1, 100), (1, 2, 3), (1, 50, 60), (1, 100, 200), (1, 300, 310), (2, 5, 5), (2, 7, None)]
    df = spark.createDataFrame(rows, "k int, a int, b int")
    found = Q.check_exclusive_ranges(df, "a", ["k"], "b", gaps).collect()
    assert sorted((r.k, r.lower, r.problem) for r in found) == sorted(want)
    assert {r.covered_to for r in found if r.lower in (2, 50)} == {100}


def test_sequence_gaps_by_group_and_time_step(spark):
    rows = ([("a", n) for n in range(1, 4000) if n not in (7, 8, 3000)] + [("b", 5), (None, 1), (None, 4)])
    df = spark.createDataFrame(rows + rows[:50] + [("a", None)], "g string, n int")
    assert sorted(map(tuple, Q.sequence_gaps(df, "n", ["g"]).collect()), key=str) == sorted(
        [("a", 7, 8, 2), ("a", 3000, 3000, 1), (None, 2, 3, 2)], key=str)
    times = spark.sql("""SELECT * FROM VALUES ('s', TIMESTAMP '2023-11-30 22:10:00'), ('s', TIMESTAMP '2023-12-01 01:59:59'),
                         ('s', TIMESTAMP '2024-03-01 00:00:00') AS (store, t)""")
    month = 2023 * 12 + 11
    assert [tuple(r) for r in Q.sequence_gaps(times, "t", ["store"], "month").collect()] == [("s", month + 1, month + 2, 2)]
    assert sorted(r.missing for r in Q.sequence_gaps(times, "t", ["store"], "hour").collect()) == [2, 2182]


def test_sequence_gaps_shuffles_a_row_per_64_neighbours(spark, monkeypatch):
    ordered = []
    monkeypatch.setattr(Q, "running_min", lambda df, *a, f=Q.running_min, **b: ordered.append(df) or f(df, *a, **b))
    df = spark.range(0, 64_000, numPartitions=4).where("id NOT IN (63, 64, 5000)")
    assert sorted(map(tuple, Q.sequence_gaps(df, "id").collect())) == [(63, 64, 2), (5000, 5000, 1)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ordered[0].select("*")._jdf
        plan.collectToPython()
        node = plan.queryExecution().executedPlan()
        while "shuffleRecordsWritten" not in str(node.metrics().keySet()):
            node = node.children().head()
        assert 0 < node.metrics().apply("shuffleRecordsWritten").value() <= 1_004
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_sequence_gaps_at_the_ends_of_the_number_range(spark):
    top, low = 2**63 - 1, -2**63
    df = spark.createDataFrame([("a", top), ("a", top - 2), ("b", low), ("b", low + 70), ("c", -1), ("c", 1)],
                               "g string, n bigint")
    assert sorted(map(tuple, Q.sequence_gaps(df, "n", ["g"]).collect())) == [
        ("a", top - 1, top - 1, 1), ("b", low + 1, low + 69, 69), ("c", 0, 0, 1)]

"""Column helpers on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quaystone import functions as Q


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_time_strict(spark):
    got = one_col(spark, ["2023-01-02 03:04:05", "2023-02-30 00:00:00", "1700000000", "",
                          None, "2023-01-02 03:04:05.5"], "string", Q.parse_time)
    assert got == [dt.datetime(2023, 1, 2, 3, 4, 5), None, None, None, None, None]


def test_parse_time_reads_what_the_pattern_reads(spark):
    texts = ["2024-02-29 23:59:59", "1900-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60",
             "0000-01-01 00:00:00", "0001-01-01 00:00:00", "1582-10-10 01:02:03", "+12023-01-01 00:00:00",
             " 2024-01-01 00:00:00", "2024-01-01 00:00:00\n", "2024-01-01 00:00:0 ", "2024-1-1 0:0:0",
             "2024-01-01T00:00:00", "2024-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    by_pattern = F.try_to_timestamp("v", F.lit("yyyy-MM-dd HH:mm:ss"))
    assert df.where(~Q.parse_time("v").eqNullSafe(by_pattern)).count() == 0
    assert df.where(Q.parse_time("v").isNotNull()).count() >= 3


def test_diagnosis_dates(spark):
    got = one_col(spark, ["2023-02-03", "2023/02/03", "2023-02-03T00:00:00", "soon",
                          "31/02/2023", ""], "string", Q.parse_date_any)
    assert got == [dt.date(2023, 2, 3)] * 3 + [None, None, None]


def test_calendar_names_and_null(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 10),), (None,)], "ts timestamp")
    rows = df.select(*[c.alias(n) for n, c in Q.calendar_columns("ts").items()]).collect()
    assert rows[0].asDict() == {"txn_date": dt.date(2024, 1, 7), "year": 2024, "month": 1,
                                "month_name": "January", "dow": "Sunday"}
    assert all(v is None for v in rows[1])


def test_state_code(spark):
    got = one_col(spark, ["Austin, TX", "Paris", "City ,  ST ", None, "A, B, C"], "string",
                  Q.state_code)
    assert got == ["TX", None, "ST", None, "B"]


def test_text_to_int(spark):
    got = one_col(spark, [" 7", "12.5", "1e3", "abc", "-3.9", "1e20", "NaN", None], "string",
                  Q.text_to_int)
    assert got == [7, 12, 1000, None, -3, None, None, None]


def test_width_bucket(spark):
    got = one_col(spark, [-25.0, 2.0, 10.0, 0.0, 9.999, None], "double",
                  lambda c: Q.equal_width_bucket(c, 0, 10, 5))
    assert got == [0, 2, 6, 1, 5, None]


def test_url_helpers(spark):
    url = "http://a.com:80/x/y?uid=7"
    df = spark.createDataFrame([(url,), ("https://h.org/p#frag",), ("noslash?q=1",),
                                ("plain",), ("android-app://app/x?ref=a&ref=b",), (None,)],
                               "u string")
    rows = df.select(Q.url_host("u"), Q.url_path("u"), Q.url_parameter("u", "id"),
                     Q.url_parameter("u", "ref")).collect()
    assert tuple(rows[0]) == ("a.com:80", "x/y", "7", None)
    assert tuple(rows[1])[:2] == ("h.org", "p#frag")
    assert tuple(rows[2])[:2] == ("noslash", "")
    assert tuple(rows[3])[:2] == ("plain", "plain")
    assert rows[4][0] == "app" and rows[4][3] == "a"
    assert tuple(rows[5]) == (None, None, None, None)


def test_slugify(spark):
    got = one_col(spark, ["Hello World", "a--b  c", "9 Lives", "Café\tBar!", None], "string",
                  Q.slugify)
    assert got == ["hello_world", "a_b_c", "_9_lives", "cafbar", None]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (4, 0, 2)], "a int, b int, c int")
    rows = df.select(Q.safe_add("a", "b", "c"), Q.safe_subtract("a", "b", "c"),
                     Q.safe_divide("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(4, -2, None), (0, 0, None), (6, 2, None)]


def test_change_labels(spark):
    got = spark.createDataFrame([(0.25,), (-1.0,), (None,), (0.0,)], "c double").select(
        Q.change_label("c"), Q.change_color("c"), Q.change_label("c", 100)).collect()
    assert [tuple(r) for r in got] == [("↑ 0.25%", "green", "↑ 25.00%"),
                                      ("↓ 1.00%", "red", "↓ 100.00%"),
                                      ("-", "white", "-"), ("-", "white", "-")]


def test_surrogate_key_separates_null_and_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None), ("a-", "b"), ("a", "-b")],
                               "x string, y string")
    keys = [r[0] for r in df.select(Q.surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[2]
    assert len({keys[0], keys[1], keys[3], keys[4]}) == 4
    assert all(k is not None for k in keys)


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (51.5, -0.12, 40.71, -74.0)],
                               "a double, b double, c double, d double")
    km = [r[0] for r in df.select(Q.haversine_distance("a", "b", "c", "d", "km")).collect()]
    mi = [r[0] for r in df.select(Q.haversine_distance("a", "b", "c", "d")).collect()]
    assert abs(km[0] - 111.19) < 0.1
    assert abs(km[1] - 5570) < 15
    assert abs(mi[1] - km[1] / 1.609344) < 10


def test_ends_with_word(spark):
    got = one_col(spark, ["lung CANCER", "Lung Cancer ", "Cancer Screening", None,
                          "Pre-cancer"], "string", lambda c: Q.ends_with_word(c, "cancer"))
    assert got == [True, False, False, None, True]


def test_number_text_and_url_paths(spark):
    from quaystone.functions.text import url_path
    rows = [("\t7", "a.com/b/c?d=/e"), ("0.9999999999999999999", "http://a.com?x=1"), (" -12.5 ", "a.com:80"),
            ("1e3", "https://a.com/#f"), ("7\n", "a?b=/c"), (".5", None), (None, "")]
    got = spark.createDataFrame(rows, "n string, u string").select(Q.text_to_int("n"), url_path("u")).collect()
    assert [tuple(r) for r in got] == [(None, "b/c"), (0, ""), (-12, "a.com:80"), (1000, "#f"), (None, "c"),
                                       (0, None), (None, "")]

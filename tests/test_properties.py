"""Column helpers against plain-Python versions of the same text rules, on
generated strings (including empty, unicode and separator-heavy ones)."""

from __future__ import annotations

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaystone import functions as Q

ALPHABET = st.sampled_from(list("ab09 -_/?&=:.,#Tt\tÉé") + ["ref=", "http://", "https://",
                                                            "android-app://", "xref="])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)


def py_slug(s: str) -> str:
    s = re.sub(r"[ \-]+", "_", s.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    return "_" + s if re.match(r"[0-9]", s) else s


def _strip(s: str, prefixes) -> str:
    for p in prefixes:
        s = s.replace(p, "")
    return s


def py_host(u: str) -> str:
    s = _strip(u, ("android-app://", "http://", "https://"))
    return s.split("/")[0].split("?")[0]


def py_path(u: str) -> str:
    s = _strip(u, ("http://", "https://"))
    slash = s.find("/") + 1
    cut = slash if slash > 0 else s.find("?")
    tail = s[cut:] if cut >= 0 else s
    return tail.split("?")[0]


def py_param(u: str, name: str):
    parts = u.split(f"{name}=")
    value = parts[1].split("&")[0] if len(parts) > 1 else ""
    return value or None


def py_state(loc: str):
    parts = loc.split(",")
    return parts[1].strip(" ") if len(parts) > 1 else None


def py_int(s: str):
    try:
        d = decimal.Decimal(s.strip(" "))
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    v = int(d)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _run(spark, values, exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select("v", *[e(F.col("v")).alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_text_rules_match_python(spark, values):
    rows = _run(spark, values, [Q.slugify, Q.url_host, Q.url_path,
                                lambda c: Q.url_parameter(c, "ref"), Q.state_code])
    for r in rows:
        v = r.v
        assert r.c0 == py_slug(v), v
        assert r.c1 == py_host(v), v
        assert r.c2 == py_path(v), v
        assert r.c3 == py_param(v, "ref"), v
        assert r.c4 == py_state(v), v


NUMBER = st.one_of(
    st.integers(-(2 ** 33), 2 ** 33).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3,
                min_value=-10 ** 6, max_value=10 ** 6).map(str),
    st.sampled_from(["1e3", " 7", "12.5", "-3.9", "abc", "", "1e20", "+4", "0.999", "-0.5"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER, min_size=20, max_size=60))
def test_text_to_int_matches_python(spark, values):
    for r in _run(spark, values, [Q.text_to_int]):
        assert r.c0 == py_int(r.v), r.v


RECORD = st.tuples(
    st.integers(-(2 ** 31), 2 ** 31 - 1),
    st.text(max_size=20),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30),
    st.text(max_size=10),
    st.floats(width=32, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_avro_round_trip(spark, records):
    from quaystone import schemas
    from quaystone.operators import avro
    df = spark.createDataFrame(records, schemas.PRODUCT_CHANGE_MESSAGE)
    enc = avro.encode_avro_messages(df, F.col("id"), schemas.PRODUCT_CHANGE_MESSAGE)
    dec = avro.decode_avro_messages(enc, schemas.PRODUCT_CHANGE_MESSAGE).collect()
    assert all(r._decoded for r in dec)
    assert [tuple(r)[:-1] for r in dec] == [tuple(r) for r in df.collect()]


SECONDS = st.integers(0, 4 * 3600)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), SECONDS), max_size=30),
       st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), SECONDS), max_size=60))
def test_interval_join_matches_nested_loops(spark, lefts, rights):
    import datetime as dt
    from quaystone.operators.joins import interval_join
    base = dt.datetime(2024, 1, 1)
    left = spark.createDataFrame([(i, k, base + dt.timedelta(seconds=s))
                                  for i, (k, s) in enumerate(lefts)], "l int, k string, lt timestamp")
    right = spark.createDataFrame([(j, k, base + dt.timedelta(seconds=s))
                                   for j, (k, s) in enumerate(rights)], "r int, k string, rt timestamp")
    got = sorted((r.l, r.r) for r in interval_join(left, right, "k", "lt", "rt",
                                                   dt.timedelta(0), dt.timedelta(hours=1)).collect())
    want = sorted((i, j) for i, (k1, s1) in enumerate(lefts) for j, (k2, s2) in enumerate(rights)
                  if k1 is not None and k1 == k2 and s1 <= s2 <= s1 + 3600)
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), SECONDS), min_size=1, max_size=30),
       st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), SECONDS), max_size=60))
def test_first_at_or_after_matches_scan(spark, events, candidates):
    import datetime as dt
    from quaystone.operators.joins import first_at_or_after
    base = dt.datetime(2024, 1, 1)
    ev = spark.createDataFrame([(i, k, base + dt.timedelta(seconds=s))
                                for i, (k, s) in enumerate(events)], "i int, k string, t timestamp")
    cand = spark.createDataFrame([(k, base + dt.timedelta(seconds=s)) for k, s in candidates],
                                 "k string, ct timestamp")
    out = first_at_or_after(ev, cand, "k", "t", "ct", {"first": F.col("ct")})
    got = {r.i: r.first for r in out.collect()}
    want = {}
    for i, (k, s) in enumerate(events):
        later = [s2 for k2, s2 in candidates if k2 == k and s2 >= s]
        want[i] = base + dt.timedelta(seconds=min(later)) if later else None
    assert got == want

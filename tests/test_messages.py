"""Message codecs: round trips, fixed byte vectors and malformed input."""

from __future__ import annotations

import datetime as dt
import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone import schemas
from quaystone.operators import avro, messages
from quaystone.plans import flights


def test_json_decode_is_permissive(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    df = spark.createDataFrame([(b'{"a":"x","b":2}',), (b'{"a":1,',), (None,), (b"[1]",)],
                               "value binary")
    rows = messages.decode_json_messages(df, schema).collect()
    assert [tuple(r) for r in rows] == [(None, 2), (None, None), (None, None), (None, None)]


def test_json_messages_round_trip(spark):
    rows = [("B1", "C1", "F1", "2023-01-01 10:00:00", "AAA", "BBB", 1234.5),
            ("B2", None, "F2", "2023-01-01 11:00:00", "AAA", None, None)]
    bookings = spark.createDataFrame(rows, schemas.BOOKING_RECORD)
    msgs = flights.booking_messages(bookings)
    assert [r.key for r in msgs.collect()] == [b"B1", b"B2"]
    assert '"customer_id"' not in msgs.collect()[1].value.decode()
    decoded = flights.decode_booking_messages(
        msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(1)), keep=())
    got = [tuple(r) for r in decoded.collect()]
    assert got[0] == ("B1", "C1", "F1", dt.datetime(2023, 1, 1, 10), "AAA", "BBB", 1234.5)
    assert got[1][1] is None and got[1][6] is None


def test_schema_header_round_trip(spark):
    payload = b'{"booking_id":"B1"}'
    framed = b"\x00" + struct.pack(">I", 7) + payload
    df = spark.createDataFrame([(framed,), (payload,), (None,), (b"\x00ab",)], "value binary")
    rows = messages.strip_schema_header(df).collect()
    assert (rows[0].schema_id, bytes(rows[0].payload)) == (7, payload)
    assert (rows[1].schema_id, bytes(rows[1].payload)) == (None, payload)
    assert (rows[2].schema_id, rows[2].payload) == (None, None)
    assert (rows[3].schema_id, bytes(rows[3].payload)) == (None, b"\x00ab")
    back = df.limit(1).select(messages.add_schema_header(
        messages.frame_payload("value"), messages.frame_schema_id("value"))).first()[0]
    assert bytes(back) == framed


def test_contract_validation(spark):
    # Made-up messages for the test, one per rule.
    docs = ['{"booking_id":"B1","price":10}', '{"booking_id":"B1","extra":1}',
            '{"price":"12.50"}', '{}', '{"booking_id":null}', 'not json', '[1,2]',
            '{"booking_id":"B1","price":1.5e3}']
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    reasons = [r[0] for r in df.select(messages.contract_violation(
        F.col("t"), flights.BOOKING_CONTRACT)).collect()]
    assert reasons[0] is None and reasons[3] is None and reasons[7] is None
    assert reasons[1].startswith("unknown properties")
    assert reasons[2] == "wrong type: price"
    assert reasons[4] == "wrong type: booking_id"
    assert reasons[5] == reasons[6] == "not a JSON object"


AVRO_SCHEMA = schemas.PRODUCT_CHANGE_MESSAGE


def test_avro_fixed_bytes(spark):
    # id 1 -> zigzag 2; "ab" -> length 4 (zigzag of 2) + bytes; float 1.5 little-endian.
    df = spark.createDataFrame([(1, "2023-01-01 00:00:00", "ab", "c", 1.5)], AVRO_SCHEMA)
    out = avro.encode_avro_messages(df, F.col("id"), AVRO_SCHEMA).first()
    expected = (b"\x02" + b"\x26" + b"2023-01-01 00:00:00" + b"\x04ab" + b"\x02c"
                + struct.pack("<f", 1.5))
    assert bytes(out.value) == expected
    assert bytes(out.key) == b"1"


def test_avro_round_trip_and_rejects(spark):
    rows = [(10017, "2024-01-02 03:04:05", "Näme, \"quoted\"", "home", 12.34),
            (-5, "", "", "TOYS ", 0.0), (2147483647, "x", "y", "z", 99.99)]
    df = spark.createDataFrame(rows, AVRO_SCHEMA)
    enc = avro.encode_avro_messages(df, F.col("id"), AVRO_SCHEMA)
    dec = avro.decode_avro_messages(enc, AVRO_SCHEMA)
    got = [tuple(r)[:-1] for r in dec.collect()]
    want = [tuple(r) for r in df.collect()]
    assert got == want
    broken = enc.select(F.substring("value", 1, 5).alias("value"))
    extra = enc.select(F.concat("value", F.lit(b"\x00")).alias("value"))
    for bad in (broken, extra):
        flags = [r._decoded for r in avro.decode_avro_messages(bad, AVRO_SCHEMA).collect()]
        assert flags == [False, False, False]


def test_publish_reports_deliveries(spark, sf001, scratch_dir):
    out = flights.flight_messages_publish(spark, sf001, scratch_dir)
    counts = {r.topic: r.delivered for r in spark.read.parquet(f"{scratch_dir}/deliveries").collect()}
    by_topic = {r.topic: r["count"] for r in out.groupBy("topic").count().collect()}
    assert counts == by_topic
    assert by_topic[flights.BOOKINGS_TOPIC] == spark.read.parquet(f"{sf001}/bookings.parquet").count()


def test_only_one_whole_json_document_is_read(spark):
    from pyspark.sql import functions as F
    from quaystone.operators.messages import is_json_object, json_fields
    good = ['{"a": "x", "n": 1.5}', ' {"a": "x", "n": 1.5}\n']
    bad = ['{"a": "x"} xx', '{"a": "x"}] xx', '{"a": "x"}],[1', '{"a": "x"}, 1]', '{"a": "x"}]',
           '{"a": "x"}{"a": "y"}', '{"a": "x"}, {"a": "y"}', "{'a': 'x'}", '{"a": "x', "", None, "[]"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(
        json_fields(F.col("t"), schema=spark.createDataFrame([], "a string, n double").schema).alias("r"),
        is_json_object(F.col("t")).alias("o")).selectExpr("r.a", "r.n", "o").collect()
    assert [tuple(r) for r in rows] == [("x", 1.5, True)] * 2 + [(None, None, False)] * len(bad)
    nan = spark.createDataFrame([('{"n": NaN}',), ('{"n": "NaN"}',)], "t string")
    assert [r[0] for r in nan.select(json_fields(F.col("t"), spark.createDataFrame([], "n double").schema)
                                     .alias("r")).select("r.n").collect()] == [None, None]


def test_text_after_an_object_rejects_the_message(spark):
    texts = ['{"booking_id":"B"}', '{"booking_id":"B"}] xx', '{"booking_id":"B"}],[1', '{"booking_id":"B"}{}']
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    schema = spark.createDataFrame([], "booking_id string").schema
    assert [r[0] for r in messages.decode_json_messages(df, schema).collect()] == ["B", None, None, None]
    checked = messages.with_contract_check(df, df.value, {"booking": {"booking_id": "string"}})
    assert [r.reason is None for r in checked.collect()] == [True, False, False, False]

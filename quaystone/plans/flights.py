"""Flight bookings and payments: publishing, decoding, matching, reports.

A booking is matched by the payments for it made from the booking time to
one hour later, both bounds included, whatever the payment status.  The
streaming jobs match messages or landed records with watermarked
stream-stream joins; the batch reports compute the same relation directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.functions.misc import haversine_distance
from quaystone.functions.numeric import equal_width_bucket
from quaystone.functions.time import parse_time
from quaystone.operators.joins import first_at_or_after, join_after, with_follow_ups
from quaystone.operators.messages import (decode_envelope, encode_envelope, encode_json_messages,
                                          with_contract_check,
                                          frame_payload, json_fields, strip_schema_header)
from quaystone.operators.relational import lookup_enrich
from quaystone.session import ensure_utc, fresh_dir
from quaystone.sinks.streams import append_files
from quaystone.sinks.topics import publish, publish_stream, topic_path
from quaystone.sources.files import read_json_inferred, read_table, stream_files, table_path
from quaystone.sources.topics import stream_envelopes, stream_topics
from quaystone.streaming.landing import deduplicate_events
from quaystone.streaming.matching import FLIGHT_DELAY, MATCH_WINDOW, match_payments_stream
from quaystone.streaming.runner import await_all

BOOKINGS_TOPIC = "flight-bookings"
PAYMENTS_TOPIC = "flight-payments"

# Status of a payment that went through.
SUCCEEDED = "succeeded"

# Message contracts: allowed properties and their JSON types; none required.
BOOKING_CONTRACT = {"booking_id": "string", "customer_id": "string", "flight_id": "string",
                    "booking_time": "string", "origin": "string", "destination": "string",
                    "price": "number"}
PAYMENT_CONTRACT = {"payment_id": "string", "booking_id": "string", "payment_time": "string",
                    "payment_method": "string", "payment_status": "string"}


# --- typing ----------------------------------------------------------------------------

def typed_bookings(records: DataFrame) -> DataFrame:
    """Booking records with the booking time parsed as UTC."""
    return records.select("booking_id", "customer_id", "flight_id",
                          parse_time("booking_time").alias("booking_time"), "origin",
                          "destination", "price")


def typed_payments(records: DataFrame) -> DataFrame:
    """Payment records with the payment time parsed as UTC."""
    return records.select("payment_id", "booking_id", parse_time("payment_time").alias("payment_time"),
                          "payment_method", "payment_status")


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return typed_bookings(read_table(spark, tables_dir, "bookings"))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return typed_payments(read_table(spark, tables_dir, "payments"))


# --- message decoding --------------------------------------------------------------------

def decode_booking_messages(messages: DataFrame, strip_header: bool = False,
                            keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Booking message values -> typed booking columns (permissive), with
    the ``keep`` message columns in front."""
    value = frame_payload("value") if strip_header else F.col("value")
    parsed = json_fields(value, schemas.BOOKING_RECORD).alias("_m")
    cols = [F.col("_m").getField(f).alias(f) for f in schemas.BOOKING_RECORD.names]
    return typed_bookings_keeping(messages.select(*keep, parsed).select(*keep, *cols), keep)


def typed_bookings_keeping(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``typed_bookings`` with the ``keep`` columns in front."""
    return records.select(*keep, "booking_id", "customer_id", "flight_id",
                          parse_time("booking_time").alias("booking_time"), "origin",
                          "destination", "price")


def decode_payment_messages(messages: DataFrame, strip_header: bool = False) -> DataFrame:
    """Payment message values -> typed payment columns (permissive)."""
    value = frame_payload("value") if strip_header else F.col("value")
    parsed = json_fields(value, schemas.PAYMENT_RECORD).alias("_m")
    cols = [F.col("_m").getField(f).alias(f) for f in schemas.PAYMENT_RECORD.names]
    return messages.select(parsed).select(*cols).select(
        "payment_id", "booking_id", parse_time("payment_time").alias("payment_time"),
        "payment_method", "payment_status")


def decode_json_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking messages decoded without stripping headers: a framed value
    does not parse and gives NULL fields."""
    ensure_utc(spark)
    msgs = read_table(spark, tables_dir, "flight_messages").where(F.col("topic") == BOOKINGS_TOPIC)
    return decode_booking_messages(msgs, strip_header=False)


def strip_schema_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema id and payload of every flight message."""
    msgs = read_table(spark, tables_dir, "flight_messages")
    return strip_schema_header(msgs, "value", keep=("topic", "partition", "offset"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``valid`` and, if rejected, the ``reason``, judged after
    removing schema headers; each topic has its own contract."""
    checked = with_contract_check(
        messages.withColumn("_text", frame_payload("value").cast("string")),
        F.col("_text"), {BOOKINGS_TOPIC: BOOKING_CONTRACT, PAYMENTS_TOPIC: PAYMENT_CONTRACT},
        F.col("topic"))
    return checked.withColumn("valid", F.col("reason").isNull()).select(
        *messages.columns, "valid", "reason")


def validate_json_contract(spark: SparkSession, tables_dir: str,
                           output_root: str | None = None) -> DataFrame:
    """Split the flight messages by their contracts and return every message's
    validity and reason.

    One pass writes whole messages to two folders of ``<output_root>/messages``:
    ``valid=true`` to pass on and ``valid=false`` for the rejected ones.
    """
    root = output_root or fresh_dir(spark, "message_contracts")
    split = validate_messages(read_table(spark, tables_dir, "flight_messages"))
    split.write.mode("overwrite").partitionBy("valid").parquet(f"{root}/messages")
    return spark.read.schema(split.schema).parquet(f"{root}/messages").select(
        "topic", "partition", "offset", "valid", "reason")


# --- batch reports -----------------------------------------------------------------------

def bookings_paid_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking-payment pair for the same booking with the payment at
    or after the booking; no upper bound, no dedup."""
    joined = join_after(_bookings(spark, tables_dir), _payments(spark, tables_dir), "booking_id",
                        "booking_time", "payment_time", "payment_booking_id")
    return joined.select(*schemas.BOOKING.names, "payment_id", "payment_booking_id",
                         "payment_time", "payment_method", "payment_status")


def _distinct_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (booking_id, booking_time), ids and times non-NULL;
    customer and price from one of the rows."""
    b = _bookings(spark, tables_dir).where(
        F.col("booking_id").isNotNull() & F.col("booking_time").isNotNull())
    return (b.groupBy("booking_id", "booking_time")
            .agg(F.min(F.struct("customer_id", "price")).alias("_r"))
            .select("booking_id", "booking_time", F.col("_r.customer_id").alias("customer_id"),
                    F.col("_r.price").alias("price")))


def _clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_payments(spark, tables_dir)
            .where(F.col("booking_id").isNotNull() & F.col("payment_time").isNotNull())
            .dropDuplicates())


def unmatched_bookings(spark: SparkSession, tables_dir: str,
                       window: dt.timedelta = MATCH_WINDOW) -> DataFrame:
    """Bookings with no payment within the window, with their first later
    payment time (NULL if none).

    The forward as-of scan for that later payment runs on the unpaid bookings
    only, which are few.
    """
    pays = _clean_payments(spark, tables_dir).select("booking_id", "payment_time").distinct()
    unpaid = with_follow_ups(_distinct_bookings(spark, tables_dir), pays, "booking_id",
                             "booking_time", "payment_time", window,
                             {"_paid": F.lit(True)}).where(~F.col("_paid")).drop("_paid")
    return first_at_or_after(unpaid, pays, "booking_id", "booking_time", "payment_time",
                             {"first_payment_time": F.col("payment_time")}).select(
        "booking_id", "booking_time", "customer_id", "price", "first_payment_time")


def payment_match_rate(spark: SparkSession, tables_dir: str,
                       window: dt.timedelta = MATCH_WINDOW) -> DataFrame:
    """Per booking date: bookings, those paid within the window, those with
    a 'succeeded' payment within it, and the match rate."""
    bookings = _distinct_bookings(spark, tables_dir).select("booking_id", "booking_time")
    flagged = with_follow_ups(bookings, _payments(spark, tables_dir), "booking_id", "booking_time",
                              "payment_time", window,
                              {"_m": F.lit(True), "_s": F.col("payment_status") == SUCCEEDED})
    daily = flagged.groupBy(F.to_date("booking_time").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("_m"), 1)).alias("matched"),
        F.count(F.when(F.col("_s"), 1)).alias("succeeded"))
    return daily.select("booking_date", "bookings", "matched", "succeeded",
                        (F.col("matched") / F.col("bookings")).cast("double").alias("match_rate"))


def route_revenue(spark: SparkSession, tables_dir: str,
                  window: dt.timedelta = MATCH_WINDOW) -> DataFrame:
    """Per route (origin to destination; the way back is another route): bookings,
    those with a succeeded payment within the window, their revenue, the distance
    in miles and the revenue per mile.

    Exact repeats of a booking count once.  The distance is NULL where an airport
    is unknown or lacks coordinates, the revenue per mile also where it is 0.
    """
    ensure_utc(spark)
    booked = (typed_bookings(read_table(spark, tables_dir, "bookings").distinct())
              .where(F.col("booking_id").isNotNull() & F.col("origin").isNotNull()
                     & F.col("destination").isNotNull()))
    flagged = with_follow_ups(booked, _payments(spark, tables_dir), "booking_id", "booking_time",
                              "payment_time", window,
                              {"_paid": F.col("payment_status") == SUCCEEDED})
    price = F.when(F.col("_paid"), F.col("price").cast("double"))
    routes = flagged.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("bookings"), F.count(F.when(F.col("_paid"), 1)).alias("paid"),
        F.coalesce(F.sum(price), F.lit(0.0)).alias("revenue"))
    airports = read_table(spark, tables_dir, "airports")
    for end in ("origin", "destination"):
        routes = lookup_enrich(routes, airports, end,
                               {f"{end}_lat": "latitude", f"{end}_lon": "longitude"},
                               lookup_key="airport_code")
    distance = haversine_distance("origin_lat", "origin_lon", "destination_lat", "destination_lon")
    return routes.withColumn("distance_mi", distance).select(
        "origin", "destination", "bookings", "paid", "revenue", "distance_mi",
        F.try_divide("revenue", "distance_mi").alias("revenue_per_mile"))


def price_buckets(spark: SparkSession, tables_dir: str, low: float = 1000, high: float = 10000,
                  buckets: int = 10) -> DataFrame:
    """Each booking's ticket price in ``buckets`` equal-width buckets over
    [low, high); 0 below, ``buckets + 1`` at or above."""
    b = read_table(spark, tables_dir, "bookings")
    return b.select("booking_id", "price",
                    equal_width_bucket("price", low, high, buckets).alias("bucket"))


def bookings_json_inferred(spark: SparkSession, json_path: str) -> DataFrame:
    """Booking JSON lines read with the schema inferred from all records."""
    return read_json_inferred(spark, json_path)


# --- publishing ----------------------------------------------------------------------------

def booking_messages(bookings: DataFrame) -> DataFrame:
    """Booking records as keyed JSON messages for the bookings topic."""
    return encode_json_messages(bookings, "booking_id", schemas.BOOKING_RECORD.names,
                                topic=BOOKINGS_TOPIC)


def payment_messages(payments: DataFrame) -> DataFrame:
    """Payment records as keyed JSON messages for the payments topic."""
    return encode_json_messages(payments, "payment_id", schemas.PAYMENT_RECORD.names,
                                topic=PAYMENTS_TOPIC)


def flight_messages_publish(spark: SparkSession, tables_dir: str,
                            output_root: str | None = None) -> DataFrame:
    """Validate booking and payment records against their contracts, publish
    the valid ones as keyed JSON messages and return the topics' contents.

    Rejected messages go to a ``rejects`` folder; delivery counts, observed
    during the writes, go to a ``deliveries`` table.
    """
    root = output_root or fresh_dir(spark, "flight_messages")
    topics = f"{root}/topics"
    for topic, msgs, contract in (
            (BOOKINGS_TOPIC, booking_messages(read_table(spark, tables_dir, "bookings")),
             BOOKING_CONTRACT),
            (PAYMENTS_TOPIC, payment_messages(read_table(spark, tables_dir, "payments")),
             PAYMENT_CONTRACT)):
        checked = with_contract_check(msgs, F.col("value").cast("string"), {topic: contract},
                                      out="_reason").persist()
        counts = publish(checked.where(F.col("_reason").isNull()).select("key", "value"), topic,
                         topics)
        (checked.where(F.col("_reason").isNotNull())
         .write.mode("append").parquet(f"{root}/rejects/{topic}"))
        checked.unpersist()
        (spark.range(1).select(F.lit(topic).alias("topic"),
                               F.lit(counts["delivered"]).alias("delivered"),
                               F.lit(counts["failed"]).alias("failed"))
         .write.mode("append").parquet(f"{root}/deliveries"))
    return spark.read.schema("key binary, value binary, topic string").parquet(
        topic_path(topics, BOOKINGS_TOPIC), topic_path(topics, PAYMENTS_TOPIC)).select(
        "topic", "key", "value")


def _envelopes(records: DataFrame, key: str, time_col: str, fields: list[str]) -> DataFrame:
    parsed = parse_time(time_col)
    texts = {}
    for f in fields:
        if f == time_col:
            texts["event_timestamp"] = F.date_format(parsed, "yyyy-MM-dd HH:mm:ss")
        else:
            texts[f] = F.col(f).cast("string")
    return records.select(*encode_envelope(F.col(key), parsed, texts))


def flights_envelope_publish(spark: SparkSession, tables_dir: str,
                             output_root: str | None = None) -> DataFrame:
    """Replay booking and payment record files as streams and publish each
    record as an attribute envelope to the 'bookings' and 'payments' topics.

    One query per topic with its own checkpoint; both are awaited.
    """
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "flight_envelopes")
    topics = f"{root}/topics"
    bookings = stream_files(spark, table_path(tables_dir, "bookings"), schemas.BOOKING_RECORD)
    payments = stream_files(spark, table_path(tables_dir, "payments"), schemas.PAYMENT_RECORD)
    qs = [
        publish_stream(_envelopes(bookings, "booking_id", "booking_time",
                                  list(schemas.BOOKING_RECORD.names)),
                       "bookings", f"{root}/checkpoints/bookings", topics),
        publish_stream(_envelopes(payments, "payment_id", "payment_time",
                                  list(schemas.PAYMENT_RECORD.names)),
                       "payments", f"{root}/checkpoints/payments", topics),
    ]
    await_all(qs)
    envelope = "topic string, key binary, data binary, event_timestamp timestamp, " \
               "attributes map<string, array<binary>>"
    return spark.read.schema(envelope).parquet(topic_path(topics, "bookings"),
                                               topic_path(topics, "payments")).select(
        "topic", "key", "data", "event_timestamp", "attributes")


# --- streaming matches --------------------------------------------------------------------------

def flights_json_match(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                       delay: str = FLIGHT_DELAY, kafka_options: dict | None = None
                       ) -> DataFrame:
    """Subscribe to both flight topics from the earliest offset, strip
    schema headers, parse the JSON values, watermark both streams and append
    every booking-payment match to the matched-bookings table.

    No dedup: a redelivered message matches again.  A rerun on the same
    checkpoint adds no rows.
    """
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "flights_json_match")
    location = table_path(tables_dir, "flight_messages")
    b = decode_booking_messages(stream_topics(spark, [BOOKINGS_TOPIC], location, kafka_options),
                                strip_header=True, keep=())
    p = decode_payment_messages(stream_topics(spark, [PAYMENTS_TOPIC], location, kafka_options),
                                strip_header=True)
    matched = match_payments_stream(b, p, delay, delay)
    await_all([append_files(matched, f"{root}/matched", f"{root}/checkpoint")])
    return spark.read.schema(_matched_schema()).parquet(f"{root}/matched")


def _matched_schema() -> str:
    fields = dict((f.name, f.dataType.simpleString()) for f in
                  list(schemas.BOOKING.fields) + list(schemas.PAYMENT.fields))
    names = ["booking_id", "customer_id", "flight_id", "booking_time", "origin", "destination",
             "price", "payment_id", "payment_time", "payment_method", "payment_status"]
    return ", ".join(f"{n} {fields[n]}" for n in names)


def flights_envelope_match(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                           delay: str = FLIGHT_DELAY) -> DataFrame:
    """Read landed bookings and payments as streams, drop rows without a
    booking id, watermark and deduplicate each side on (id, time), and
    append the matches to the matched-bookings table."""
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "flights_envelope_match")
    b = typed_bookings(stream_files(spark, table_path(tables_dir, "bookings"),
                                    schemas.BOOKING_RECORD)).where(F.col("booking_id").isNotNull())
    p = typed_payments(stream_files(spark, table_path(tables_dir, "payments"),
                                    schemas.PAYMENT_RECORD)).where(F.col("booking_id").isNotNull())
    b = deduplicate_events(b, "booking_id", "booking_time", delay)
    p = deduplicate_events(p, "booking_id", "payment_time", delay)
    matched = match_payments_stream(b, p, watermarked=True)
    await_all([append_files(matched, f"{root}/matched", f"{root}/checkpoint")])
    return spark.read.schema(_matched_schema()).parquet(f"{root}/matched")


# --- the envelope flow -------------------------------------------------------------------

# Attribute -> column decoding of flight envelopes: (column, attribute, kind).
BOOKING_ATTRIBUTES = (("booking_id", "booking_id", "string"), ("customer_id", "customer_id", "string"),
                      ("flight_id", "flight_id", "string"),
                      ("booking_time", "event_timestamp", "timestamp"),
                      ("origin", "origin", "string"), ("destination", "destination", "string"),
                      ("price", "price", "float"))
PAYMENT_ATTRIBUTES = (("payment_id", "payment_id", "string"), ("booking_id", "booking_id", "string"),
                      ("payment_time", "event_timestamp", "timestamp"),
                      ("payment_method", "payment_method", "string"),
                      ("payment_status", "payment_status", "string"))


def match_flight_envelopes(spark: SparkSession, bookings_location: str, payments_location: str,
                           output_root: str, delay: str = FLIGHT_DELAY) -> DataFrame:
    """Read the two envelope subscriptions, decode their attributes, drop
    rows without a booking id, watermark and deduplicate each side, and
    append the matches to the matched-bookings table under ``output_root``."""
    ensure_utc(spark)
    b = decode_envelope(stream_envelopes(spark, bookings_location), BOOKING_ATTRIBUTES)
    p = decode_envelope(stream_envelopes(spark, payments_location), PAYMENT_ATTRIBUTES)
    b = deduplicate_events(b.where(F.col("booking_id").isNotNull()), "booking_id", "booking_time",
                           delay)
    p = deduplicate_events(p.where(F.col("booking_id").isNotNull()), "booking_id", "payment_time",
                           delay)
    matched = match_payments_stream(b, p, watermarked=True)
    await_all([append_files(matched, f"{output_root}/matched", f"{output_root}/checkpoint")])
    return spark.read.schema(_matched_schema()).parquet(f"{output_root}/matched")


def flights_via_envelopes(spark: SparkSession, tables_dir: str,
                              output_root: str | None = None) -> DataFrame:
    """Publish bookings and payments as envelopes, then match them from the
    two subscriptions: the whole envelope flow in one call."""
    root = output_root or fresh_dir(spark, "flights_via_envelopes")
    flights_envelope_publish(spark, tables_dir, f"{root}/publish")
    topics = f"{root}/publish/topics"
    return match_flight_envelopes(spark, topic_path(topics, "bookings"),
                                  topic_path(topics, "payments"), f"{root}/match")

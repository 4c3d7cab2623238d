"""The payment state of every booking, kept while bookings and payments stream in.

One query reads both streams.  Each micro-batch shrinks to one row per booking and
payment and is stored in a folder named by the batch, so a replay replaces its own
output.  The state merges these rows, in whatever order the events arrived.  After
many batches they are merged into one folder, so the state reads few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.plans.flights import typed_payments
from quaystone.session import ensure_utc, fresh_dir
from quaystone.sinks.compaction import MAX_WAITING, compact_batches, read_batches
from quaystone.sinks.streams import append_batches, batch_folder
from quaystone.sources.files import stream_files, table_path
from quaystone.streaming.runner import await_all

# A row without payment_id says that the booking exists.
EVENT = "booking_id string, payment_id string, payment_time timestamp, payment_status string"


def latest_per_payment(events: DataFrame) -> DataFrame:
    """One row per booking and payment: its latest time, then greatest status."""
    return (events.groupBy("booking_id", "payment_id")
            .agg(F.max(F.struct("payment_time", "payment_status")).alias("_last"))
            .select("booking_id", "payment_id", "_last.payment_time", "_last.payment_status"))


def payment_state_of(events: DataFrame) -> DataFrame:
    """Per known booking: its payments and the latest of them.  Both steps
    aggregate before they shuffle, so a booking with very many payments is not
    gathered in one task."""
    payment = F.when(F.col("payment_id").isNotNull(),
                     F.struct("payment_time", "payment_id", "payment_status"))
    state = latest_per_payment(events).groupBy("booking_id").agg(
        F.count("payment_id").alias("attempts"), F.max(payment).alias("_last"),
        F.bool_or(F.col("payment_id").isNull()).alias("_known"))
    return state.where("_known").select(
        "booking_id", "attempts", F.col("_last.payment_time").alias("last_payment_time"),
        F.col("_last.payment_id").alias("last_payment_id"),
        F.col("_last.payment_status").alias("last_status"))


def track_payments(spark: SparkSession, bookings_path: str, payments_path: str, output_root: str,
                   trigger: dict | None = None, max_waiting: int = MAX_WAITING) -> DataFrame:
    """Take in the booking and payment files that arrived since the last run and
    return the state of every booking."""
    ensure_utc(spark)
    bookings = (stream_files(spark, bookings_path, schemas.BOOKING_RECORD)
                .where(F.col("booking_id").isNotNull()).select("booking_id"))
    payments = typed_payments(stream_files(spark, payments_path, schemas.PAYMENT_RECORD)).where(
        F.col("booking_id").isNotNull() & F.col("payment_id").isNotNull()
        & F.col("payment_time").isNotNull())
    events = payments.select("booking_id", "payment_id", "payment_time", "payment_status").unionByName(
        bookings, allowMissingColumns=True)
    stored = f"{output_root}/payments"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_per_payment(batch).write.mode("overwrite").parquet(batch_folder(stored, batch_id))

    await_all([append_batches(events, f"{output_root}/checkpoint", write_batch, trigger)])
    compact_batches(spark, stored, EVENT, latest_per_payment, max_waiting)
    return payment_state_of(read_batches(spark, stored, EVENT))


def booking_payment_state(spark: SparkSession, tables_dir: str,
                          output_root: str | None = None) -> DataFrame:
    """Payments made for each booking and the latest one's time, id and status."""
    return track_payments(spark, table_path(tables_dir, "bookings"), table_path(tables_dir, "payments"),
                          output_root or fresh_dir(spark, "payment_state"))

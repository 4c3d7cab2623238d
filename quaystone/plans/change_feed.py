"""Product change feed: load the table, publish changes since a cursor as
Avro messages, drain the topic to JSON-lines files, keep a replica current.

The cursor rule: fix ``hi``, the newest change, first; extract
``(cursor, hi]`` with the filter pushed to the source; publish; only then
save ``hi`` at full precision.  An empty extract keeps the cursor, and a
crash before the save repeats the batch rather than losing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.functions.time import TEXT_TIME, TEXT_TIME_MICROS
from quaystone.operators.avro import decode_avro_messages, encode_avro_messages
from quaystone.operators.relational import deduplicate_ordered, scalar_or_default
from quaystone.session import ensure_utc, fresh_dir
from quaystone.sinks.files import write_csv
from quaystone.sinks.keyed import merge_keyed, read_keyed
from quaystone.sinks.streams import append_files
from quaystone.sinks.tables import replace_table
from quaystone.sinks.topics import publish, topic_path
from quaystone.sources.files import read_csv_typed, read_table
from quaystone.sources.incremental import (DEFAULT_CURSOR, changed_between, latest_change,
                                           next_cursor, read_cursor, save_cursor)
from quaystone.sources.topics import read_topics, stream_topics
from quaystone.streaming.runner import await_all

CHANGES_TOPIC = "product-changes"
SOURCE = "products"

# The database table's declared types.
PRODUCT_TABLE_DDL = ("id INT, name VARCHAR(50), category VARCHAR(50), price DECIMAL(5,2), "
                     "last_update TIMESTAMP")
TEXT_LIMIT = 50


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "product_changes")


# --- table load ------------------------------------------------------------------------------

def load_product_table(spark: SparkSession, products: DataFrame, table: str,
                       output_root: str) -> DataFrame:
    """Export ``products`` as CSV with a header, read it back against the
    declared schema and replace ``table`` (declared ``VARCHAR(50)`` and
    ``DECIMAL(5,2)``).  Rows whose text does not fit go to ``rejects``."""
    export = f"{output_root}/export"
    write_csv(products.select(*schemas.PRODUCT_CHANGE.names), export)
    rows = read_csv_typed(spark, export, schemas.PRODUCT_CHANGE)
    too_long = ((F.char_length("name") > TEXT_LIMIT) | (F.char_length("category") > TEXT_LIMIT))
    fits = F.coalesce(~too_long, F.lit(True))
    rows.where(~fits).write.mode("append").parquet(f"{output_root}/rejects")
    return replace_table(spark, rows.where(fits), table, PRODUCT_TABLE_DDL, output_root)


def product_table_load(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                       table: str = "change_feed.products") -> DataFrame:
    """Load the product change table through a CSV export into ``table``."""
    root = output_root or fresh_dir(spark, "product_table")
    return load_product_table(spark, _changes(spark, tables_dir), table, root)


# --- publish ---------------------------------------------------------------------------------

def change_messages(rows: DataFrame) -> DataFrame:
    """Changed rows -> ``key`` (id as text) and the Avro record fields, with
    the time as second-precision text and the price as the nearest float."""
    return rows.select(F.col("id").cast("string").alias("key"), "id",
                       F.date_format("last_update", TEXT_TIME).alias("last_update"),
                       "name", "category", F.col("price").cast("float").alias("price"))


def publish_changes(spark: SparkSession, source: DataFrame, state_path: str, topics: str,
                    rejects_path: str, kafka_options: dict | None = None) -> dict:
    """One publish run: read the cursor, extract, encode, publish, then
    advance the cursor.  Returns the cursor bounds and delivery counts."""
    cursor = read_cursor(spark, state_path, SOURCE, DEFAULT_CURSOR)
    hi = latest_change(source, "last_update")
    # Without changes the run publishes nothing, but the topic exists afterwards.
    hi = cursor if hi is None or hi <= cursor else hi
    changed = change_messages(changed_between(source, "last_update", cursor, hi))
    complete = F.col("name").isNotNull() & F.col("category").isNotNull() & \
        F.col("price").isNotNull()
    changed.where(~complete).write.mode("append").parquet(rejects_path)
    msgs = encode_avro_messages(changed.where(complete), F.col("key"),
                                schemas.PRODUCT_CHANGE_MESSAGE)
    counts = publish(msgs, CHANGES_TOPIC, topics, kafka_options)
    if hi != cursor:
        save_cursor(spark, state_path, SOURCE, hi)
    return {"cursor": cursor, "next_cursor": hi, **counts}


def read_change_messages(spark: SparkSession, topics: str) -> DataFrame:
    """The topic's messages decoded: key text and the record fields."""
    msgs = read_topics(spark, [CHANGES_TOPIC], topic_path(topics, CHANGES_TOPIC),
                       schema=schemas.PUBLISHED_MESSAGE)
    decoded = decode_avro_messages(msgs.select(F.col("key").cast("string").alias("key"), "value"),
                                   schemas.PRODUCT_CHANGE_MESSAGE, keep=("key",))
    return decoded.drop("_decoded")


def change_feed_publish(spark: SparkSession, tables_dir: str,
                        output_root: str | None = None) -> DataFrame:
    """Publish product rows changed since the saved cursor and return the
    published messages with their decoded fields."""
    root = output_root or fresh_dir(spark, "change_feed")
    publish_changes(spark, _changes(spark, tables_dir), f"{root}/state", f"{root}/topics",
                    f"{root}/rejects")
    return read_change_messages(spark, f"{root}/topics")


# --- drain -----------------------------------------------------------------------------------

def drain_changes(spark: SparkSession, topics: str, output: str, checkpoint: str,
                  rejects: str, kafka_options: dict | None = None) -> None:
    """Consume the changes topic from the earliest offset in parallel
    tasks, decode the Avro values and write JSON-lines files; undecodable
    values go to ``rejects``.  The checkpoint commits progress, so a restart
    writes no record twice."""
    msgs = stream_topics(spark, [CHANGES_TOPIC], topic_path(topics, CHANGES_TOPIC), kafka_options,
                         schema=schemas.PUBLISHED_MESSAGE)
    decoded = decode_avro_messages(msgs, schemas.PRODUCT_CHANGE_MESSAGE, keep=("value",))
    good = decoded.where("_decoded").select(*schemas.PRODUCT_CHANGE_MESSAGE.names)
    bad = decoded.where(~F.col("_decoded")).select("value")
    await_all([append_files(good, output, f"{checkpoint}/records", fmt="json"),
               append_files(bad, rejects, f"{checkpoint}/rejects")])


def change_feed_drain(spark: SparkSession, tables_dir: str,
                      output_root: str | None = None) -> DataFrame:
    """Publish from the default cursor, drain the topic to JSON lines and
    return the written records read back with the record schema."""
    root = output_root or fresh_dir(spark, "change_feed_drain")
    publish_changes(spark, _changes(spark, tables_dir), f"{root}/state", f"{root}/topics",
                    f"{root}/publish_rejects")
    drain_changes(spark, f"{root}/topics", f"{root}/records", f"{root}/checkpoint",
                  f"{root}/drain_rejects")
    return spark.read.schema(schemas.PRODUCT_CHANGE_MESSAGE).json(f"{root}/records")


# --- cursor and replica ----------------------------------------------------------------------

def advance_cursor(spark: SparkSession, tables_dir: str, cursor: str = DEFAULT_CURSOR) -> DataFrame:
    """The next cursor and the number of rows it covers, as one row."""
    return next_cursor(_changes(spark, tables_dir), "last_update", cursor)


def replica_order() -> list:
    """Replica tie-break: newest change, then greater price (NULL lowest),
    then smaller name and smaller category (NULL first)."""
    return [F.col("last_update").desc(), F.col("price").desc_nulls_last(),
            F.col("name").asc_nulls_first(), F.col("category").asc_nulls_first()]


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per id: its winning version under ``replica_order``."""
    return deduplicate_ordered(rows.where(F.col("last_update").isNotNull()), ["id"],
                               replica_order())


def upsert_replica(spark: SparkSession, source: DataFrame, name: str, state_path: str,
                   output_root: str) -> DataFrame:
    """Merge the rows changed since the cursor into the replica by id, then
    advance the cursor, which is kept under ``name``.

    The merge keeps, per id, the winner among the current replica row and the
    changed rows, so applying changes in several runs gives the same replica as
    one run over all of them.  Only the hash buckets of changed ids are rewritten."""
    cursor = read_cursor(spark, state_path, name, DEFAULT_CURSOR)
    hi = latest_change(source, "last_update")
    if hi is None or hi <= cursor:
        return read_keyed(spark, output_root, schemas.PRODUCT_CHANGE)
    changed = changed_between(source, "last_update", cursor, hi).select(*schemas.PRODUCT_CHANGE.names)
    replica = merge_keyed(spark, changed, "id", output_root, schemas.PRODUCT_CHANGE, latest_versions)
    save_cursor(spark, state_path, name, hi)
    return replica


def product_replica_upsert(spark: SparkSession, tables_dir: str,
                           output_root: str | None = None) -> DataFrame:
    """Upsert the changes since the replica's cursor and return the replica.

    Without ``output_root`` the run builds a replica of its own from an empty
    start, in a fresh folder."""
    root = output_root or fresh_dir(spark, "product_replica")
    return upsert_replica(spark, _changes(spark, tables_dir), "product_replica", f"{root}/state",
                          f"{root}/replica")


def deduplicate_latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row per product id: the latest change (time, then price
    descending, then name and category ascending, NULLs last)."""
    order = [F.col("last_update").desc_nulls_last(), F.col("price").desc_nulls_last(),
             F.col("name").asc_nulls_last(), F.col("category").asc_nulls_last()]
    return deduplicate_ordered(_changes(spark, tables_dir), ["id"], order).select(
        *schemas.PRODUCT_CHANGE.names)


def last_update_or_default(spark: SparkSession, tables_dir: str, product_id: int = 10017,
                           default: str = "1900-01-01 00:00:00") -> DataFrame:
    """The newest change time of one product as text, or ``default``."""
    rows = (_changes(spark, tables_dir)
            .where((F.col("id") == product_id) & F.col("last_update").isNotNull())
            .select(F.date_format("last_update", TEXT_TIME_MICROS).alias("value"))
            .orderBy(F.col("value").desc()))
    return scalar_or_default(rows, default, "value")

"""Small helpers shared by the text operators: reading tables, cutting lineage,
dropping single rows and testing membership in a bitmap filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.session import fresh_dir

# Ids shipped whole to every task; eight bytes each, so at most 16 MB.
MAX_BROADCAST_IDS = 2_000_000

# The column that tells rows apart, whatever their ids.
ROW = "_row"

# Bits in one block of a filter: the size that bitmap_construct_agg builds (4 KB).
BLOCK_BITS = 32_768


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder, so later
    reads neither repeat the work nor depend on any one executor."""
    path = fresh_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped`` (one id column).

    Up to ``MAX_BROADCAST_IDS`` ids are sent to every task and the texts stay
    where they are; more ids are matched by a shuffle join.  Rows with a NULL
    id always stay.
    """
    ids = materialize(dropped.select(F.col(dropped.columns[0]).alias("_dropped_id")))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs[id_col] == F.col("_dropped_id"), "left_anti")


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` written with a unique number for each row, so that rows with
    equal or NULL ids can be told apart and every read gives the same numbers."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_first(numbered: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of each group: the one with the smallest id, and of equal ids the
    first row.  NULL ids come last.  ``groups`` has a row number and a group for
    every row of ``numbered``; the numbers are left out of the result."""
    groups = materialize(groups.toDF(ROW, "_group"))
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))
    first = (numbered.select(ROW, id_col).join(groups, ROW).groupBy("_group")
             .agg(F.min(order)["row"].alias(ROW)))
    return without_ids(numbered, groups.join(first, ROW, "left_anti").select(ROW), ROW).drop(ROW)


def filter_block(key: Column, blocks: int) -> Column:
    """The filter block that a 64-bit key belongs to."""
    return F.pmod(F.shiftright(key, 32), F.lit(blocks))


def filter_bits(key: Column) -> list[Column]:
    """The two bit positions that a 64-bit key sets within its block."""
    return [key.bitwiseAND(F.lit(BLOCK_BITS - 1)),
            F.shiftright(key, 15).bitwiseAND(F.lit(BLOCK_BITS - 1))]


def has_bit(bitmap: Column, position: Column) -> Column:
    """Whether bit ``position`` of a binary bitmap is set (false for NULL)."""
    byte = F.substring(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, F.pmod(position, F.lit(8)).cast("int")) == 1, F.lit(False))


def blocks_for(rows: int, max_blocks: int) -> int:
    """Blocks that give each of ``rows`` keys 16 bits, up to ``max_blocks``."""
    return max(1, min(max_blocks, -(-rows * 16 // BLOCK_BITS)))

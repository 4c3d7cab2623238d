"""Exact duplicates by two passes over a Bloom filter.

The first pass marks, in a bitmap of fixed size, the cells that two or more
text hashes fall into.  In the second pass a text whose cells are not all
marked occurs once and is passed through where it is.  Only the others are
shuffled to be grouped by their full digest, which settles false alarms.  When
the filter is full, more rows are shuffled but the result stays the same.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import (ROW, blocks_for, filter_bits, filter_block, has_bit, keep_first,
                                  materialize, number_rows, read_table)

# The filter sent to every task has at most this many blocks of 4 KB (32 MB).
MAX_FILTER_BLOCKS = 8_192


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; NULL
    becomes empty.  A run that is one space already needs no replacement."""
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def repeat_filter(digests: DataFrame, blocks: int) -> DataFrame:
    """``(block, bitmap)``: the cells that two or more keys of ``digests`` set."""
    cells = digests.select(filter_block(F.col("key"), blocks).alias("block"),
                           F.explode(F.array_distinct(F.array(*filter_bits(F.col("key"))))).alias("bit"))
    return (cells.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_filter_blocks: int = MAX_FILTER_BLOCKS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal if they are the same up to the amount and kind of white
    space between words; NULL equals empty.  ``keep_id`` is the smallest id
    among equal texts.  Rows that repeat one id share its verdict, and a row
    with a NULL id is kept only when no other id has its text.  Other columns
    of ``docs`` are ignored.
    """
    digests = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                      F.sha2(one_spaced(F.col(text_col)), 256).alias("text_sha256"))
                          .withColumn("key", F.xxhash64("text_sha256")))
    blocks = blocks_for(digests.count(), max_filter_blocks)
    marked = repeat_filter(digests, blocks)
    first, second = filter_bits(F.col("key"))
    checked = materialize(
        digests.join(F.broadcast(marked), filter_block(F.col("key"), blocks) == F.col("block"), "left")
        .select("doc_id", "text_sha256",
                (has_bit(F.col("bitmap"), first) & has_bit(F.col("bitmap"), second)).alias("maybe")))
    groups = materialize(checked.where("maybe").groupBy("text_sha256")
                         .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    single = checked.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    repeated = checked.where("maybe").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(repeated).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, whatever their ids."""
    numbered = number_rows(docs)
    return keep_first(numbered, exact_duplicates(numbered, ROW).select("doc_id", "keep_id"))

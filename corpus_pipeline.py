"""Prepares a text corpus for training, from raw documents to packed sequences.

Documents that fail the quality rules go first, then exact copies and near
copies; secrets in the rest are masked, and what remains is packed into token
sequences.  Each stage takes and returns the columns of ``documents``, except
the last, which returns the place of every piece of text in a sequence.  Stages
are joined by Parquet tables in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaystone.llm import exact_dedup, packing, quality, secrets, simhash, tables
from quaystone.llm.tokens import default_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed or learned quality rules reject."""
    return quality.drop_poor(docs, tables.read_table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and other secrets in the texts."""
    return secrets.mask_secrets(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all texts in sequences of fixed length."""
    return packing.pack(docs, default_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_unlike),
    ("secret scan", hide_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the ``documents`` table."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.materialize(stage(spark, docs, sf_dir))
    return docs

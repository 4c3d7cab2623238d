"""Token ids in compressed binary files with access to single documents.

A data set is a folder with three tables.  ``dictionary`` has a zstandard
dictionary trained on the id arrays of sampled documents, its hash and the bytes
per id.  ``shards`` has the documents in ascending order of their id: each row
joins the frames of several documents, every document compressed by itself, with
an index of ids, lengths and offsets.  ``parts`` says how many ids come before
each part of the shards.  A short document is read by cutting its frame out of a
shard; nothing else is decompressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import read_table
from quaystone.llm.tokens import default_path, tokenizer_cache
from quaystone.session import fresh_dir

END_ID = 0
SHARD_BYTES = 4 << 20

# The dictionary is trained on at most this many documents, those with the
# smallest hashed ids, and this many ids from each.  It affects size only.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_IDS = 4_096
DICTIONARY_BYTES = 64 << 10

SHARDS = ("part int, shard int, first long, doc_ids array<long>, lengths array<long>, "
          "ends array<long>, dictionary_sha256 string, payload binary")


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary, or nothing when the samples are too few for one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID,
                      id_bytes: int = 2) -> None:
    """Encode every text, append ``end_id`` and write the data set to ``path``.

    NULL and empty texts hold the end id alone.  Documents with a NULL id come
    first; repeated ids stand side by side.  ``id_bytes`` is 2 for vocabularies
    of up to 65,536 ids and else 4.
    """
    spark = docs.sparkSession
    stored = f"<u{id_bytes}"
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def serialized(text: str | None) -> np.ndarray:
        ids = np.frombuffer(tokenizer_cache(tokenizer).encode(text), "<u4")
        return np.append(ids, np.uint32(end_id)).astype(stored)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [serialized(t)[:SAMPLE_IDS].tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    few = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).distinct()
    sample = docs.join(F.broadcast(few), "doc_id").limit(SAMPLE_DOCUMENTS).select("doc_id", "text")
    trained = train_dictionary([r["ids"] for r in sample.mapInArrow(sampled, "ids binary").collect()])
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, bytearray(trained), id_bytes)],
                          "sha256 string, data binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(dict_data=_dictionary(trained)).compress
        part, shard, first = TaskContext.get().partitionId(), 0, 0
        ids, lengths, ends, frames, size = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            values = [part, shard, first, ids, lengths, ends, digest, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = serialized(text)
                frame = compress(data.tobytes())
                if frames and size + len(frame) > SHARD_BYTES:
                    yield row()
                    shard, first = shard + 1, first + sum(lengths)
                    ids, lengths, ends, frames, size = [], [], [], [], 0
                size += len(frame)
                ids.append(doc)
                lengths.append(len(data))
                ends.append(size)
                frames.append(frame)
        if frames:
            yield row()

    names = [c.split()[0] for c in SHARDS.split(", ")]
    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int32(), pa.int64(), longs, longs, longs, pa.string(), pa.binary()]
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(packed, SHARDS).write.parquet(f"{path}/shards"))

    # One row per task of the write above.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    (spark.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum(total).alias("n"))
     .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
     .write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: ``start`` counts the ids of all
    documents before and ``ids`` holds little-endian unsigned 32-bit numbers.

    ``only`` restricts the result to a few documents; shards without them are
    skipped and no other frame is decompressed.
    """
    saved = spark.read.parquet(f"{path}/dictionary").first()
    trained, stored = bytes(saved["data"]), f"<u{saved['id_bytes']}"
    if hashlib.sha256(trained).hexdigest() != saved["sha256"]:
        raise ValueError(f"the dictionary in {path} is damaged")
    wanted = None if only is None else set(only)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=_dictionary(trained)).decompress
        for batch in batches:
            for start, docs, lengths, ends, payload in zip(*batch.columns):
                data, start, begin, rows = payload.as_buffer(), start.as_py(), 0, []
                for doc, length, end in zip(docs.as_py(), lengths.as_py(), ends.as_py()):
                    if wanted is None or doc in wanted:
                        ids = np.frombuffer(expand(data[begin:end]), stored)
                        rows.append((doc, start, length, ids.astype("<u4").tobytes()))
                    start, begin = start + length, end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], names)

    names, types = ["doc_id", "start", "n_tokens", "ids"], [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    shards = spark.read.parquet(f"{path}/shards").where(F.col("dictionary_sha256") == saved["sha256"])
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.lit(list(wanted)).cast("array<long>")))
    starts = spark.read.parquet(f"{path}/parts")
    return (shards.join(F.broadcast(starts), "part")
            .select(F.col("before") + F.col("first"), "doc_ids", "lengths", "ends", "payload")
            .mapInArrow(unpacked, "doc_id long, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table written as token files and read back."""
    path = fresh_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), default_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))

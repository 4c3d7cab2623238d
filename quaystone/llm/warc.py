"""Web archives (WARC): writing, indexing and comparing replicas.

Each record is a gzip member of its own, so damage to a file leaves the records
around it readable.  To find damage in a copy without comparing it byte by byte,
each replica gets a hash tree: a leaf for every record, made of its length and the
hash of its bytes as they are stored, and above them nodes for ranges of up to
sixteen children.  Replicas whose roots agree are equal.  Otherwise only children
of differing nodes are compared, level by level, down to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import materialize

FANOUT = 16
RECORD_END = "\r\n\r\n"
MEMBER_START = b"\x1f\x8b\x08\x00"
LEAVES = "file string, number long, start long, length long, uri string, hash string"

DAMAGE = "file string, number long, uri string, start long, length long, status string"


def resource_record(uri: Column, date: Column, body: Column) -> Column:
    """One record as text, without the two line ends that close it."""
    body = F.coalesce(body, F.lit(""))
    lines = ["WARC/1.0", "WARC-Type: resource", F.concat(F.lit("WARC-Target-URI: "), F.coalesce(uri, F.lit(""))),
             F.concat(F.lit("WARC-Date: "), F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Record-ID: <urn:sha1:"), F.sha1(F.concat_ws(" ", uri, body).cast("binary")), F.lit(">")),
             "Content-Type: text/html", F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines]),
                    F.lit(RECORD_END), body)


def write_warc(records: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Write the one column of ``records``, each gzipped by itself, in the order
    and partitions that they have.  Spark names the files ``.txt``."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [gzip.compress((r or b"") + RECORD_END.encode(), 6, mtime=0) for r in batch.column(0).to_pylist()]
            # The last byte is left to the line separator.  It is part of the size
            # and zero below 16 MB; larger records are followed by an empty member.
            members = [(m if m[-1] == 0 else m + gzip.compress(b"", mtime=0))[:-1] for m in members]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    (records.toDF("value").select(F.col("value").cast("binary")).mapInArrow(packed, "value binary")
     .select(F.col("value").cast("string")).write
     .option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", records_per_file).text(path))


def read_records(content: bytes) -> Iterator[tuple[int, int, str, str]]:
    """``(start, length, uri, sha256)`` of each record in a file, all of its
    bytes as stored.  What cannot be read as a record is an entry without a URI
    that goes up to the next beginning of a gzip member."""
    view, at = memoryview(content), 0

    def next_start(after: int) -> int:
        found = content.find(MEMBER_START, after + 1)
        return len(content) if found < 0 else found

    while at < len(content):
        expand, end, text = zlib.decompressobj(31), at, b""
        try:
            while not expand.eof and end < len(content):
                stop = next_start(end)
                part = expand.decompress(view[end:stop])
                text, end = text or part, stop
            end -= len(expand.unused_data)
        except zlib.error:
            pass
        if not expand.eof:
            end, text = next_start(at), b""
        uri = ""
        if text.startswith(b"WARC/"):
            for line in text[:text.find(b"\r\n\r\n")].split(b"\r\n"):
                name, _, value = line.partition(b":")
                if name.lower() == b"warc-target-uri":
                    uri = value.strip().decode("utf-8", "replace")
        yield at, end - at, uri, hashlib.sha256(view[at:end]).hexdigest()
        at = end


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``(name, content)`` of all archive files in ``path``.  ``name`` is without
    the run id that Spark puts in, so that replicas agree."""
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,gz}").load(path)
            .select(name.alias("name"), "content"))


def file_leaves(files: DataFrame) -> DataFrame:
    """A row for each record of ``files``, which has ``name`` and ``content``."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = [(name.as_py(), i, *r) for i, r in enumerate(read_records(content.as_py()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)

    names = [c.split()[0] for c in LEAVES.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in LEAVES.split(", ")]
    return files.select("name", "content").mapInArrow(indexed, LEAVES)


def record_leaves(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of all archive files in ``path``."""
    return file_leaves(archive_files(spark, path))


def hash_tree(leaves: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """The levels of the tree from leaves to roots, each with ``file``, ``number``
    and ``hash``; ``leaves`` are kept whole in the first."""
    leaf = F.sha2(F.concat_ws(":", "length", "hash"), 256)
    levels = [materialize(leaves.withColumn("hash", leaf))]
    last = levels[0].agg(F.max("number")).first()[0] or 0
    while last:
        children = F.array_sort(F.collect_list(F.struct("number", "hash")))
        levels.append(materialize(
            levels[-1].groupBy("file", F.floor(F.col("number") / fanout).alias("number"))
            .agg(F.sha2(F.array_join(F.transform(children, lambda c: c["hash"]), ""), 256).alias("hash"))))
        last //= fanout
    return levels


def _differences(table: pa.Table) -> pa.Table:
    """The damaged records of one file, given the leaves in which its two copies
    differ.  Records that only moved, because others before them cannot be told
    apart any more, are not damaged."""
    sides: list[dict[str, list[dict]]] = [defaultdict(list), defaultdict(list)]
    for row in sorted(table.to_pylist(), key=lambda r: r["number"]):
        sides[row["side"]][row["hash"]].append(row)
    ours, theirs = ([r for key, rows in side.items() for r in rows[len(other.get(key, ())):]]
                    for side, other in (sides, sides[::-1]))
    status = {id(r): "missing" for r in ours} | {id(r): "extra" for r in theirs}
    for name in ("start", "uri", "number"):  # what still tells which record it was
        open_rows = {r[name]: r for r in ours if status[id(r)] == "missing" and r[name] != ""}
        for r in theirs:
            if status.get(id(r)) == "extra" and (match := open_rows.pop(r[name], None)):
                status[id(match)] = "changed"
                del status[id(r)]
    names = [c.split()[0] for c in DAMAGE.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in DAMAGE.split(", ")]
    found = [r | {"status": status[id(r)]} for r in [*ours, *theirs] if id(r) in status]
    return pa.table([pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names)


def damaged_records(ours: DataFrame, theirs: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Records in which two replicas differ: ``file``, ``number``, ``uri``,
    ``start``, ``length`` and ``status``.

    ``status`` is ``changed``, ``missing`` (only in ``ours``) or ``extra`` (only
    in ``theirs``); places are bytes in the file of ``ours`` where it has the
    record.  Several records damaged in one stretch can be one changed record and
    missing ones.
    Replicas without files, or equal ones, give no rows.
    """
    sides = [hash_tree(side, fanout) for side in (ours, theirs)]
    for levels in sides:  # a root above a root changes nothing, so both get the same height
        while len(levels) < max(map(len, sides)):
            levels.append(levels[-1])
    keys, suspects = ["file", "number"], None
    for level in range(len(sides[0]) - 1, -1, -1):
        pair = [levels[level].select(*keys, F.col("hash").alias(name))
                for levels, name in zip(sides, ("ours", "theirs"))]
        if suspects is not None:
            above = suspects.withColumnRenamed("number", "parent")
            pair = [side.withColumn("parent", F.floor(F.col("number") / fanout))
                    .join(above, ["file", "parent"], "left_semi").drop("parent") for side in pair]
        differing = pair[0].join(pair[1], keys, "full").where("NOT (ours <=> theirs)")
        suspects = materialize(differing.select(*keys))
    found = reduce(DataFrame.unionByName, [
        levels[0].join(suspects, keys, "left_semi").withColumn("side", F.lit(i)) for i, levels in enumerate(sides)])
    return found.groupBy("file").applyInArrow(_differences, DAMAGE)

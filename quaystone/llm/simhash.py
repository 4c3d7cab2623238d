"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set, so texts that share most shingles differ in few bits.
Documents are linked when their fingerprints differ in at most a few bits, and
linked documents form groups.

Comparing every pair is avoided by an index that misses none: 64 bits are cut
into five blocks, and two fingerprints at distance three or less agree on at
least two whole blocks.  Each of the ten block pairs files a fingerprint under
the bits of those blocks.  Fingerprints filed together are compared bit-sliced:
bit ``i`` of all fingerprints forms one long bit plane, so one XOR compares 64
pairs and bitwise adders count their differences.  Parts of the planes in which
all pairs have passed the radius are not looked at further.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.components import connected_components
from quaystone.llm.tables import ROW, keep_first, materialize, number_rows, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Fingerprints of one bucket compared in one task; larger buckets are compared
# tile by tile.
TILE = 8_192

# For each byte value, its eight bits spread over the eight bytes of a word, so
# that adding up to 255 such words counts each bit.
_SPREAD = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
           .copy().view("<u8").ravel())
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = 65_025  # shingles hashed at a time, a multiple of 255


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of UTF-8 ``text``: words are split at ASCII white
    space and A-Z are lower-cased.  Fewer than ``width`` words count as one
    shingle; no words give zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _STEP):
        a, b = starts[i:i + _STEP].tolist(), ends[i:i + _STEP].tolist()
        hashes = np.array([digest(line[x:y], HASH_SEED) for x, y in zip(a, b)], "<u8")
        lanes = _SPREAD[hashes.view(np.uint8)].reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, width) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, bits long")


def _planes(bits: np.ndarray) -> np.ndarray:
    """Bit planes: row ``i`` packs bit ``i`` of all fingerprints, 64 to a word,
    with a spare zero word at the end."""
    rows = np.zeros((64 * (len(bits) // 64 + 2), 8), np.uint8)
    rows[:len(bits)] = bits.astype("<u8").view(np.uint8).reshape(-1, 8)
    flat = np.unpackbits(rows, axis=1, bitorder="little").T
    return np.ascontiguousarray(np.packbits(flat, axis=1, bitorder="little")).view("<u8")


def close_at(planes: np.ndarray, gap: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Positions ``i`` among ``wanted`` (booleans) where fingerprints ``i`` and
    ``i + gap`` differ in at most ``radius`` bits.

    Differences are counted in bitwise adders, one counter bit per word
    position.  Counters start so that they overflow just beyond the radius;
    words in which every pair has overflowed are abandoned.
    """
    packed = np.zeros(planes.shape[1] * 8, np.uint8)
    mask = np.packbits(wanted, bitorder="little")
    packed[:len(mask)] = mask
    far = ~packed.view("<u8")
    live = np.flatnonzero(far != _ALL)
    far = far[live]
    size = max(1, radius.bit_length())
    head = (1 << size) - 1 - radius
    counter = [np.full(len(live), _ALL if head >> k & 1 else 0, np.uint64) for k in range(size)]
    skip, shift = divmod(gap, 64)
    last = planes.shape[1] - 1
    for i in range(64):
        plane = planes[i]
        other = plane[np.minimum(live + skip, last)]
        if shift:
            other = (other >> np.uint64(shift)) | (
                plane[np.minimum(live + skip + 1, last)] << np.uint64(64 - shift))
        carry = plane[live] ^ other
        for k in range(size):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        far |= carry
        if i % 8 == 7:
            keep = far != _ALL
            if not keep.all():
                live, far, counter = live[keep], far[keep], [c[keep] for c in counter]
                if not len(live):
                    break
    near = np.zeros(planes.shape[1], np.uint64)
    near[live] = ~far
    return np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))


def link_buckets(bits: np.ndarray, bucket: np.ndarray, radius: int = MAX_DISTANCE) -> np.ndarray:
    """For fingerprints sorted by ``bucket``, the position of the first
    fingerprint that each is linked to within its bucket, directly or over
    others.

    Neighbours one apart are compared first, for all buckets at once, then
    those two apart, and so on.  A bucket leaves once it is one group or all its
    pairs are compared.
    """
    parent = np.arange(len(bits))
    at = np.arange(len(bits))  # positions still compared
    planes, gap, fresh = _planes(bits), 1, 1
    while len(at) > gap:
        same = np.zeros(len(at), bool)
        same[:-gap] = bucket[at[:-gap]] == bucket[at[gap:]]
        if not same.any():
            break
        hits = close_at(planes, gap, same, radius)
        for x, y in zip(at[hits].tolist(), at[hits + gap].tolist()):
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            parent[max(x, y)] = min(x, y)
        while (up := parent[parent]).tolist() != parent.tolist():
            parent = up
        gap += 1
        if gap >= 2 * fresh or gap == 2:  # now and then, let finished buckets go
            fresh = gap
            first = np.flatnonzero(np.r_[True, bucket[at][1:] != bucket[at][:-1]])
            sizes = np.diff(np.r_[first, len(at)])
            roots = parent[at]
            apart = np.maximum.reduceat(roots, first) != np.minimum.reduceat(roots, first)
            stay = np.repeat(apart & (sizes > gap), sizes)
            if not stay.all():
                at = at[stay]
                planes = _planes(bits[at]) if len(at) else planes
    return parent


def _linked(radius: int):
    """Task body: links within each bucket of a partition sorted by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            change = np.r_[False, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)]
            root = link_buckets(rows[:, 4].view(np.uint64), np.cumsum(change), radius)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[moved, 5]), pa.array(rows[root[moved], 5])], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                    for c in batch.columns])
            if not len(rows):
                continue
            # The last bucket may go on in the next batch.
            new = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            cut = int(new[-1]) + 1 if len(new) else 0
            if cut or (kept and (kept[-1][-1, :4] != rows[0, :4]).any()):
                yield links(np.concatenate([*kept, rows[:cut]]))
                kept = []
            kept.append(rows[cut:])
        if kept:
            yield links(np.concatenate(kept))
    return run


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most
    ``radius`` bits apart; ``prints`` has one row ``(bits, node)`` per
    fingerprint and the links join nodes.

    Within a bucket only as many links are returned as connect it.  A bucket
    with more than ``tile`` fingerprints is cut into tiles, and each pair of
    tiles is compared in a task of its own.
    """
    cut = radius + 2
    edges = [64 * i // cut for i in range(cut + 1)]
    blocks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(cut)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    filed = prints.select("bits", "node", F.explode(F.array(*[
        F.struct(F.lit(t).alias("index"), F.col("bits").bitwiseAND(F.lit(signed(x | y))).alias("part"))
        for t, (x, y) in enumerate(combinations(blocks, 2))])).alias("at"))
    filed = filed.select("at.index", "at.part", "bits", "node")
    bucket = Window.partitionBy("index", "part")
    tiled = (filed.withColumn("size", F.count(F.lit(1)).over(bucket)).where("size > 1")
             .withColumn("own", F.when(F.col("size") <= tile, 0).otherwise(
                 F.floor((F.row_number().over(bucket.orderBy("bits")) - 1) / tile)))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.floor((F.col("size") - 1) / tile))))
             .select("index", "part", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "bits", "node"))
    keys = ["index", "part", "low", "high"]
    return (tiled.repartition(*keys).sortWithinPartitions(*keys, "bits")
            .mapInArrow(_linked(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest document id reachable over links, the document itself included.
    Texts without words (NULL, empty, blank) have fingerprint zero and are
    linked like any others.  Repeated rows are returned as often as they come;
    documents with a NULL id get a fingerprint and a group but never name one.
    Other columns of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, width))
    # One node per distinct fingerprint, named by its smallest document.
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_links(nodes.where("node IS NOT NULL"), radius))
    named = materialize(nodes.join(groups, "node", "left")
                        .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the
    smallest id."""
    numbered = number_rows(docs)
    return keep_first(numbered, near_duplicates(numbered, ROW).select("doc_id", "component_id"))

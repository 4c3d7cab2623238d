"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Every document is the set of its word n-grams.  All n-grams stand in one global
order, that of their hashes, and the order is cut into fragments: a document is
cut at the same places as every other.  Fragments serve twice.

* Two documents that are similar enough differ in few n-grams.  The order is cut
  into more fragments than that, so the two agree on at least one whole fragment.
  Documents that agree on none are never compared, however many common passages
  they share.
* Documents that agree on a fragment are compared in one task.  Overlaps are
  counted in one fragment after the other and summed for each pair.

How finely the order is cut depends on the number of n-grams, in bands, so that
short and long documents have fragments of a similar size.  Equal sets are
compared once.  Groups of documents that agree are cut into tiles; no task gets
a whole hot group, and only links that join groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.components import connected_components
from quaystone.llm.tables import MAX_BROADCAST_IDS, materialize, read_table

SHINGLE_WORDS = 3
MIN_PERCENT = 90

# Most documents, and most n-grams, in one tile of a group.
TILE = 1_024
TILE_GRAMS = 1 << 21

# Distinct n-grams whose overlaps are counted at a time.
COUNTED = 4_096

# Fragments beyond the number of n-grams in which two similar documents may
# differ.  Documents with more empty fragments than this are also filed by those.
SPARE = 1

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers one to one over all 64 bits."""
    for _ in range(2):
        values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def gram_hashes(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word n-grams of UTF-8 ``text`` as sorted 64-bit hashes.

    Words are split at ASCII white space and A-Z are lower-cased.  Fewer than
    ``width`` words count as one n-gram; no words give none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    grams = np.zeros(count, np.uint64)
    for i in range(width):
        grams = _mix(grams + single[i:i + count] + np.uint64(1))
    return np.unique(grams)


def bands(smallest: int, size: int) -> Iterator[tuple[int, int]]:
    """``(number, largest size)`` of the bands that sets of ``smallest`` to
    ``size`` n-grams fall into.  Each band reaches a quarter further than it starts."""
    number, last = 0, 1
    while last < size:
        if last >= smallest:
            yield number, last
        number, last = number + 1, last + 1 + (last + 1) // 4
    yield number, last


def fragment_keys(grams: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """One key for each fragment of a document's sorted ``grams``.

    Two different sets with a similarity of ``min_percent`` or more have at least
    one key in common.  A document is cut as its own band asks and, when smaller
    partners may lie in the band below, as that one asks too."""
    size = len(grams)
    smallest = -(-min_percent * size // 100)
    keys, mixed = [], _mix(grams)
    for number, last in bands(smallest, size):
        # The larger of two similar sets has at most this many more n-grams, and
        # this also bounds the n-grams that only one of them has.
        differing = last * (100 - min_percent) // min_percent
        if not differing:
            continue
        count = differing + 1 + SPARE
        fragment = (grams >> _HALF) * np.uint64(count) >> _HALF
        starts = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]])
        place = fragment[starts] + np.uint64(number << 32)
        keys.append(_mix(np.add.reduceat(mixed, starts) + _mix(place)))
        if count - len(starts) > SPARE:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), fragment[starts])
            keys.append(_mix(empty + np.uint64(number << 32)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate([np.zeros(0, np.uint64), *parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def gram_sets(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """``(doc_id, size, digest, keys)`` of each document's n-gram set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_hashes(t, width) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, grams), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(g.tobytes()) for g in grams], pa.binary()),
                 _lists([fragment_keys(g, min_percent) for g in grams])],
                ["doc_id", "size", "digest", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, size long, digest binary, keys array<long>")


def gram_lists(docs: DataFrame, width: int) -> DataFrame:
    """``(digest, grams)`` of each document's n-gram set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_hashes(t, width) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(g.tobytes()) for g in grams], pa.binary()),
                 _lists(grams)], ["digest", "grams"])

    return docs.select("text").mapInArrow(run, "digest binary, grams array<long>")


def overlaps(grams: list[np.ndarray], counted: int = COUNTED) -> np.ndarray:
    """How many n-grams each pair of sets has in common: the sum of the overlaps
    in each fragment of the global order that any two sets share."""
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    distinct, place, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = times[place] > 1
    owner, place = owner[keep], shared[place[keep]]
    total = np.zeros((len(grams), len(grams)))
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, counted):
        a, b = np.searchsorted(place, (start, start + counted))
        held = np.zeros((len(grams), counted), np.float32)
        held[owner[a:b], place[a:b] - start] = 1
        total += held @ held.T
    return total


def link_similar(grams: list[np.ndarray], min_percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set, the first set that it is linked to, directly or over others."""
    common = overlaps(grams)
    sizes = np.array([len(g) for g in grams])
    linked = 100 * common >= min_percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(grams))
    while True:
        lower = np.where(linked, first, len(grams)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            return first
        first = lower


def _links(groups: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets that share a group; ``groups`` has
    rows ``(key, left, right, node)``."""
    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes)
        order = order[np.r_[True, nodes[order][1:] != nodes[order][:-1]]]
        column = table["grams"].combine_chunks()
        ends = column.offsets.to_numpy()
        flat = column.values.to_numpy().view(np.uint64)
        root = link_similar([flat[ends[i]:ends[i + 1]] for i in order], min_percent)
        moved = np.flatnonzero(root != np.arange(len(root)))
        nodes = nodes[order]
        return pa.table({"a": nodes[moved], "b": nodes[root[moved]]})

    return (groups.join(sets, "node").groupBy("key", "left", "right")
            .applyInArrow(compare, "a long, b long"))


def _tile(count: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), count)


def _up_to(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def similar_links(members: DataFrame, sets: DataFrame, min_percent: int = MIN_PERCENT,
                  tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets within each group.

    ``members`` has rows ``(key, node, tiles)`` and ``sets`` has ``(node, grams)``.
    First each tile of a key is compared with itself and with the first tile.
    Where that leaves a key of three or more tiles in several groups, the
    documents outside its largest group are compared with all of the key.
    """
    tiled = materialize(members.withColumn("own", _tile(F.col("tiles"), "own")))
    near_first = (tiled.where("own = 0").select("key", _up_to(F.col("tiles")).alias("left"), "node")
                  .union(tiled.where("own > 0").select("key", "own", "node"))
                  .select("key", "left", F.lit(0).cast("long").alias("right"), "node"))
    links = materialize(_links(near_first, sets, min_percent))
    hot = tiled.where("tiles > 2")
    if hot.isEmpty():
        return links
    grouped = materialize(hot.join(connected_components(links), "node", "left")
                          .withColumn("component", F.coalesce("component", "node")))
    largest = (grouped.groupBy("key", "component").count().groupBy("key")
               .agg(F.max(F.struct("count", "component"))["component"].alias("largest"),
                    F.sum("count").alias("members"), F.max("count").alias("most"))
               .where("members > most")
               .withColumn("rest", F.ceil((F.col("members") - F.col("most")) / tile)))
    mixed = materialize(grouped.join(largest, "key"))
    outside = (mixed.where("component != largest")
               .select("key", _tile(F.col("rest"), "rest").alias("left"), "tiles", "node")
               .select("key", "left", _up_to(F.col("tiles")).alias("right"), "node"))
    everyone = mixed.select("key", _up_to(F.col("rest")).alias("left"), F.col("own").alias("right"), "node")
    return links.union(_links(outside.union(everyone), sets, min_percent))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                      tile: int = TILE) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked when their n-gram sets have at least ``min_percent``
    percent of their union in common.  ``component_id`` is the smallest document
    id reachable over links, the document itself included.  Texts without words
    (NULL, empty, blank) have no n-grams and are linked with nothing.  Repeated
    rows come back as often as they are there; rows with a NULL id link others
    but name a group only when nobody in it has an id.  Other columns of ``docs``
    are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    sets = materialize(gram_sets(docs, width, min_percent))
    # One node for each distinct set.
    nodes = materialize(sets.where("size > 0").groupBy("digest")
                        .agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"))
                        .withColumn("node", F.monotonically_increasing_id()))
    # Similar documents share many keys.  All keys with the same smallest set make one
    # group, so that each document is sent to it once.
    filed = sets.select("digest", F.xxhash64("digest").alias("code"), F.explode("keys").alias("key"))
    shared = materialize(filed.groupBy("key").agg(F.min("code").alias("group"), F.max("code").alias("last"))
                         .where("group < last").select("key", "group"))
    grouped = materialize(filed.join(shared, "key").select("group", "digest").distinct()
                          .join(nodes, "digest").select(F.col("group").alias("key"), "node", "size"))
    tiles = materialize(grouped.groupBy("key").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / tile), F.ceil(F.sum("size") / TILE_GRAMS)).alias("tiles")))
    members = grouped.join(tiles, "key").select("key", "node", "tiles")
    compared = materialize(members.select("node").distinct().join(nodes, "node")
                           .select("node", "digest", "first_id"))
    ids = compared.select(F.col("first_id").alias("_id")).distinct()
    if compared.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    grams = materialize(gram_lists(texts, width).join(compared.select("node", "digest"), "digest")
                        .select("node", "grams").dropDuplicates(["node"]))
    groups = connected_components(similar_links(members, grams, min_percent, tile))
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(named.join(smallest, "component").select("digest", "component_id"))
    return (sets.join(named, "digest", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar texts in the ``documents`` table."""
    return similar_documents(read_table(spark, tables_dir, "documents"))

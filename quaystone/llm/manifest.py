"""A hash-tree manifest of a dataset, with a proof for every row.

Each row is a leaf.  The leaves of one source form a tree and the sources' roots
form a tree above them, so one digest stands for the whole table and a short list
of digests proves that a row belongs to it.

A level is built by joining it with itself at shifted indices.  Every second node
takes in its right neighbour, every fourth node the pair two places further, and
so on, until the node in slot zero holds all digests of its run and emits their
parent.  All sources are built at the same time.  Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystone.llm.tables import materialize
from quaystone.operators.ranking import global_row_number

# Nodes under one parent.
FANOUT = 16

_HEX = 64  # characters of a digest


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over all columns: ``-`` for NULL, otherwise length, colon, value."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"),
                                 c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def gather_runs(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``(tree, index, run)``: for each parent, the digests of its children in order.

    ``nodes`` has ``(tree, index, hash)``.  The node in slot zero of each run takes
    in its siblings by self-joins at doubling offsets.  Each join names its input
    twice, so every second result is written to keep plans small."""
    held, offset = nodes.select("tree", "index", F.col("hash").alias("run")), 1
    while offset < fanout:
        if offset > 1 and offset.bit_length() % 2:
            held = materialize(held)
        slot = F.col("index") % fanout
        siblings = held.where(slot % (2 * offset) == offset).select(
            "tree", (F.col("index") - offset).alias("index"), F.col("run").alias("more"))
        held = (held.where(slot % (2 * offset) == 0).join(siblings, ["tree", "index"], "left")
                .select("tree", "index", F.concat("run", F.coalesce("more", F.lit(""))).alias("run")))
        offset *= 2
    return held.select("tree", (F.col("index") / fanout).cast("long").alias("index"), "run")


def build_trees(leaves: DataFrame, fanout: int = FANOUT) -> tuple[list[DataFrame], DataFrame]:
    """All levels of all trees, from ``(tree, index, hash)`` with indices from 0.

    Returns the runs of each level, lowest first, and the ``(tree, height, hash)``
    of the roots.  A tree is done once one node remains, so a lone leaf is its own
    root.  Only the largest index of a level reaches the driver.
    """
    levels, roots, nodes = [], None, leaves
    while True:
        several = nodes.where("index = 1").select("tree")
        done = (nodes.where("index = 0").join(several, "tree", "left_anti")
                .select("tree", F.lit(len(levels)).alias("height"), "hash"))
        roots = done if roots is None else roots.union(done)
        if several.isEmpty():
            return levels, materialize(roots)
        runs = materialize(gather_runs(nodes.join(several, "tree"), fanout))
        levels.append(runs)
        nodes = runs.select("tree", "index", F.sha2("run", 256).alias("hash"))


def _beside(run: Column, slot: Column) -> Column:
    """The digests left and right of one slot of a run."""
    at = (slot * _HEX).cast("int")
    return F.struct(F.substring(run, F.lit(1), at).alias("left"),
                    F.substring(run, at + _HEX + 1, F.length(run)).alias("right"))


def _paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Siblings on the way up from each run of the lowest level.

    ``tops`` has ``(tree, height, path)`` for each root, where ``path`` leads on
    from there.  The result has ``(tree, index, run, path)``.
    """
    known = None
    for height in range(len(levels), 0, -1):
        found = tops.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("index"), "path")
        if known is not None:
            slots = F.sequence(F.lit(0), (F.length("run") / _HEX).cast("int") - 1)
            found = found.union(
                known.select("tree", "index", "run", "path", F.explode(slots).alias("slot"))
                .select("tree", F.col("index") * fanout + F.col("slot"),
                        F.concat(F.array(_beside(F.col("run"), F.col("slot"))), "path")))
        known = levels[height - 1].join(found, ["tree", "index"])
        if height > 1:
            known = materialize(known)
    return known


def proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame,
           fanout: int = FANOUT) -> DataFrame:
    """``leaves`` (with ``tree`` and ``index``) with a ``path`` column: the digests
    left and right of the leaf and of each node above it, lowest first."""
    alone = tops.where("height = 0").select("tree", "path")
    single = leaves.join(alone, "tree")
    if not levels:
        return single
    above = _paths(levels, tops, fanout).withColumnRenamed("index", "_parent")
    parent = (F.col("index") / fanout).cast("long")
    path = F.concat(F.array(_beside(F.col("run"), F.col("index") % fanout)), "path")
    return (leaves.withColumn("_parent", parent).join(above, ["tree", "_parent"])
            .withColumn("path", path).drop("_parent", "run").unionByName(single))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]), 256))


def manifest(rows: DataFrame, digest: Column, found_digest: Column, source_col: str = "source",
             id_col: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for
    every row.

    ``digest`` is a row's digest as recorded and ``found_digest`` as met later.
    ``proof_sha256`` is the digest of all siblings, level by level, and
    ``folded_root`` the root that follows from the found digest and the recorded
    siblings; ``verified`` tells whether it is the recorded root.

    Leaves are ordered by id within a source, NULL first and equal ids by digest;
    sources are ordered bytewise, NULL first.  Repeated rows are leaves of their
    own.  An empty table has no rows and no root.
    """
    leaves = materialize(rows.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                     digest.alias("hash"), found_digest.alias("found")))
    placed = materialize(global_row_number(
        leaves, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
                 F.col("hash").asc(), F.col("found").asc()], "_place"))
    # Trees are numbered in the order of their sources.
    sources = global_row_number(placed.groupBy("source").agg(F.min("_place").alias("_first")),
                                [F.col("_first").asc()], "tree")
    sources = materialize(sources.select(F.col("source").alias("_source"), "_first", "tree"))
    placed = materialize(
        placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .select("tree", (F.col("_place") - F.col("_first")).alias("index"), "doc_id", "hash", "found"))

    levels, subroots = build_trees(placed.select("tree", "index", "hash"), fanout)
    top = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("index"),
                          "hash", F.col("tree").alias("below"), "height")
    top_levels, root = build_trees(top.select("tree", "index", "hash"), fanout)
    none = F.array().cast("array<struct<left:string,right:string>>")
    whole = root.first()
    tops = materialize(
        proofs(top, top_levels, root.select("tree", "height", none.alias("path")), fanout)
        .select(F.col("below").alias("tree"), "height", "path", F.col("hash").alias("subroot"),
                F.lit(whole and whole["hash"]).cast("string").alias("root")))
    proved = proofs(placed, levels, tops.select("tree", "height", "path"), fanout)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return (proved.join(tops.select("tree", "subroot", "root"), "tree")
            .select("doc_id", F.col("hash").alias("leaf"), "subroot", "root",
                    F.sha2(siblings, 256).alias("proof_sha256"),
                    fold(F.col("found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))

"""The dataset manifest against trees built in plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quaystone.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes, fanout):
    """The root of a list of digests and, for each, its siblings per level."""
    beside = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, held = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for k in range(len(run)):
                for i in under[start + k]:
                    beside[i].append((run[:k], run[k + 1:]))
            parents.append(digest(*run))
            held.append([i for group in under[start:start + fanout] for i in group])
        nodes, under = parents, held
    return nodes[0], beside


def expected(rows, fanout):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source),
                     key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3])))
        trees.append((own, *grow([leaf(r[:3]) for r in own], fanout)))
    root, above = grow([t[1] for t in trees], fanout)
    for (own, subroot, beside), up in zip(trees, above):
        for row, siblings in zip(own, beside):
            node = leaf((row[0], row[1], row[3]))
            for left, right in siblings + up:
                node = digest(*left, node, *right)
            proof = digest(*(h for left, right in siblings + up for h in left + right))
            yield row[0], leaf(row[:3]), subroot, root, proof, node, node == root


@pytest.mark.parametrize("fanout", [2, 4, 16])
def test_equals_trees_in_plain_python(spark, fanout):
    sizes = {"hot": 300, "b": 17, "ä": 16, "c": 1, None: 3, "": 2, **{f"s{i}": 1 for i in range(20)}}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 7
            text = None if n % 11 == 0 else f"Text É {n}"
            rows.append((n % 1009, source, text, text and (text.lower() if n % 5 == 0 else text)))
    rows += [(None, "b", "x", "x"), (None, "b", None, "X"), rows[5], rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, found string")
    df = df.withColumns({"tree": F.lit("t"), "index": F.lit(1), "hash": F.lit("h")})
    got = manifest.manifest(df, manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("text")]),
                            manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("found")]),
                            fanout=fanout)
    assert Counter(map(tuple, got.collect())) == Counter(expected(rows, fanout))


def test_one_row_and_none(spark):
    columns = [F.col("doc_id"), F.col("text")]
    df = spark.createDataFrame([(1, "s", "a")], "doc_id long, source string, text string")
    (row,) = manifest.manifest(df, manifest.row_digest(columns), manifest.row_digest(columns)).collect()
    assert row.leaf == row.subroot == row.root == digest("1:1", "1:a")
    assert row.proof_sha256 == digest() and row.verified
    none = df.where("doc_id > 1")
    assert manifest.manifest(none, manifest.row_digest(columns), manifest.row_digest(columns)).collect() == []

"""The n-gram similarity join against all pairs of small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from quaystone.llm import shingle_join


def shingles(text, width=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def similar(a, b, percent=90):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def edited(rng, text, changes):
    found = text.split()
    for _ in range(changes):
        found[rng.randrange(len(found))] = f"new{rng.randint(0, 99)}"
    return " ".join(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randint(0, 4000)}" for _ in range(n))
    passage = prose(60)
    base = [prose(n) for n in (9, 12, 20, 21, 40, 90, 200, 450)]
    near = [edited(rng, b, rng.randint(0, 1 + len(b) // 400)) for b in base for _ in range(12)]
    longer = [b + " " + prose(len(b.split()) // 12) for b in base]
    hot = [edited(rng, base[5], 1) for _ in range(60)]
    return [None, "", " \n\t", "one", "One", "two words", "two  WORDS", "a b c", "a b c a b c", "é É ü",
            prose(30_000), *base, *near, *longer, *hot, *([base[3]] * 20),
            *(passage + " " + prose(30) for _ in range(15))]


@pytest.mark.parametrize("percent", [60, 80, 90, 97])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for _ in range(3_000):
        size = int(rng.integers(1, 300))
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64) << np.uint64(1))
        keep = a[rng.random(len(a)) > rng.random() * 0.3]
        b = np.unique(np.r_[keep, rng.integers(0, 1 << 63, int(rng.integers(0, 4)), np.uint64)])
        both = len(np.intersect1d(a, b))
        if len(b) and 100 * both >= percent * (len(a) + len(b) - both) and a.tobytes() != b.tobytes():
            assert np.intersect1d(shingle_join.fragment_keys(a, percent),
                                  shingle_join.fragment_keys(b, percent)).size


def test_overlaps_add_up_over_fragments():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 400, 150).astype(np.uint64)) for _ in range(9)]
    want = [[len(np.intersect1d(a, b)) if i != j else None for j, b in enumerate(sets)]
            for i, a in enumerate(sets)]
    got = shingle_join.overlaps(sets, counted=16)
    assert all(got[i][j] == want[i][j] for i in range(9) for j in range(9) if i != j)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(None, text), (7, text + " more"), (7, text + " more"), (9, text), (None, None), (3, None),
            (None, "alone"), (4, text + " and more")]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(
        [(None, 48, 4), (7, 49, 4), (7, 49, 4), (9, 48, 4), (None, 0, None), (3, 0, 3), (None, 1, None),
         (4, 50, 4)])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_documents(empty).collect() == []

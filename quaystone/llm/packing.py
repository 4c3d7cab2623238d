"""Packing documents into token sequences of fixed length.

Each document is cut into pieces of at most one sequence.  How many pieces of
each length there are is a table of bounded size, and that table alone decides
the packing: starting from the longest pieces, single lengths, pairs and
triples whose sum exactly fills the gap are looked up and used as often as
there are pieces for them.  What remains is placed by best fit.  Exact fills can
use up the short pieces that would have closed its gaps, so as many of them are
kept as the whole packing gains from.
The plan says which combination of lengths is used how often; each piece finds
its place in it by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import materialize, read_table
from quaystone.llm.tokens import default_path, tokenizer_cache

SEQUENCE_TOKENS = 1024
END_ID = 2

# Shares of the exact fills that are tried for a plan.
STEPS = 16

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long")


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut so that all
    pieces but the first have ``size`` ids.  ``number`` counts the pieces of
    one length within the task that made them, ``part``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = tokenizer_cache(tokenizer), TaskContext.get().partitionId()
        end, made = int(end_id).to_bytes(4, "little"), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                first = (total - 1) % size + 1
                for piece, stop in enumerate(range(first, total + 1, size)):
                    start = max(0, stop - size) if piece else 0
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]),
                                 part, made[length]))
                    made[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [c.split()[0] for c in PIECES.split(", ")]
    types = [pa.int32() if c.endswith("int") else pa.int64() for c in PIECES.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def _pair(left: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """One or two available lengths of at most ``most`` that sum to ``gap``."""
    if gap <= most and left[gap]:
        return (gap,)
    long = np.arange(min(gap - 1, most), (gap - 1) // 2, -1)
    fits = (left[long] > 0) & (left[gap - long] > np.where(2 * long == gap, 1, 0))
    return (int(long[fits.argmax()]), gap - int(long[fits.argmax()])) if fits.any() else None


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Up to three available lengths that sum to ``gap``, few and long ones
    first; ``left`` counts the pieces of each length."""
    if gap == 0:
        return ()
    if found := _pair(left, gap, gap):
        return found
    for long in range(gap - 2, (gap + 2) // 3 - 1, -1):
        if left[long]:
            left[long] -= 1
            found = _pair(left, gap - long, long)
            left[long] += 1
            if found:
                return (long, *found)
    return None


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations for the pieces in ``left``: longest first, each into the fullest
    sequence that still has room."""
    room: dict[int, Counter] = defaultdict(Counter)  # combinations by the room left in them
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            gap = next((g for g in range(length, size) if room.get(g)), None)
            if gap is None:
                fit = min(size // length, count)
                combination, times = (length,) * fit, count // fit
                count -= fit * times
            else:
                combination, most = room[gap].popitem()
                times = min(most, count)
                if most > times:
                    room[gap][combination] += most - times
                combination, count = (*combination, length), count - times
            room[size - sum(combination)][combination] += times
    return [item for same in room.values() for item in same.items()]


def _exact(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations that fill a sequence exactly, longest pieces first; takes their
    pieces out of ``left``."""
    used = []
    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1
            found = exact_fill(left, size - length)
            left[length] += 1
            if found is None:
                break
            need = Counter((length, *found))
            times = min(int(left[x]) // n for x, n in need.items())
            for x, n in need.items():
                left[x] -= n * times
            used.append(((length, *found), times))
    return used


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths with the number of sequences for each; together
    they use every piece counted in ``counts`` once.

    Exact fills of few and long pieces come first, since others can do without
    those.  The last ones are given up for best fit, step by step, and the plan
    with the fewest sequences is taken; of equal ones that with most exact fills.
    Giving up all of them is plain best fit, so no plan is worse than that.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    exact = sorted(_exact(left, size), key=lambda e: (len(e[0]), -min(e[0])))
    best, fewest = [], None
    for step in range(STEPS, -1, -1):
        kept = len(exact) * step // STEPS
        for lengths, times in exact[kept:]:
            for length in lengths:
                left[length] += times
        exact = exact[:kept]
        made = exact + _best_fit(left, size)
        sequences = sum(times for _, times in made)
        if fewest is None or sequences < fewest:
            best, fewest = made, sequences
    return best


def places(combinations: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, runs of piece numbers with their sequences and offset:
    ``(length, first_number, end_number, first_sequence, offset)``."""
    out, sequence, taken = [], 0, Counter()
    for lengths, times in combinations:
        offset = 0
        for length in lengths:
            out.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return out


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its place: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    NULL and empty texts are one piece that holds the end id.  Repeated rows are
    packed as often as they come, and a NULL id is carried along.  Other columns
    of ``docs`` are ignored.
    """
    pieces = materialize(token_pieces(docs, tokenizer, size, end_id))
    # At most one row per length, whatever the number of documents.
    by_task = materialize(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    runs = docs.sparkSession.createDataFrame(
        places(plan(counts, size)),
        "run_length long, first_number long, end_number long, first_sequence long, offset long")
    numbered = pieces.join(firsts, ["part", "length"]).withColumn("at", F.col("first") + F.col("number"))
    return (numbered.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                          & (F.col("at") >= F.col("first_number")) & (F.col("at") < F.col("end_number")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("at") - F.col("first_number")).alias("sequence_id"),
                    "offset"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 1,024 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), default_path("byte_bpe_50k.json"))

"""Joins: size-checked broadcast, star join, interval joins, forward as-of.

Broadcast is used only behind a measured bound; beyond it the join is left
to Spark's shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.operators.ranking import running_min

# Bounds under which a join side is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        else:
            parts.append(F.lit(16))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def _probe(df: DataFrame, tag: int) -> DataFrame:
    return (df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b"))
            .select(F.lit(tag).alias("side"), "n", "b"))


# Measured sides, keyed by plan and by the exact (immutable) input files, so
# the same file-backed side is measured once per session; rewritten or added
# files change the key and are measured again.
_measured: dict[tuple, tuple[int, int]] = {}


def _measure_key(df: DataFrame) -> tuple | None:
    files = df.inputFiles()
    if not files:
        return None
    return (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(files)))


def broadcast_sides_if_small(*sides: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                             max_bytes: int = BROADCAST_MAX_BYTES) -> list[DataFrame]:
    """Each side wrapped in ``F.broadcast`` when it has at most ``max_rows``
    rows and about ``max_bytes`` bytes, else returned unchanged.

    Unmeasured sides are counted together by one job, in parallel and over
    their projected columns only; beyond the bound the join is a shuffle join.
    """
    keys = [_measure_key(side) for side in sides]
    todo = [i for i, k in enumerate(keys) if k is None or k not in _measured]
    sizes = {i: _measured[k] for i, k in enumerate(keys) if k is not None and k in _measured}
    if todo:
        probes = _probe(sides[todo[0]], todo[0])
        for i in todo[1:]:
            probes = probes.unionByName(_probe(sides[i], i))
        for r in probes.collect():
            sizes[r["side"]] = (r["n"], r["b"] or 0)
            if keys[r["side"]] is not None:
                _measured[keys[r["side"]]] = sizes[r["side"]]
    return [F.broadcast(side) if sizes[i][0] <= max_rows and sizes[i][1] <= max_bytes else side
            for i, side in enumerate(sides)]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when it is within the bounds, else ``df``."""
    return broadcast_sides_if_small(df, max_rows=max_rows, max_bytes=max_bytes)[0]


def star_join(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales joined (inner) to their product and store; sales with a NULL
    or unknown key drop out.  Output: the nine view columns, no foreign keys.
    """
    p, s = broadcast_sides_if_small(products.select("product_id", "name", "category"),
                                    stores.select("store_id", "location", "size", "manager"))
    joined = sales.join(p, "product_id", "inner").join(s, "store_id", "inner")
    return joined.select("transaction_id", "quantity", "unit_price", "timestamp", "name",
                         "category", "location", "size", "manager")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str,
                  right_time: str, lower: dt.timedelta, upper: dt.timedelta,
                  right_key_alias: str | None = None) -> DataFrame:
    """Inner join on ``key`` with ``left_time + lower <= right_time <=
    left_time + upper`` (both bounds included); every matching pair is kept.

    Rows are also matched on a time bucket as wide as the window: each left
    row joins only the right rows of the one or two buckets its window
    covers, so a key with a long history is never compared pair by pair
    across all of it.  Each pair is found in exactly one bucket (the right
    row's).  ``right_key_alias`` keeps the right key as its own column.
    """
    width = int((upper - lower).total_seconds()) or 1
    lo_s, hi_s = int(lower.total_seconds()), int(upper.total_seconds())
    lt, rt = F.col(f"`{left_time}`"), F.col(f"`{right_time}`")
    l_epoch = F.unix_seconds(lt)
    first = F.floor((l_epoch + lo_s) / width)
    last = F.floor((l_epoch + hi_s) / width)
    l = left.withColumn("_bucket", F.explode(F.sequence(first, last)))
    r = right.withColumnRenamed(key, "_rkey").withColumn(
        "_bucket", F.floor(F.unix_seconds(rt) / width))
    cond = ((F.col(f"`{key}`") == F.col("_rkey")) & (l["_bucket"] == r["_bucket"])
            & (rt >= lt + F.lit(lower)) & (rt <= lt + F.lit(upper)))
    out = l.join(r, cond, "inner").drop(l["_bucket"]).drop(r["_bucket"])
    if right_key_alias:
        return out.withColumnRenamed("_rkey", right_key_alias)
    return out.drop("_rkey")


def with_follow_ups(events: DataFrame, candidates: DataFrame, key: str, event_time: str,
                    candidate_time: str, window: dt.timedelta, flags: dict[str, Column]) -> DataFrame:
    """Add a boolean per ``flags`` item (name -> condition on candidates): whether
    such a candidate has the event's ``key`` and lies from the event's time to
    ``window`` later, both bounds included.  A NULL key or time gives false.

    Time is cut into slots as wide as the window.  An event's window ends inside
    the next slot, so the latest candidate of its own slot and the earliest of
    the next decide.  Candidates shrink to these two times per key and slot
    before the join, which meets each event once: no pairs are formed.
    """
    width = int(window.total_seconds() * 1_000_000)
    et, ct = F.col(f"`{event_time}`"), F.col(f"`{candidate_time}`")
    slot = F.floor(F.unix_micros(ct) / width)
    times = (candidates.where(F.col(f"`{key}`").isNotNull() & ct.isNotNull())
             .select(F.col(f"`{key}`").alias("_fkey"), ct.alias("_time"),
                     *[cond.alias(f"_if_{name}") for name, cond in flags.items()],
                     F.explode(F.array(slot, slot - 1)).alias("_fslot"), slot.alias("_own")))
    same = F.col("_fslot") == F.col("_own")
    bounds = times.groupBy("_fkey", "_fslot").agg(
        *[F.max(F.when(same & F.col(f"_if_{n}"), F.col("_time"))).alias(f"_latest_{n}") for n in flags],
        *[F.min(F.when(~same & F.col(f"_if_{n}"), F.col("_time"))).alias(f"_next_{n}") for n in flags])
    out = events.withColumn("_slot", F.floor(F.unix_micros(et) / width)).join(
        bounds, (F.col(f"`{key}`") == F.col("_fkey")) & (F.col("_slot") == F.col("_fslot")), "left")
    found = {n: F.coalesce(F.col(f"_latest_{n}") >= et, F.lit(False))
             | F.coalesce(F.col(f"_next_{n}") <= et + F.lit(window), F.lit(False)) for n in flags}
    return out.select(*[events[f"`{c}`"] for c in events.columns],
                      *[cond.alias(n) for n, cond in found.items()])


def join_after(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
               right_key_alias: str) -> DataFrame:
    """Inner join on ``key`` with ``right_time >= left_time`` and no upper
    bound, keeping the right key as ``right_key_alias``."""
    r = right.withColumnRenamed(key, right_key_alias)
    cond = ((left[key] == r[right_key_alias]) & (r[right_time] >= left[left_time]))
    return left.join(r, cond, "inner")


def first_at_or_after(events: DataFrame, candidates: DataFrame, key: str, event_time: str,
                      candidate_time: str, values: dict[str, Column]) -> DataFrame:
    """Forward as-of: for each event, aggregates of the candidates with the
    same ``key`` at or after its time.

    ``values`` maps output names to expressions over ``candidate_time``
    and other candidate columns, each reduced with ``min`` over the
    candidates from the event onward (e.g. the earliest later time).  The two
    sides are stacked and scanned in descending time per key with a running
    minimum that splits a long key over several tasks; no pairs are formed.
    """
    ev = events.select("*", F.col(f"`{event_time}`").alias("_t"), F.lit(0).alias("_kind"))
    cand = candidates.select(F.col(f"`{key}`"), F.col(f"`{candidate_time}`").alias("_t"),
                             F.lit(1).alias("_kind"),
                             *[expr.alias(f"_v_{name}") for name, expr in values.items()])
    ev_side = ev.select("*", *[F.lit(None).cast(cand.schema[f"_v_{n}"].dataType).alias(f"_v_{n}")
                               for n in values])
    out = ev_side.unionByName(cand, allowMissingColumns=True)
    # Descending time, candidates before events at the same instant, so the
    # running minimum at an event covers exactly the candidates at or after it.
    order = [F.col("_t").desc(), F.col("_kind").desc()]
    out = running_min(out, key, order, {name: f"_v_{name}" for name in values})
    out = out.where(F.col("_kind") == 0)
    return out.drop("_t", "_kind", *[f"_v_{n}" for n in values])

"""Data-quality checks.  Each returns the violations as a DataFrame, so an
empty result is a pass.

Grouped checks treat NULL as a group of its own.  Checks that compare two
tables stack both sides with a tag and aggregate once, instead of joining
per-side aggregates, so each needs a single shuffle and partial
aggregation absorbs hot groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystone.functions.time import time_literal
from quaystone.operators.ranking import previous_value, running_min


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _grouped_counts(left: DataFrame, right: DataFrame, group_by: Sequence[str],
                    left_name: str, right_name: str) -> DataFrame:
    tagged = (left.select(*[_q(c) for c in group_by], F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*[_q(c) for c in group_by], F.lit(0).alias("_l"),
                                        F.lit(1).alias("_r"))))
    return tagged.groupBy(*[_q(c) for c in group_by]).agg(
        F.sum("_l").cast("bigint").alias(left_name), F.sum("_r").cast("bigint").alias(right_name))


def check_recency(df: DataFrame, field: str, as_of: dt.datetime | str, interval: dt.timedelta,
                  group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose newest ``field`` is before ``as_of - interval``, or
    that have no value; ``group_by`` columns then ``newest``.  An empty table
    yields nothing."""
    newest = df.groupBy(*[_q(c) for c in group_by]).agg(F.max(_q(field)).alias("newest"))
    cutoff = time_literal(as_of) - F.lit(interval)
    return newest.where(F.col("newest").isNull() | (F.col("newest") < cutoff))


def check_equal_rowcount(df: DataFrame, other: DataFrame, group_by: Sequence[str],
                         names: tuple[str, str] = ("rows", "compare_rows")) -> DataFrame:
    """Groups whose row counts differ, with both counts and the difference."""
    counts = _grouped_counts(df, other, group_by, *names)
    return (counts.where(F.col(names[0]) != F.col(names[1]))
            .withColumn("difference", F.col(names[0]) - F.col(names[1])))


def check_fewer_rows(df: DataFrame, other: DataFrame, group_by: Sequence[str],
                     names: tuple[str, str] = ("rows", "compare_rows")) -> DataFrame:
    """Groups where ``df`` does not have strictly fewer rows than ``other``."""
    counts = _grouped_counts(df, other, group_by, *names)
    return counts.where(F.col(names[0]) >= F.col(names[1]))


def check_equality(df: DataFrame, other: DataFrame, columns: Sequence[str],
                   names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Distinct rows (on ``columns``, NULLs equal) present on one side only,
    with ``side`` naming it."""
    tagged = (df.select(*[_q(c) for c in columns], F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(other.select(*[_q(c) for c in columns], F.lit(0).alias("_l"),
                                        F.lit(1).alias("_r"))))
    sides = tagged.groupBy(*[_q(c) for c in columns]).agg(F.max("_l").alias("_l"),
                                                          F.max("_r").alias("_r"))
    return (sides.where(F.col("_l") != F.col("_r"))
            .select(*[_q(c) for c in columns],
                    F.when(F.col("_l") == 1, F.lit(names[0])).otherwise(F.lit(names[1]))
                    .alias("side")))


def row_differences(df: DataFrame, other: DataFrame, buckets: int = 4_096) -> DataFrame:
    """Rows that ``df`` holds more (``surplus`` above 0) or less often than ``other``,
    repeats counted; none if both hold the same rows in any order.

    First both tables are summed up, where they are, into a few checksums for each
    hash bucket.  Only rows of buckets whose checksums differ are shuffled and
    compared, so equal tables cost a scan each.
    """
    names = [_q(c) for c in other.columns]
    bucket = F.pmod(F.xxhash64(*names), F.lit(buckets))
    halves = [half for seed in (0, 1) for h in [F.xxhash64(*names, F.lit(seed))]
              for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]

    def checksums(side: DataFrame, sign: int) -> DataFrame:
        return side.groupBy(bucket.alias("bucket")).agg(
            F.sum(F.lit(sign)).alias("s"), *[(F.sum(h) * sign).alias(f"s{i}") for i, h in enumerate(halves)])

    sums = ["s", *[f"s{i}" for i in range(len(halves))]]
    unequal = (checksums(df, 1).union(checksums(other, -1)).groupBy("bucket")
               .agg(*[F.sum(s).alias(s) for s in sums]).where(" OR ".join(f"{s} != 0" for s in sums)))
    differing = [r[0] for r in unequal.select("bucket").collect()]  # at most one number per bucket
    both = df.select(*names, F.lit(1).alias("_n")).unionByName(other.select(*names, F.lit(-1).alias("_n")))
    return (both.where(bucket.isin(differing) if differing else F.lit(False)).groupBy(*names)
            .agg(F.sum("_n").alias("surplus")).where("surplus != 0"))


def check_expression(df: DataFrame, expression: Column | str, where: Column | str | None = None
                     ) -> DataFrame:
    """Rows (optionally only those matching ``where``) where the predicate
    is not true."""
    pred = F.expr(expression) if isinstance(expression, str) else expression
    src = df if where is None else df.where(where)
    return src.where(~F.coalesce(pred, F.lit(False)))


def check_at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups with no non-NULL ``column`` value, with their row count."""
    g = df.groupBy(*[_q(c) for c in group_by]).agg(F.count(_q(column)).alias("_n"),
                                                    F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("_n") == 0).drop("_n")


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL ``column`` values are all one value, with it.

    min == max on partial aggregates, rather than a distinct count."""
    g = df.groupBy(*[_q(c) for c in group_by]).agg(F.min(_q(column)).alias("_lo"),
                                                    F.max(_q(column)).alias("_hi"))
    return (g.where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
            .withColumnRenamed("_lo", column).drop("_hi"))


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose ``column`` is '' (after trimming, by default)."""
    c = F.trim(_q(column)) if trim_whitespace else _q(column)
    return df.where(c == F.lit(""))


def check_cardinality(df: DataFrame, column: str, other: DataFrame, other_column: str,
                      names: tuple[str, str] = ("rows", "compare_rows")) -> DataFrame:
    """Values whose row counts differ between ``df.column`` and
    ``other.other_column`` (0 for a missing side); NULLs are not values."""
    left = df.select(_q(column).alias("value")).where(F.col("value").isNotNull())
    right = other.select(_q(other_column).alias("value")).where(F.col("value").isNotNull())
    counts = _grouped_counts(left, right, ["value"], *names)
    return counts.where(F.col(names[0]) != F.col(names[1])).withColumnRenamed("value", column)


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                              group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL ``column`` values is outside
    [at_least, at_most], with ``share``."""
    g = df.groupBy(*[_q(c) for c in group_by]).agg(
        (F.count(_q(column)) / F.count(F.lit(1))).cast("double").alias("share"))
    return g.where((F.col("share") < at_least) | (F.col("share") > at_most))


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Forbidden values present, as ``value, n``."""
    return (df.where(_q(column).isin(list(values)))
            .groupBy(_q(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def check_relationships(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition: Column | str | None = None,
                        to_condition: Column | str | None = None) -> DataFrame:
    """Distinct non-NULL ``column`` values with no equal ``to.field``, as
    ``column, n`` (rows holding each).  Pre-aggregated before the anti join."""
    src = df if from_condition is None else df.where(from_condition)
    parent = to if to_condition is None else to.where(to_condition)
    counts = (src.where(_q(column).isNotNull())
              .groupBy(_q(column)).agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(_q(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return counts.join(keys, counts[column] == keys["_k"], "left_anti")


def check_exclusive_ranges(df: DataFrame, lower_bound_column: str, partition_by: Sequence[str],
                           upper_bound_column: str | None = None, gaps: str = "allowed",
                           zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that overlap within a partition.

    Without ``upper_bound_column`` (versioned rows), a row's range runs from its
    value to the next greater value of its partition, so rows sharing a value
    overlap: those values are returned as ``partition_by, lower, upper, rows``.

    With ``upper_bound_column`` each row is its own range.  Rows that break a rule
    are returned as ``partition_by, lower, upper, covered_to, problem``, where
    ``covered_to`` is the greatest upper bound of the ranges that begin before:

    * ``bounds``: a NULL bound, or a range that ends before it begins (or where it
      begins, unless ``zero_length_range_allowed``);
    * ``overlap``: it begins before ``covered_to``, however far back that range
      began (with ``gaps="required"`` also exactly there);
    * ``gap``: it begins after ``covered_to`` although ``gaps="not_allowed"``.

    In both forms a partition with very many ranges is split over several tasks.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    parts = [_q(c) for c in partition_by]
    key = F.struct(F.lit(0).alias("_"), *parts).alias("_key")
    back = [F.col("_key")[c].alias(c) for c in partition_by]
    if upper_bound_column is None:
        values = (df.where(_q(lower_bound_column).isNotNull())
                  .groupBy(key, _q(lower_bound_column).alias("lower"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        # The next greater value is a running minimum in descending order.
        ranged = running_min(values, "_key", [F.col("lower").desc()], {"upper": "lower"},
                             include_current=False)
        return ranged.where(F.col("rows") > 1).select(*back, "lower", "upper", "rows")
    lower, upper, covered = F.col("lower"), F.col("upper"), F.col("covered_to")
    ranges = df.select(key, _q(lower_bound_column).alias("lower"), _q(upper_bound_column).alias("upper"))
    swept = running_min(ranges, "_key", [lower, upper], {"covered_to": "upper"},
                        include_current=False, largest=True)
    whole = (lower <= upper) if zero_length_range_allowed else (lower < upper)
    problem = (F.when(~F.coalesce(whole, F.lit(False)), "bounds")
               .when((lower <= covered) if gaps == "required" else (lower < covered), "overlap"))
    if gaps == "not_allowed":
        problem = problem.when(lower > covered, "gap")
    return (swept.withColumn("problem", problem).where("problem IS NOT NULL")
            .select(*back, "lower", "upper", "covered_to", "problem"))


# Whole steps of time as consecutive numbers.
STEP_NUMBERS = {
    "month": lambda t: F.year(t) * 12 + F.month(t) - 1,
    "day": lambda t: F.unix_date(F.to_date(t)),
    "hour": lambda t: F.floor(F.unix_timestamp(t) / 3600),
}


def sequence_gaps(df: DataFrame, column: str, group_by: Sequence[str] = (),
                  step: str | None = None) -> DataFrame:
    """Numbers missing between the smallest and the greatest of each group, as
    ``group_by, first_missing, last_missing, missing``: one row per unbroken run.

    ``column`` holds whole numbers, or times when ``step`` is ``month``, ``day`` or
    ``hour``; times are then numbered by ``STEP_NUMBERS``.  NULLs are ignored, order
    and repeats change nothing, and a NULL group is a group of its own.

    One aggregation marks the values present in one bit each, 64 neighbours a row, so
    a feed with few gaps shrinks before it is shuffled.  These rows are put in order
    over as many tasks as they need, even when one group holds most of them.
    """
    value = (STEP_NUMBERS[step](_q(column)) if step else _q(column)).cast("bigint")
    key = F.struct(F.lit(0).alias("_"), *[_q(c) for c in group_by])
    blocks = (df.select(key.alias("_key"), value.alias("_at")).where("_at IS NOT NULL")
              .groupBy("_key", F.shiftright("_at", 6).alias("_block"))
              .agg(F.expr("bit_or(shiftleft(1L, CAST(_at & 63 AS INT)))").alias("_held"),
                   F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    ordered = running_min(blocks, "_key", [F.col("_block")], {"_before": "_last"},
                          include_current=False, largest=True)
    held = F.filter(F.sequence("_first", "_last"), lambda at: F.getbit("_held", at.bitwiseAND(F.lit(63)).cast("int")) == 1)
    steps = F.zip_with(F.concat(F.array("_before"), held), held,
                       lambda last, at: F.struct(last.alias("last"), at.alias("next")))
    return (ordered.where("_first - _before > 1 OR bit_count(_held) <= _last - _first")
            .select("_key", F.explode(F.filter(steps, lambda s: s["next"] - s["last"] > 1)).alias("_gap"))
            .select(*[F.col("_key")[c].alias(c) for c in group_by],
                    (F.col("_gap.last") + 1).alias("first_missing"), (F.col("_gap.next") - 1).alias("last_missing"),
                    (F.col("_gap.next") - F.col("_gap.last") - 1).alias("missing")))


def check_sequential_integers(values: DataFrame, column: str, interval: int = 1) -> DataFrame:
    """Distinct integer values whose predecessor is not ``value - interval``,
    as ``value, previous``; the smallest value passes.

    For steps of one, a single aggregation finds the edges of each unbroken run:
    its first value, and the place after its last.  Only edges are then put in
    order, where the edge before a first value ends the run before it.
    """
    value = _q(column).cast("bigint")
    if interval != 1:
        distinct = values.select(value.alias("value")).where(F.col("value").isNotNull()).distinct()
        return previous_value(distinct, "value", "previous").where(
            F.col("previous") != F.col("value") - F.lit(interval))
    marks = values.select(F.explode(F.array(
        F.struct(value.alias("at"), F.lit(True).alias("held")),
        F.struct(F.try_add(value, F.lit(1)).alias("at"), F.lit(False).alias("held")))).alias("m"))
    edges = (marks.where(F.col("m.at").isNotNull()).groupBy(F.col("m.at").alias("at"))
             .agg(F.bool_or("m.held").alias("first"), F.bool_and("m.held").alias("_only_held"))
             .where(F.col("first") == F.col("_only_held")))
    return previous_value(edges, "at", "_before").where(F.col("first") & F.col("_before").isNotNull()).select(
        F.col("at").alias("value"), (F.col("_before") - 1).alias("previous"))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations (NULLs as values) held by more than one row, with ``n``."""
    return (df.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside the bounds."""
    c = _q(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.where(c.isNotNull() & bad)

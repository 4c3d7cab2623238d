"""Many data checks on one table in one pass.

A check alone scans its table and groups it.  Checks on the same groups can share
both: each states what to measure in a group and how many violations follow, and the
suite takes all measures in one aggregation.  The counts equal the number of rows
that the single checks (``operators.quality``) return.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystone.functions.time import time_literal


class Check(NamedTuple):
    """``measures`` are aggregates over the rows of a group; ``violations`` turns
    them into the number of violations in the group."""
    name: str
    measures: tuple[Column, ...]
    violations: Callable[..., Column]


def _one_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def rows_breaking(name: str, rule: Column) -> Check:
    """Rows for which ``rule`` is false; NULL is no violation."""
    return Check(name, (F.count_if(~rule),), lambda n: n)


def groups_outdated(name: str, time: str, as_of: dt.datetime | str, interval: dt.timedelta) -> Check:
    """Groups whose newest ``time`` is before ``as_of - interval``, or that have none."""
    cutoff = time_literal(as_of) - F.lit(interval)
    return Check(name, (F.max(time),), lambda newest: _one_if(newest.isNull() | (newest < cutoff)))


def groups_without_value(name: str, column: str) -> Check:
    return Check(name, (F.count(column),), lambda n: _one_if(n == 0))


def groups_of_one_value(name: str, column: str) -> Check:
    return Check(name, (F.min(column), F.max(column)), lambda low, high: _one_if(low == high))


def groups_with_share_outside(name: str, column: str, at_least: float, at_most: float) -> Check:
    """Groups whose share of rows with a ``column`` is outside the bounds."""
    return Check(name, (F.count(column) / F.count(F.lit(1)),),
                 lambda share: _one_if((share < at_least) | (share > at_most)))


def groups_with(name: str, condition: Column) -> Check:
    """Groups in which any row meets ``condition``."""
    return Check(name, (F.max(condition),), _one_if)


def run_suite(df: DataFrame, group_by: Sequence[str], checks: Sequence[Check]) -> DataFrame:
    """``(check_name, violations)`` of every check, from one scan and one aggregation.

    NULL is a group of its own.  An empty table has no violations."""
    measures = [m.alias(f"_{i}_{j}") for i, c in enumerate(checks) for j, m in enumerate(c.measures)]
    found = [c.violations(*[F.col(f"_{i}_{j}") for j in range(len(c.measures))]) for i, c in enumerate(checks)]
    totals = df.groupBy(*group_by).agg(*measures).agg(
        *[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(f"_{i}") for i, v in enumerate(found)])
    rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.col(f"_{i}").alias("violations"))
                     for i, c in enumerate(checks)])
    return totals.select(F.inline(rows))

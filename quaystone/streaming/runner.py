"""Running streaming queries to completion and reading their progress."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Queries started inside split their state into at most ``most`` partitions
    (None: as many as the session shuffles to).

    A query copies the session's settings when it starts and keeps the number in its
    checkpoint, so the session gets its own number back at once.
    """
    width = spark.conf.get(SHUFFLE_PARTITIONS)
    if most is not None:
        spark.conf.set(SHUFFLE_PARTITIONS, str(min(most, int(width))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, width)


def await_all(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for every query, not just the last one started.

    Bounded runs use the ``availableNow`` trigger, so each query stops once
    it has processed what was available.  With ``timeout_s``, all queries share
    one deadline; those still running then (continuous triggers) are stopped
    cleanly.  The first
    query error is raised after all have been waited for.
    """
    errors = []
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    for q in queries:
        try:
            if deadline is None:
                q.awaitTermination()
            elif not q.awaitTermination(max(0.001, deadline - time.monotonic())):
                q.stop()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its
    retained progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else \
                progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else \
                op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total

"""Per-line transforms applied before a typed load.

A transform maps each text line to a JSON line, or to NULL to drop it.  It
is either a Column function (stays in the JVM) or a plain Python function
of one string, which runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_line_transform(fn: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """Wrap ``fn(line) -> line or None`` as a vectorized Column function."""
    @F.pandas_udf(T.StringType())
    def apply(lines: pd.Series) -> pd.Series:
        return lines.map(lambda v: None if v is None else fn(v))

    return apply


def transform_lines(df: DataFrame, transform: Callable[[Column], Column],
                    column: str = "line") -> DataFrame:
    """Replace ``column`` with ``transform(column)`` and drop rows where it
    gives NULL."""
    return (df.withColumn(column, transform(F.col(column)))
            .where(F.col(column).isNotNull()))

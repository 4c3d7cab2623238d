"""Arithmetic that never fails under ANSI mode.

NULL-as-zero sums and differences, division that is NULL on a zero
denominator, equal-width buckets, sale revenue and lenient text -> int.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(*cols: Column | str) -> Column:
    """Sum of the columns with NULL counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(*cols: Column | str) -> Column:
    """Left-to-right difference with NULL counted as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def equal_width_bucket(c: Column | str, low: float, high: float, buckets: int) -> Column:
    """1-based bucket of ``buckets`` equal slices of [low, high).

    0 below ``low``, ``buckets + 1`` at or above ``high``, NULL for NULL.
    """
    return F.width_bucket(_col(c).cast("double"), F.lit(float(low)), F.lit(float(high)),
                          F.lit(buckets))


def line_revenue(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price, widened to bigint first so it cannot overflow."""
    return _col(quantity).cast("bigint") * _col(unit_price).cast("bigint")


def text_to_int(c: Column | str) -> Column:
    """Number text -> int, truncated toward zero.

    Spaces are trimmed; plain and exponent notation are read ('12.5' -> 12,
    '1e3' -> 1000).  The fraction of plain text is cut off as text, however
    long it is.  Anything else, or a value outside int, is NULL.
    """
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
    return (F.when(text.rlike(number + r"\z"), plain)
            .when(text.rlike(number + r"[eE][+-]?[0-9]+\z"),
                  text.try_cast("decimal(38,18)").try_cast("int")))

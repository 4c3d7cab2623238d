"""Calendar parts and names of a timestamp, in the session zone (UTC).

A NULL timestamp gives NULL parts and names: no weekday is guessed for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    """The date of a timestamp."""
    return F.to_date(_col(ts))


def year_of(ts: Column | str) -> Column:
    """The calendar year."""
    return F.year(_col(ts))


def month_of(ts: Column | str) -> Column:
    """The month number, 1-12."""
    return F.month(_col(ts))


def day_of(ts: Column | str) -> Column:
    """The day of the month."""
    return F.dayofmonth(_col(ts))


def month_name(ts: Column | str) -> Column:
    """Full English month name ('January'); ``monthname`` only abbreviates."""
    return F.date_format(_col(ts), "MMMM")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Sunday')."""
    return F.date_format(_col(ts), "EEEE")


def month_name_of_number(m: Column | str) -> Column:
    """Month number 1-12 -> full English month name."""
    return F.date_format(F.make_date(F.lit(2000), _col(m), F.lit(1)), "MMMM")


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """The report's calendar columns of one timestamp, by output name."""
    return {
        "txn_date": calendar_date(ts),
        "year": year_of(ts),
        "month": month_of(ts),
        "month_name": month_name(ts),
        "dow": weekday_name(ts),
    }

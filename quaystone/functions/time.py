"""Time text <-> timestamp conversions.

Records carry zone-less ``yyyy-MM-dd HH:mm:ss`` text read as UTC (the session
zone, see ``quaystone.session.ensure_utc``).  Parsing never fails a job: text
that does not match gives NULL, which keeps ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME = "yyyy-MM-dd HH:mm:ss"
# Texts of that form that a cast reads as the pattern does, several times faster.
PLAIN_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TEXT_TIME_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Date forms accepted on clinical records: ISO date, slashed date, ISO time.
DIAGNOSIS_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyy-MM-dd'T'HH:mm:ss")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str, fmt: str = TEXT_TIME) -> Column:
    """Text -> timestamp with the exact pattern; anything else is NULL."""
    c = _col(c)
    by_pattern = F.try_to_timestamp(c, F.lit(fmt))
    return F.when(c.rlike(PLAIN_TIME), c.try_cast("timestamp")).otherwise(by_pattern) if fmt == TEXT_TIME else by_pattern


def format_time(c: Column | str, fmt: str = TEXT_TIME) -> Column:
    """Timestamp -> text at second precision (or the given pattern)."""
    return F.date_format(_col(c), fmt)


def parse_date_any(c: Column | str, formats: tuple[str, ...] = DIAGNOSIS_DATE_FORMATS) -> Column:
    """Mixed-format date text -> DATE: the first pattern that matches wins.

    Each pattern must match the whole text; NULL when none does.
    """
    c = _col(c)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in formats])


def time_literal(value) -> Column:
    """A timestamp literal read in the session zone.

    Takes text (``yyyy-MM-dd HH:mm:ss[.ffffff]``) or a zone-less datetime;
    going through text keeps the Python process's own zone out of it.
    """
    if not isinstance(value, str):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))

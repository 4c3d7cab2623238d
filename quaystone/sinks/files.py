"""File writers: JSON lines and CSV, plus a database-table replace."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quaystone.functions.time import TEXT_TIME_MICROS


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, one object per row; NULL fields are omitted and binary
    and map columns are written as JSON too."""
    df.write.mode(mode).option("timestampFormat", TEXT_TIME_MICROS).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              timestamp_format: str = TEXT_TIME_MICROS) -> None:
    """CSV with a header.  NULL is an empty field, '' is written quoted,
    fields holding separators, quotes or newlines are quoted, and leading or
    trailing spaces are kept."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", timestamp_format).csv(path))


def write_jdbc_replace(df: DataFrame, url: str, table: str, column_types: str,
                       properties: Mapping[str, str] | None = None) -> None:
    """Replace a database table, creating it with ``column_types`` (e.g.
    ``"name VARCHAR(50), price DECIMAL(5,2)"``) so the declared types take
    effect; tasks insert their partitions in parallel."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("createTableColumnTypes", column_types))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

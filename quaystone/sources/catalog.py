"""Catalog lookups: register table files and find tables by name pattern."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quaystone.operators.relational import union_relations
from quaystone.sources.files import read_table


def register_tables(spark: SparkSession, base_dir: str, names: Sequence[str]) -> list[str]:
    """Expose ``<base_dir>/<name>.parquet`` files as temporary views and
    return the names registered; names without a file are skipped."""
    found = []
    for name in names:
        try:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        found.append(name)
    return found


def _like(pattern: str) -> re.Pattern:
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("".join(out), re.IGNORECASE)


def relations_like(spark: SparkSession, table_pattern: str, exclude: str = "",
                   database: str | None = None) -> list[str]:
    """Names of tables and views matching a SQL LIKE pattern ('%' any run,
    '_' one character), minus those matching ``exclude``, sorted."""
    keep, drop = _like(table_pattern), _like(exclude) if exclude else None
    names = [t.name for t in spark.catalog.listTables(database)]
    return sorted(n for n in names if keep.fullmatch(n) and not (drop and drop.fullmatch(n)))


def relations_by_prefix(spark: SparkSession, prefix: str, exclude: str = "",
                        database: str | None = None) -> list[str]:
    """Names of tables and views starting with ``prefix``."""
    return [n for n in relations_like(spark, "%", exclude, database) if n.startswith(prefix)]


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                     database: str | None = None,
                     source_column_name: str = "_dbt_source_relation") -> DataFrame:
    """Stack every matching table by column name, with a source column."""
    names = relations_like(spark, table_pattern, exclude, database)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    qualified = (lambda n: f"{database}.{n}") if database else (lambda n: n)
    return union_relations({n: spark.table(qualified(n)) for n in names},
                           source_column_name=source_column_name)

"""Catalog tables that are replaced by switching their location.

A replace writes the new contents to a fresh folder and then points the
table at it (``ALTER TABLE ... SET LOCATION``).  Readers see either the old
or the new contents, a failed load leaves the table as it was, and no file
of an earlier load is deleted by the job.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _spark_schema(schema: T.StructType | str) -> T.StructType | str:
    if isinstance(schema, T.StructType):
        return schema
    # CHAR/VARCHAR constrain tables only; a DataFrame holds them as strings.
    return re.sub(r"(?i)\b(var)?char\(\d+\)", "string", schema)


def _ensure_namespace(spark: SparkSession, table: str) -> None:
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")


def _new_location(location_root: str, table: str) -> str:
    return f"{location_root.rstrip('/')}/{table}/load-{uuid.uuid4().hex}"


def _column_names(schema: T.StructType | str) -> list[str]:
    if isinstance(schema, T.StructType):
        return schema.names
    # Split on commas outside parentheses, so DECIMAL(5,2) stays whole.
    return [part.strip().split()[0].strip("`") for part in re.split(r",(?![^()]*\))", schema)]


def _normal_ddl(ddl: str) -> str:
    return re.sub(r"[`\s]", "", ddl).lower()


def _declared(spark: SparkSession, table: str) -> str:
    """The table's columns and declared types, in the form of ``_normal_ddl``."""
    columns = []
    for row in spark.sql(f"DESCRIBE TABLE {table}").collect():
        if not row.col_name or row.col_name.startswith("#"):
            break
        columns.append(f"{row.col_name}{row.data_type}")
    return _normal_ddl(",".join(columns))


def ensure_table(spark: SparkSession, table: str, schema: T.StructType | str,
                 location_root: str) -> None:
    """Create the namespace and the typed table if they are missing.

    ``schema`` may be DDL text to declare types such as ``VARCHAR(50)``.
    A new table starts empty at its own folder under ``location_root``.
    """
    _ensure_namespace(spark, table)
    if spark.catalog.tableExists(table):
        return
    location = _new_location(location_root, table)
    spark.createDataFrame([], _spark_schema(schema)).write.parquet(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet "
              f"LOCATION '{location}'")


def replace_table(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType | str,
                  location_root: str) -> DataFrame:
    """Replace the contents of ``table`` with ``df`` and return the table.

    Creates the namespace and the typed table on first use.  A table declared
    otherwise than ``schema`` is declared anew; its earlier files stay on disk.
    Nothing from earlier loads remains visible.
    """
    _ensure_namespace(spark, table)
    location = _new_location(location_root, table)
    df.select(*[f"`{c}`" for c in _column_names(schema)]).write.parquet(location)
    exists = spark.catalog.tableExists(table)
    if exists and _declared(spark, table) != _normal_ddl(_ddl(schema)):
        # The table is external: dropping its entry removes no file.
        spark.sql(f"DROP TABLE {table}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet "
                  f"LOCATION '{location}'")
    return spark.table(table)


def point_table(spark: SparkSession, table: str, schema: T.StructType | str, location: str,
                nested: bool = False) -> DataFrame:
    """Make ``table`` show the Parquet files at ``location``, which a stream may go
    on filling, and return it; ``nested`` includes files in subfolders."""
    _ensure_namespace(spark, table)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        option = "OPTIONS (recursiveFileLookup 'true') " if nested else ""
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet {option}LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table by column name."""
    columns = spark.table(table).columns
    df.select(*[f"`{c}`" for c in columns]).write.insertInto(table)

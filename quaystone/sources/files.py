"""File and table readers, batch and streaming.

Typed reads take the entity schema so nothing is inferred at scale; Parquet
scans get filter and column pushdown from Catalyst.  A single table file can
be replayed as a stream by pointing the file source at its folder with a
glob, as if the file had just arrived.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.functions.time import TEXT_TIME
from quaystone.operators.joins import broadcast_if_small
from quaystone.session import ensure_checkpoint_dir


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of a Parquet table under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from every record.

    Times stay text (timestamp inference is off), numbers become long or
    double, columns come in name order.
    """
    return (spark.read.option("samplingRatio", 1.0).option("inferTimestamp", False)
            .option("prefersDecimal", False).json(path))


def read_json_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines against a declared schema: a missing field is NULL and an
    unknown field is ignored."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   timestamp_format: str = f"{TEXT_TIME}[.SSSSSS]") -> DataFrame:
    """CSV with a header against a declared schema.  An empty field is
    NULL; quoted fields may span lines."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("timestampFormat", timestamp_format)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").csv(path))


def _is_file(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> bool:
    """Whether ``path`` is one file and not a folder of part files; a missing
    path is an error."""
    files = spark.read.schema(schema).format(fmt).load(path).inputFiles()
    return [posixpath.basename(f) for f in files] == [posixpath.basename(path)]


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of record files (or one file, replayed) as a stream.

    The file source remembers which files it has processed in the query
    checkpoint, so each arrived file is read exactly once across restarts.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema).format(fmt)
    if path.endswith((".parquet", ".json", ".csv")) and _is_file(spark, path, schema, fmt):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    else:
        # Arrivals may land in nested folders; they are records, not partitions.
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def largest_file_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> int:
    """Rows of the largest Parquet file under ``path``; no column is read."""
    files = (spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
             .groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("n")))
    return files.agg(F.max("n")).first()[0] or 0


def number_lines(lines: DataFrame) -> DataFrame:
    """``(path, block_start, line)`` as read -> ``file_name, line_no, line``.

    Line numbers are 1-based positions within each file.  A large file is read in
    splits by several tasks; a line's number is its place in its split plus the lines
    in earlier splits of the file.  The lines are checkpointed once, so that both
    come from the same splits.  A final newline does not add an empty line, and an
    empty file has no lines.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    tagged = lines.withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split; a file has one for every 128 MB or so.
    splits = (tagged.groupBy("path", "block_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    return tagged.join(broadcast_if_small(splits), ["path", "block_start"]).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        (F.col("_at") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"), "line")


def _with_origin(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited text files -> ``file_name, line_no, line``, large files
    read by several tasks."""
    return number_lines(_with_origin(spark.read.text(path, lineSep="\n")))


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving text files in a folder as a stream of ``path, block_start, line``;
    ``number_lines`` numbers the lines of each micro-batch, which holds whole files."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_origin(reader.text(path))

"""Clinical files: keep cancer diagnoses, normalize dates, load patients.

Each arriving file is processed once by a file stream with a checkpoint.
Per micro-batch, lines are parsed as JSON objects, filtered to diagnoses
whose disease ends in 'cancer', their dates normalized, and kept rows are
appended to the patients table under a folder named by the batch id, so a
replayed batch overwrites only its own output.  Rejected lines are written
with their file, line and reason.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone import schemas
from quaystone.functions.text import ends_with_word
from quaystone.functions.time import parse_date_any
from quaystone.operators.lines import transform_lines
from quaystone.operators.messages import is_json_object, json_fields
from quaystone.operators.relational import lookup_enrich
from quaystone.session import ensure_utc, fresh_dir
from quaystone.sinks.streams import append_batches, batch_folder
from quaystone.sinks.tables import point_table
from quaystone.sources.files import (number_lines, read_table, stream_files, stream_text_lines,
                                     table_path)
from quaystone.streaming.runner import await_all

# Every diagnosis kept ends in this word.
KEPT_DISEASE_SUFFIX = "cancer"
UNKNOWN = "Unknown"

# Why a line was not loaded.
UNREADABLE, NOT_KEPT, BAD_DATE = "not a JSON object", "not kept", "unreadable diagnosis_date"
OUTCOME = T.StructType([*schemas.CLINICAL_LINE.fields[:2], T.StructField("reason", T.StringType())])

# Patient rows as stored: a folder per micro-batch, then per file bucket.
FILE_BUCKETS = 64
STORED_PATIENT = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in schemas.PATIENT.fields) + ", batch_id bigint, file_bucket int"


def file_bucket(file_name: str) -> Column:
    """Stable bucket of a file name, 0 .. FILE_BUCKETS - 1."""
    return F.pmod(F.xxhash64(F.col(file_name)), F.lit(FILE_BUCKETS)).cast("int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` -> the record fields plus ``_object``
    (the line is a JSON object, surrounding white space allowed)."""
    text = F.trim(F.col("line"), F.lit(" \t\r\n"))
    rec = json_fields(text, schemas.CLINICAL_RECORD).alias("_r")
    parsed = lines.select("file_name", "line_no", "line", rec,
                          is_json_object(text).alias("_object"))
    return parsed.select("file_name", "line_no", "line", "_object",
                         *[F.col("_r").getField(f).alias(f) for f in schemas.CLINICAL_RECORD.names])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``reason`` (NULL for a kept diagnosis, 'not kept'
    for another disease) and the normalized ``diagnosis_date``."""
    parsed = parse_lines(lines)
    date = parse_date_any("diagnosis_date")
    cancer = F.coalesce(ends_with_word("disease", KEPT_DISEASE_SUFFIX), F.lit(False))
    reason = (F.when(~F.col("_object"), F.lit(UNREADABLE))
              .when(~cancer, F.lit(NOT_KEPT))
              .when(F.col("diagnosis_date").isNotNull() & date.isNull(),
                    F.lit(BAD_DATE)))
    return parsed.withColumn("reason", reason).withColumn("diagnosis_date_value", date)


def _patients(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "patient_id", "hospital_id", "diagnosis_code", "disease",
        F.col("diagnosis_date_value").alias("diagnosis_date"), "treatment", "doctor")


def loaded_diagnoses(lines: DataFrame) -> DataFrame:
    """Batch form of the ingest: the patient rows, each line once."""
    return _patients(classify_lines(lines.dropDuplicates(["file_name", "line_no"])))


def ingest_clinical_files(spark: SparkSession, source: str, table: str, table_root: str,
                          rejects: str, checkpoint: str, trigger: dict | None = None,
                          transform: Callable[[Column], Column] | None = None,
                          text: bool = False, outcomes: str | None = None) -> None:
    """Process each newly arrived file of clinical lines exactly once.

    ``source`` is a folder (or file) of ``file_name, line_no, line`` record
    files, or with ``text`` a folder of plain text files.  ``outcomes`` names a
    folder that keeps what became of every line (see ``load_audit_of``).
    ``transform`` optionally rewrites each line first, or drops it by
    returning NULL (see ``operators.lines``).  Lines delivered twice are
    loaded once: within a batch by a dedup, across batches by an anti join
    with the earlier lines of the same file buckets only.  Loaded rows are
    stored under ``batch_id=<n>/file_bucket=<b>``, so a replayed batch
    overwrites only its own folder and the anti join reads only the buckets
    the batch touches.
    """
    data = _batches(table_root, table)
    lines = stream_text_lines(spark, source) if text else stream_files(spark, source, schemas.CLINICAL_LINE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if text:
            batch = number_lines(batch)
        if transform is not None:
            batch = transform_lines(batch, transform)
        classified = classify_lines(batch.dropDuplicates(["file_name", "line_no"])).persist()
        kept = _patients(classified).withColumn("file_bucket", file_bucket("file_name"))
        if batch_id > 0:
            # At most FILE_BUCKETS values, so the list is small by construction.
            touched = [r[0] for r in kept.select("file_bucket").distinct().collect()]
            earlier = (spark.read.schema(STORED_PATIENT).parquet(data)
                       .where((F.col("batch_id") < batch_id) & F.col("file_bucket").isin(touched))
                       .select("file_name", "line_no"))
            kept = kept.join(earlier, ["file_name", "line_no"], "left_anti")
        # Rebalance by bucket: about one file per bucket, and adaptive
        # execution splits a bucket that holds very many lines.
        (kept.hint("rebalance", "file_bucket").write.mode("overwrite").partitionBy("file_bucket")
         .parquet(batch_folder(data, batch_id)))
        (classified.where(F.col("reason").isNotNull() & (F.col("reason") != NOT_KEPT))
         .select("file_name", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(batch_folder(rejects, batch_id)))
        if outcomes:
            classified.select(*OUTCOME.names).write.mode("overwrite").parquet(
                batch_folder(outcomes, batch_id))
        classified.unpersist()

    await_all([append_batches(lines, checkpoint, write_batch, trigger)])
    point_table(spark, table, schemas.PATIENT, data, nested=True)


def _batches(table_root: str, table: str) -> str:
    return f"{table_root.rstrip('/')}/{table}/batches"


def read_patients(spark: SparkSession, table_root: str, table: str) -> DataFrame:
    """The loaded patient rows of ``table`` under ``table_root``."""
    try:
        return (spark.read.schema(STORED_PATIENT).parquet(_batches(table_root, table))
                .select(*schemas.PATIENT.names))
    except AnalysisException:
        return spark.table(table)


def clinical_file_ingest(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                         table: str = "clinical.patients") -> DataFrame:
    """Ingest the clinical line files as arrivals and return the loaded
    patient rows."""
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "clinical")
    ingest_clinical_files(spark, table_path(tables_dir, "clinical_lines"), table, root,
                          f"{root}/rejects", f"{root}/checkpoint")
    return read_patients(spark, root, table)


def load_audit_of(outcomes: DataFrame) -> DataFrame:
    """Per file: its lines, and how many were unreadable, of another disease, with
    a bad date, or loaded.  Lines delivered twice count once."""
    def lines_with(reason: str) -> Column:
        return F.count_if(F.col("reason") == reason)

    return outcomes.dropDuplicates(["file_name", "line_no"]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), lines_with(UNREADABLE).alias("unreadable"),
        lines_with(NOT_KEPT).alias("passed_over"), lines_with(BAD_DATE).alias("bad_date"),
        F.count_if(F.col("reason").isNull()).alias("loaded"))


def clinical_load_audit(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                        table: str = "clinical.audited_patients") -> DataFrame:
    """Ingest the clinical files and account for every line of each."""
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "clinical_audit")
    ingest_clinical_files(spark, table_path(tables_dir, "clinical_lines"), table, root,
                          f"{root}/rejects", f"{root}/checkpoint", outcomes=f"{root}/outcomes")
    return load_audit_of(spark.read.schema(OUTCOME).parquet(f"{root}/outcomes"))


def diagnosis_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed record (no disease filter, each line once) with the
    lookup's disease, treatment and doctor, 'Unknown' for unknown codes."""
    ensure_utc(spark)
    lines = read_table(spark, tables_dir, "clinical_lines").dropDuplicates(["file_name", "line_no"])
    records = parse_lines(lines).where("_object").select(
        "file_name", "line_no", "patient_id", "diagnosis_code")
    codes = read_table(spark, tables_dir, "diagnosis_codes")
    return lookup_enrich(records, codes, "diagnosis_code",
                         {"lookup_disease": "disease", "lookup_treatment": "treatment",
                          "lookup_doctor": "doctor"}, default=UNKNOWN)


def cancer_cases_by_hospital_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly diagnoses and distinct patients per hospital, over the
    loaded diagnoses with a hospital and a date."""
    ensure_utc(spark)
    loaded = loaded_diagnoses(read_table(spark, tables_dir, "clinical_lines"))
    rows = loaded.where(F.col("hospital_id").isNotNull() & F.col("diagnosis_date").isNotNull())
    return rows.groupBy("hospital_id", F.trunc("diagnosis_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_distinct("patient_id").alias("patients"))

"""Clinical ingest on made-up lines: disease filter, dates, rejects, once-only."""

from __future__ import annotations

import datetime as dt
import json

from quaystone import schemas
from quaystone.plans import clinical


def _line(pid, disease, date="2023-02-03", **extra):
    rec = {"patient_id": pid, "hospital_id": "H1", "diagnosis_code": "X1", "disease": disease,
           "diagnosis_date": date, "treatment": "T", "doctor": "Dr. A"}
    if date is None:
        rec.pop("diagnosis_date")
    rec.update(extra)
    return json.dumps(rec)


# Made-up patient records for the test.
LINES = [
    ("f1.json", 1, _line("p1", "lung CANCER")),
    ("f1.json", 2, _line("p2", "Cancer Screening")),
    ("f1.json", 3, _line("p3", None)),
    ("f1.json", 4, _line("p4", "Skin Cancer", "2023/02/03")),
    ("f1.json", 5, _line("p5", "Bone Cancer", "2023-02-03T00:00:00")),
    ("f1.json", 6, _line("p6", "Oral Cancer", "soon")),
    ("f1.json", 7, '{"patient_id": "p7", "disease": "Lung Can'),
    ("f1.json", 8, ""),
    ("f1.json", 9, "  " + _line("p9", "Liver Cancer", None, extra_field=1) + "  "),
    ("f1.json", 10, _line("p10", "Lung Cancer ")),
    ("f1.json", 1, _line("p1", "lung CANCER")),
]


def test_classification(spark):
    lines = spark.createDataFrame(LINES, schemas.CLINICAL_LINE)
    got = {r.line_no: r for r in clinical.loaded_diagnoses(lines).collect()}
    assert sorted(got) == [1, 4, 5, 9]
    assert {got[n].diagnosis_date for n in (1, 4, 5)} == {dt.date(2023, 2, 3)}
    assert got[9].diagnosis_date is None and got[1].disease == "lung CANCER"


def test_ingest_each_file_once(spark, scratch_dir):
    src = f"{scratch_dir}/arrivals"
    spark.createDataFrame(LINES, schemas.CLINICAL_LINE).coalesce(1).write.parquet(f"{src}/a")
    table = "clinical_test.patients"
    args = (table, f"{scratch_dir}/out", f"{scratch_dir}/rejects", f"{scratch_dir}/ckpt")
    clinical.ingest_clinical_files(spark, src, *args)
    # A second arrival re-delivers line 1 of f1 and adds a new file.
    later = [("f1.json", 1, _line("p1", "lung CANCER")), ("f2.json", 1, _line("q1", "Gastric Cancer"))]
    spark.createDataFrame(later, schemas.CLINICAL_LINE).coalesce(1).write.parquet(f"{src}/b")
    clinical.ingest_clinical_files(spark, src, *args)
    clinical.ingest_clinical_files(spark, src, *args)
    rows = clinical.read_patients(spark, f"{scratch_dir}/out", table).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [
        ("f1.json", 1), ("f1.json", 4), ("f1.json", 5), ("f1.json", 9), ("f2.json", 1)]
    rejects = spark.read.parquet(f"{scratch_dir}/rejects").collect()
    assert sorted((r.line_no, r.reason) for r in rejects) == [
        (6, "unreadable diagnosis_date"), (7, "not a JSON object"), (8, "not a JSON object")]
    assert spark.catalog.tableExists(table)


def test_lookup_defaults(spark, scratch_dir):
    # Made-up lookup rows for the test; one treatment is empty.
    codes = [("X1", "Lung Cancer", "", "Dr. A"), ("X2", "Asthma", "Observation", "Dr. B")]
    spark.createDataFrame(codes, schemas.DIAGNOSIS_CODE).write.parquet(
        f"{scratch_dir}/diagnosis_codes.parquet")
    lines = LINES + [("f3.json", 1, _line("r1", "Asthma", diagnosis_code="X2")),
                     ("f3.json", 2, _line("r2", "Asthma", diagnosis_code=None)),
                     ("f3.json", 3, _line("r3", "Asthma", diagnosis_code="x2"))]
    spark.createDataFrame(lines, schemas.CLINICAL_LINE).write.parquet(
        f"{scratch_dir}/clinical_lines.parquet")
    out = clinical.diagnosis_lookup(spark, scratch_dir).collect()
    rows = {(r.file_name, r.line_no): r for r in out}
    assert len(out) == len(rows) == 11  # every JSON object once, whatever its disease
    assert rows[("f1.json", 1)].lookup_treatment == ""
    assert rows[("f3.json", 1)].lookup_treatment == "Observation"
    for key in (("f3.json", 2), ("f3.json", 3)):
        r = rows[key]
        assert (r.lookup_disease, r.lookup_treatment, r.lookup_doctor) == ("Unknown",) * 3

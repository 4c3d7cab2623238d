"""The report of all data checks finds what each check finds alone."""

from __future__ import annotations

import os

import pytest

from quaystone.plans import quality_checks
from tests.conftest import data_root

CHECKS = [n for n in dir(quality_checks) if n.startswith("check_")]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_equals_single_checks(spark, tables):
    folder = os.path.join(data_root(), tables)
    report = {r.check_name: r for r in quality_checks.data_check_report(spark, folder).collect()}
    alone = {name: getattr(quality_checks, name)(spark, folder).count() for name in CHECKS}
    assert len(alone) == 16 and {n: r.violations for n, r in report.items()} == alone
    assert all(r.passed == (r.violations == 0) for r in report.values())


def test_empty_tables_pass(spark, sf001, scratch_dir):
    for name in ("retail_txns", "stock_moves", "product_dim", "bookings", "payments", "product_changes",
                 "diagnosis_codes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = quality_checks.data_check_report(spark, scratch_dir).collect()
    assert len(rows) == 16 and all(r.passed for r in rows)

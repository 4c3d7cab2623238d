"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os

import pytest

from quaystone.plans import (change_feed, clinical, flights, quality_checks, retail_reports,
                             retail_tables)


def formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BATCH_JOBS = [
    retail_reports.monthly_quantity_change, retail_reports.avg_revenue_by_category,
    retail_reports.revenue_scale_stats, retail_reports.ordered_sales,
    retail_tables.daily_store_quantity, retail_tables.category_quantity_by_store,
    flights.unmatched_bookings, flights.payment_match_rate, flights.bookings_paid_after,
    quality_checks.check_equality, quality_checks.check_sequential,
    clinical.cancer_cases_by_hospital_month, change_feed.deduplicate_latest_change,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_prune_columns_and_broadcast_dimensions(spark, sf001):
    text = formatted(retail_reports.monthly_quantity(spark, sf001))
    assert "BroadcastHashJoin" in text
    # The store dimension scan reads only the join key and the location.
    store_scan = [line for line in text.splitlines() if "ReadSchema" in line and "location" in line]
    assert store_scan and all("manager" not in line for line in store_scan)


def test_filters_reach_the_scan(spark, sf001):
    text = formatted(change_feed.last_update_or_default(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,10017)" in text or \
        "EqualTo(id,10017)" in text.split("PushedFilters")[1]


def test_dedup_is_partial_before_shuffle(spark, sf001):
    text = formatted(change_feed.deduplicate_latest_change(spark, sf001))
    assert "WindowGroupLimit" in text


def test_source_tables_are_only_read(spark, sf001):
    before = sorted(os.listdir(sf001))
    retail_reports.monthly_quantity(spark, sf001).count()
    assert sorted(os.listdir(sf001)) == before

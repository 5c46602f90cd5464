"""Physical-plan checks: Python stays out of the row path, scans are pruned, windows are bounded."""

from __future__ import annotations

import os

import pytest

from refinery.jobs import analytics, medallion, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [
    medallion.drop_null_keys, medallion.quality_flags, medallion.silver_rejected_rows, medallion.fact_transactions,
    medallion.daily_metrics, medallion.entity_lifetime_value, reports.top_sales, reports.product_breakdown,
    analytics.cohort_retention_monthly, analytics.revenue_rollup, analytics.store_top_products,
    analytics.cross_batch_duplicate_sales, analytics.month_close_restatement,
])
def test_no_python_in_row_path(spark, root, job):
    plan = _plan(job(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(analytics.name_variant_groups(spark, root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "receipts" in line]
    assert scans and all("ReadSchema: struct<name:string>" in s for s in scans), scans


def test_key_filter_reaches_the_scan(spark, root):
    plan = _plan(medallion.drop_null_keys(spark, root))
    assert "PushedFilters: [IsNotNull(sale_id), IsNotNull(store_id), IsNotNull(product_id)]" in plan


def test_windows_over_rows_are_partitioned(spark, root):
    plan = _plan(analytics.purchase_gap_stats(spark, root))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("entity_id" in w.split("[", 2)[-1] for w in windows), windows


def test_preview_limits_rows_per_file_before_the_shuffle(spark, root):
    from refinery.jobs import medallion as m

    plan = _plan(m.preview_rows(spark, root))
    assert "WindowGroupLimit" in plan, plan

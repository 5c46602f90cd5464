"""Jobs whose results are approximate, time-stamped or structural, checked on the sample tables."""

from __future__ import annotations

import json
import os

import duckdb
import pandas as pd
import pytest

from refinery.jobs import analytics, medallion, reports, uploads
from refinery.sql import with_shared
from tests.frames import assert_same_rows, duck
from tests.test_operators import _union_find


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_time_stamped_tables_match_reference_values(spark, root):
    summary_sql = with_shared("SELECT * FROM entity_summary")
    expected = duck(summary_sql, root)
    for job in (medallion.entity_summary, medallion.gold_modeling, reports.export_csv):
        df = job(spark, root)
        assert df.select("timestamp").distinct().count() == 1
        assert_same_rows(df.drop("timestamp"), expected)
    kpi = medallion.gold_kpis(spark, root).first()
    assert kpi["Total_Entities"] == len(expected)
    assert kpi["Total_Revenue"] == pytest.approx(float(expected["Total_Revenue"].astype(float).sum()))
    assert kpi["Average_Transaction"] == pytest.approx(float(expected["Average_Transaction"].astype(float).mean()))
    top = reports.top_entities(spark, root).drop("timestamp")
    want = duck(with_shared(
        "SELECT CAST(row_number() OVER (ORDER BY Total_Revenue DESC, entity_id) AS INTEGER) AS rank, * "
        "FROM entity_summary ORDER BY Total_Revenue DESC, entity_id LIMIT 15"), root)
    assert_same_rows(top, want)


def test_quality_summary_matches_reference(spark, root):
    got = medallion.quality_summary_job(spark, root).drop("Export_Timestamp")
    want = duck(with_shared(
        "SELECT batch_id, count(*) AS Total_Records, count(*) FILTER (WHERE is_valid_record) AS Valid_Records, "
        "count(*) FILTER (WHERE NOT is_valid_record) AS Invalid_Records, "
        "round_even(100.0 * count(*) FILTER (WHERE is_valid_record) / count(*), 2) AS Valid_Percentage, "
        "list_sort(list(DISTINCT error_reason) FILTER (WHERE NOT is_valid_record)) AS Quality_Issues "
        "FROM silver GROUP BY batch_id"), root)
    assert_same_rows(got, want)


def test_named_queries_carry_their_results(spark, root):
    resp = {r["query_type"]: r for r in reports.bi_named_query(spark, root).collect()}
    assert set(resp) == {"top_sales", "top_customers", "sales_by_period", "product_breakdown"}
    top = json.loads(resp["top_sales"]["data"])
    assert [row["rank"] for row in top] == list(range(1, len(top) + 1))
    assert resp["top_sales"]["row_count"] == len(top) <= 10
    expected = [r["entity_id"] for r in reports.top_sales(spark, root).collect()]
    assert [row["entity_id"] for row in top] == expected
    periods = json.loads(resp["sales_by_period"]["data"])
    assert [p["period"] for p in periods] == sorted(p["period"] for p in periods)
    assert all("Total_Revenue" in p for p in periods)


def test_dashboard_bundle_exports_eight_datasets(spark, root):
    m = reports.bi_dashboard_bundle(spark, root).first()
    assert m["Files_Exported"] == 8 and len(m["Exports"]) == 8
    for name in m["Exports"]:
        assert os.path.isdir(os.path.join(m["Export_Location"], name))
    assert m["Top_Sales_Count"] <= 20 and m["Top_Customers_Count"] <= 15
    assert m["Fact_Sales_Rows"] == medallion.fact_transactions(spark, root).count()
    assert m["Customers"] == medallion.dim_entities(spark, root).count()
    assert m["Gold_Rows"] == medallion.entity_summary(spark, root).count()


def test_approximate_distinct_counts_within_five_percent(spark, root):
    exact = {r["metric_date"]: r["daily_active_entities"] for r in medallion.daily_metrics(spark, root).collect()}
    est = {r["metric_date"]: r["approx_active_entities"] for r in analytics.approx_daily_distinct_entities(spark, root).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n and est[d] >= 1


def test_approximate_percentiles_have_small_rank_error(spark, root):
    silver = medallion.silver_cleaning(spark, root).filter("is_valid_record AND amount IS NOT NULL").select("store_id", "amount").toPandas()
    got = analytics.approx_amount_percentiles(spark, root).toPandas()
    for _, row in got.iterrows():
        values = silver.loc[silver.store_id == row.store_id, "amount"]
        assert row.n == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            assert v in set(values)
            assert (values <= v).mean() >= q - 0.01 and (values < v).mean() <= q + 0.01


def test_heavy_hitter_report_within_bounds(spark, root):
    fact = medallion.fact_transactions(spark, root).select("entity_id").toPandas()
    exact = fact.entity_id.value_counts()
    n = len(fact)
    eps = 0.001 * n
    c20 = exact.iloc[min(19, len(exact) - 1)]
    got = analytics.approx_top_entities(spark, root).toPandas()
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    for _, r in got.iterrows():
        assert abs(r.est_count - exact[r.entity_id]) <= eps
        assert exact[r.entity_id] >= c20 - 2 * eps
    for e, c in exact.items():
        if c > c20 + 2 * eps:
            assert e in set(got.entity_id)


def test_approximate_median_fill_is_a_batch_value(spark, root):
    got = analytics.approx_median_impute(spark, root).toPandas()
    keyed = medallion.drop_null_keys(spark, root).select("batch_id", "quantity").toPandas()
    for b, grp in got.groupby("batch_id", dropna=False):
        vals = keyed.loc[keyed.batch_id == b, "quantity"].dropna()
        fills = set(grp.loc[grp.imputed, "quantity"])
        assert len(fills) <= 1
        for m in fills:
            if len(vals) == 0:
                assert m == 0
            else:
                assert m in set(vals) and (vals <= m).mean() >= 0.49 and (vals < m).mean() <= 0.51


def test_entity_resolution_matches_union_find(spark, root):
    rec = pd.read_parquet(os.path.join(root, "receipts.parquet"), columns=["name", "phone", "email"])
    got = {r["name"]: (r["component"], r["component_size"]) for r in analytics.entity_resolution_components(spark, root).collect()}
    con = duckdb.connect()
    norm = con.execute(
        "SELECT lower(regexp_replace(coalesce(name, ''), '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')) FROM rec").fetchall()
    rec["node"] = [x[0] for x in norm]
    nodes = sorted(set(rec.node) - {"", "walk-in customer"})
    edges = []
    for node, phone, email in zip(rec.node, rec.phone, rec.email):
        if node in ("", "walk-in customer"):
            continue
        digits = "".join(ch for ch in (phone or "") if ch in "0123456789")
        if len(digits) == 11 and digits.startswith("1"):
            digits = digits[1:]
        if len(digits) == 10:
            edges.append((node, "p:" + digits))
        mail = (email or "").strip().lower()
        import re
        if mail and re.fullmatch(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", mail):
            edges.append((node, "e:" + mail))
    assert got == _union_find(nodes, edges)


def test_reader_dispatch_and_drift_agree_with_decoding(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    dispatch = {r["file_id"]: r for r in uploads.upload_reader_dispatch(spark, root).collect()}
    decoded = {}
    for r in uploads.scan_csv_uploads(spark, root).groupBy("file_id").count().collect():
        decoded[r["file_id"]] = r["count"]
    for r in uploads.scan_workbook_uploads(spark, root).groupBy("file_id").count().collect():
        decoded[r["file_id"]] = r["count"]
    for fid, r in dispatch.items():
        assert r["rows_read"] == decoded.get(fid, 0)
        assert r["supported"] == (r["reader"] is not None)
    drift = {r["file_id"]: r for r in uploads.schema_drift_by_file(spark, root).collect()}
    canon = ["sale_id", "name", "amount", "quantity", "sale_date", "phone", "email", "store_id", "product_id", "status", "note"]
    for fid, r in drift.items():
        low = [h.lower() for h in r["header"]]
        assert r["missing_columns"] == [c for c in canon if c not in low]
        assert r["extra_columns"] == [h for h in r["header"] if h.lower() not in canon]
        assert r["case_differs"] == any(h.lower() in canon and h not in canon for h in r["header"])
        assert r["order_differs"] == ([h for h in low if h in canon] != [c for c in canon if c in low])
        assert dispatch[fid]["columns_read"] == len(r["header"])

"""Large tables are cleaned, shuffled and written no more often than a result needs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from refinery.functions.text import WHITE_SPACE, strip_unicode
from refinery.functions.rules import EMAIL_PATTERN
from refinery.jobs import analytics, common, medallion
from refinery.plans import medallion as layers
from refinery.plans.ledger import merge_batches
from refinery.plans.star import publish
from refinery.session import work_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_white_space_is_removed_without_regular_expressions(spark):
    texts = [(f"{c}a{c}b{c}{c}",) for c in WHITE_SPACE] + [(WHITE_SPACE,), ("\u200ba\u200b",), (None,)]
    stripped = spark.createDataFrame(texts, "text string").select(strip_unicode(F.col("text")))
    assert [r[0] for r in stripped.collect()] == [f"a{c}b" for c in WHITE_SPACE] + ["", "\u200ba\u200b", None]
    assert "regexp" not in plan(stripped)


def test_silver_needs_one_shuffle_that_copies_of_a_hot_key_do_not_enter(spark, root):
    found = plan(common.silver(spark, root).select("name"))
    assert found.count("WindowGroupLimit") == 2 and "SortMergeJoin" not in found and "SortAggregate" not in found


def test_only_files_with_a_twin_have_their_lines_shuffled_whole(spark, root):
    assert "SortMergeJoin" not in plan(analytics.reupload_detection(spark, root))


def test_silver_does_not_start_from_one_small_file_for_each_upload(spark, root, tmp_path, monkeypatch):
    read, run_silver = [], medallion.run_silver
    monkeypatch.setattr(medallion, "run_silver", lambda s, bronze, *a, **k: read.extend(bronze.inputFiles()) or run_silver(s, bronze, *a, **k))
    assert medallion.all_layers_batch_run(spark, root, str(tmp_path)).count() > 0
    assert read and not any(str(tmp_path) in f for f in read)


def test_a_merge_stores_rows_once_before_they_go_into_the_ledger(spark, tmp_path):
    runs = os.path.join(work_root(spark), "runs")
    folders = lambda: set(os.listdir(runs)) if os.path.isdir(runs) else set()
    before = folders()
    sales = spark.createDataFrame([(i, 1, "2024", True) for i in range(50)], "sale_id long, batch_id long, _ingestion_timestamp string, is_valid_record boolean")
    merge_batches(spark, sales, str(tmp_path), ["sale_id"], buckets=2)
    assert sum(spark.read.parquet(os.path.join(runs, f)).count() for f in folders() - before) == 50


def test_a_published_fact_is_written_once(spark, tmp_path):
    fact = spark.createDataFrame([("1",), ("2",)], "product_key string")
    publish(spark, fact, {"products": (fact, "product_key")}, str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["fact", "products"]


def test_every_quality_rule_is_checked_once_for_a_row(spark, root):
    flags = common.cleaned(spark, root).flagged.select("is_valid_record", "error_reason")
    assert plan(flags).count(EMAIL_PATTERN) == 1


def test_bronze_has_one_file_for_each_of_many_small_uploads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "FILES_A_TASK", 1, raising=False)
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100000"}
    usual = {k: spark.conf.get(k) for k in settings}
    uploads = spark.range(64).selectExpr("id file_id", "id % 4 batch_id", "concat(id, '.csv') file_name", "'pos' source_system", "timestamp'2024-01-01' uploaded_at")
    lines = spark.range(0, 6400, 1, 4).selectExpr("id % 64 file_id", "int(id div 64) row_no", "id sale_id", "sha2(string(id), 256) note")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        written = layers.run_bronze(spark, lines, uploads, str(tmp_path))
        assert len(list((tmp_path / "bronze").rglob("*.parquet"))) == 64
        assert written.bronze.count() == 6400 and {r["rows_ingested"] for r in written.files.collect()} == {100}
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)

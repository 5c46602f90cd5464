"""Damaged and unusual inputs: no line may get lost unnoticed, and no NaN may spread. All rows are made up."""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd

from refinery.jobs import medallion, uploads
from refinery.jobs.analytics import store_weekly_margin

SHEET = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
         '<row><c r="A1" t="inlineStr"><is><t>name</t></is></c></row><row><c r="A2" t="{kind}"><v>{value}</v></c></row></sheetData></worksheet>')


def workbook(kind: str, value: str) -> bytes:
    relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   f'xmlns:r="{relation}"><sheets><sheet name="s" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", SHEET.format(kind=kind, value=value))
    return out.getvalue()


def tables(spark, source: str, folder: str, **changed: pd.DataFrame) -> str:
    """A copy of a folder of tables with some of them changed."""
    for name in ("uploads", "receipts", "product_feed", "outlets", "members", "file_blobs"):
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name in changed:
            df = spark.createDataFrame(changed[name], df.schema)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_long_fields_and_damaged_workbooks(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    manifest = pd.read_parquet(os.path.join(source, "uploads.parquet")).head(3)
    manifest["file_name"] = ["long.csv", "good.xlsx", "damaged.xlsx"]
    ids = manifest["file_id"].tolist()
    blobs = pd.DataFrame({"file_id": ids, "content": [
        f"name,note\na,x\nb,{'y' * 200_000}\nc,z\n".encode(), workbook("str", "d"), workbook("s", "7")]})
    root = tables(spark, source, str(tmp_path), uploads=manifest, file_blobs=blobs)
    assert sorted((r["file_id"], r["name"]) for r in uploads.scan_csv_uploads(spark, root).collect()) == [(ids[0], x) for x in "abc"]
    assert [(r["file_id"], r["name"]) for r in uploads.scan_workbook_uploads(spark, root).collect()] == [(ids[1], "d")]
    assert sorted(r["name"] for r in uploads.blob_bronze_landing(spark, root).collect()) == list("abcd")


def test_outputs_are_written_where_asked(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    files = medallion.ingestion_summary(spark, root, out)
    assert spark.read.parquet(os.path.join(out, "batch_totals")).count() == files.select("batch_id").distinct().count()
    assert medallion.silver_rejected_rows(spark, root, out).count() == spark.read.parquet(os.path.join(out, "rejected")).count() > 0
    medallion.all_layers_batch_run(spark, root, os.path.join(out, "all"))
    assert {"bronze_layer", "silver_layer", "gold_layer"} <= set(os.listdir(os.path.join(out, "all")))

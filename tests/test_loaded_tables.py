"""Tables that other tools loaded, medians of large groups, and workbooks as different programs write them."""

from __future__ import annotations

import io
import random
import statistics
import zipfile

import pytest
from refinery.operators.clean import clean
from refinery.operators.model import fact_transactions
from refinery.operators.ranking import exact_medians
from refinery.sources.blobs import decode_rows, headers

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATION = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows: str, strings: str = "") -> bytes:
    """A one-sheet workbook made up for the test from the XML of its rows and shared strings."""
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELATION}"><sheets><sheet name="s" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
        z.writestr("xl/worksheets/s.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return held.getvalue()


def test_valid_workbooks_are_read_and_damaged_ones_reported(spark):
    head = '<row><c t="str"><v>sale_id</v></c><c t="str"><v>Name</v></c></row>'
    hinted = '<si><r><t>東</t></r><r><t>京</t></r><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></si>'
    files = [
        workbook(head + '<row><c><v>1</v></c><c t="s"><v>0</v></c></row><row><c r="B3" t="str"><v>Bo</v></c></row>', hinted),
        workbook(head + '<row><c><v>2</v></c><c t="s"><v>99</v></c></row>'),  # the text it refers to is missing
    ]
    typed = spark.createDataFrame([(i, "workbook", bytearray(f)) for i, f in enumerate(files)], "file_id long, reader string, content binary")
    assert sorted((r["line_no"], r["sale_id"], r["name"]) for r in decode_rows(typed).collect()) == [(0, "1", "東京"), (1, None, "Bo")]
    assert {r["file_id"]: r["decoded"] for r in headers(typed).collect()} == {0: "yes", 1: "no"}


def test_medians_by_ranks_equal_plain_ones(spark):
    r = random.Random(4)
    groups = {g: [r.choice([None, float("nan"), r.randint(-3, 3), r.random()]) for _ in range(n)] for g, n in ((None, 40), ("a", 41), ("b", 1), ("c", 2))}
    groups["none"] = [None, None]
    df = spark.createDataFrame([(g, v if v is None else float(v), 1.0) for g, vs in groups.items() for v in vs], "g string, x double, y double")
    got = {row["g"]: (row["_med_x"], row["_med_y"]) for row in exact_medians(df, ["x", "y"], "g").collect()}
    clean_values = {g: [v for v in vs if v is not None and v == v] for g, vs in groups.items()}
    assert got == {g: (pytest.approx(statistics.median(vs) if vs else 0.0), 1.0) for g, vs in clean_values.items()}


def test_equal_rows_without_keys_are_transactions_of_their_own(spark):
    silver = spark.createDataFrame([("x", 1.0)] * 3 + [("y", 1.0)], "label string, amount double")
    assert fact_transactions(silver).select("transaction_id").distinct().count() == 4

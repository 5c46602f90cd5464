"""Operators without SQL checked against brute-force versions, exact round trips and bounds."""

from __future__ import annotations

import io
import os
import random
import zipfile

import pandas as pd

from refinery.operators.graph import connected_components
from refinery.operators.ranking import value_ranks
from refinery.operators.sketches import heavy_hitters
from refinery.sources.blobs import SALES_COLUMNS, decode_rows, headers


def test_value_ranks_match_sql_rank(spark):
    rnd = random.Random(7)
    values = [rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13, None]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r["v"]: r["rank"] for r in value_ranks(df, "v", ascending=True, partitions=3).collect()}
    s = pd.Series([v for v in values if v is not None])
    want = s.rank(method="min").groupby(s).min().to_dict()
    assert got == {k: int(v) for k, v in want.items()}
    got_desc = {r["v"]: r["rank"] for r in value_ranks(df, "v", ascending=False, partitions=4).collect()}
    want_desc = s.rank(method="min", ascending=False).groupby(s).min().to_dict()
    assert got_desc == {k: int(v) for k, v in want_desc.items()}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {n: (min(x for x in nodes if comp[x] == comp[n]), size[comp[n]]) for n in nodes}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), f"k{rnd.randrange(90)}") for _ in range(140)]
    edges += [(f"n{i:03d}", "chain" + str(i // 2)) for i in range(40, 80)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "node string, key string"),
    )
    got = {r["node"]: (r["component"], r["component_size"]) for r in got.collect()}
    assert got == _union_find(nodes, edges)


def test_heavy_hitters_stay_within_bound(spark):
    rnd = random.Random(11)
    items = [f"e{min(int(rnd.paretovariate(1.1)), 400)}" for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(x,) for x in items], "entity_id string").repartition(5)
    top, tracked = 10, 354
    est = {r["item"]: r["est_count"] for r in heavy_hitters(df, "entity_id", top, tracked).collect()}
    exact = pd.Series(items, dtype=object).value_counts()
    bound = 3.5 * len(items) / tracked
    assert len(est) == top and None not in est
    for item, e in est.items():
        assert abs(e - exact[item]) <= bound
    for item, n in exact.items():
        assert item in est or n <= exact.iloc[top - 1] + 2 * bound
    assert heavy_hitters(df.limit(0), "entity_id", top).count() == 0


def _blob_frame(spark, files):
    rows = [(i + 1, reader, content) for i, (reader, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, reader string, content binary")


def test_csv_decoding_matches_pandas(spark, data_dir):
    import duckdb

    root = os.path.join(data_dir, "sf0.1")
    blobs = duckdb.sql(
        f"SELECT f.file_id, f.content FROM '{root}/file_blobs.parquet' f JOIN '{root}/uploads.parquet' u USING (file_id) "
        "WHERE lower(u.file_name) LIKE '%.csv'"
    ).fetchall()
    typed = spark.createDataFrame([(fid, "csv", bytes(c)) for fid, c in blobs], "file_id long, reader string, content binary")
    got = decode_rows(typed).toPandas().sort_values(["file_id", "line_no"]).reset_index(drop=True)
    parts = []
    for fid, content in blobs:
        pdf = pd.read_csv(io.BytesIO(bytes(content)), dtype=str, encoding="utf-8-sig", keep_default_na=True)
        pdf.columns = [c.lower() for c in pdf.columns]
        pdf = pdf.reindex(columns=SALES_COLUMNS)
        pdf.insert(0, "line_no", range(len(pdf)))
        pdf.insert(0, "file_id", fid)
        parts.append(pdf)
    want = pd.concat(parts).sort_values(["file_id", "line_no"]).reset_index(drop=True)
    want = want.astype(object).where(want.notna(), None)
    got = got.astype(object).where(got.notna(), None)
    assert len(got) == len(want)
    for c in SALES_COLUMNS:
        assert got[c].tolist() == want[c].tolist(), c


def _xlsx(rows):
    """A minimal first-sheet workbook, made up for the test, with shared and inline strings."""
    shared = ["sale_id", "NAME", "Amount"]
    cells_xml = []
    for r, row in enumerate(rows, start=1):
        cs = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif v in shared:
                cs.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_round_trip(spark):
    content = _xlsx([["sale_id", "NAME", "Amount"], [42, "Ann", "12.50"], [43.0, None, 7.25], [44, "  Bo ", None]])
    typed = _blob_frame(spark, [("workbook", content), ("workbook", b"not a zip"), ("csv", b"\xff\xfe\x00bad")])
    rows = decode_rows(typed).orderBy("line_no").collect()
    assert [(r["file_id"], r["line_no"], r["sale_id"], r["name"], r["amount"], r["quantity"]) for r in rows] == [
        (1, 0, "42", "Ann", "12.50", None), (1, 1, "43", None, "7.25", None), (1, 2, "44", "  Bo ", None, None)]
    hdr = {r["file_id"]: (r["header"], r["decoded"]) for r in headers(typed).collect()}
    assert hdr[1] == (["sale_id", "NAME", "Amount"], "yes") and hdr[2][1] == "no" and hdr[3][1] == "no"


def test_csv_quoting_and_null_tokens(spark):
    # Made-up CSV with a byte-order mark, CRLF, quotes, commas and a line break inside a field.
    text = '\ufeffSALE_ID,Note,amount\r\n1,"say ""hi"", then\r\nleave",NA\r\n2,,#N/A\r\n\r\n3," ",  5 \r\n'
    typed = _blob_frame(spark, [("csv", text.encode("utf-8"))])
    rows = decode_rows(typed).orderBy("line_no").collect()
    assert [(r["sale_id"], r["note"], r["amount"]) for r in rows] == [
        ("1", 'say "hi", then\r\nleave', None), ("2", None, None), ("3", " ", "  5 ")]


def test_files_are_read_by_extension(spark, tmp_path):
    from refinery.sources.files import read_uploaded_files

    (tmp_path / "a.CSV").write_bytes(b"Sale_Id,Amount\n1,2.5\n2,NA\n")
    (tmp_path / "b.xlsx").write_bytes(_xlsx([["sale_id", "NAME"], [5, "Ann"]]))
    (tmp_path / "notes.txt").write_bytes(b"not a table")
    rows, report = read_uploaded_files(spark, str(tmp_path))
    got = sorted((r["sale_id"], r["amount"], r["name"]) for r in rows.collect())
    assert got == [("1", "2.5", None), ("2", None, None), ("5", None, "Ann")]
    rep = {r["path"].rsplit("/", 1)[1]: (r["reader"], r["supported"], r["rows_read"]) for r in report.collect()}
    assert rep == {"a.CSV": ("csv", True, 2), "b.xlsx": ("workbook", True, 1), "notes.txt": (None, False, 0)}


def test_value_ranks_restart_per_group(spark):
    rows = [("a", 3.0), ("a", 1.0), ("a", 3.0), ("b", 3.0), ("b", 7.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["v"]): r["rank"] for r in value_ranks(df, "v", by="g", partitions=2).collect()}
    assert got == {("a", 1.0): 1, ("a", 3.0): 2, ("b", 3.0): 1, ("b", 7.0): 2}

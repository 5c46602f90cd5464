"""Decoding uploaded files held as bytes (CSV and first-sheet xlsx workbooks).

Files are decoded in parallel with ``mapInPandas``: each task takes a batch of
(file_id, reader, bytes) rows and emits one row per data record. A single file
is decoded by one task, so one file must fit in a task's memory; many files
spread over the cluster. Header names are matched to the expected columns
ignoring case; a column a file lacks is null. Values stay text, as written.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import deque
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

#: Expected sales columns, in canonical order.
SALES_COLUMNS = ["sale_id", "name", "amount", "quantity", "sale_date", "phone", "email",
                 "store_id", "product_id", "status", "note"]

#: CSV field values read as missing (the usual spreadsheet and dataframe null tokens).
CSV_NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}

READERS = {"csv": "csv", "xlsx": "workbook", "xls": "workbook"}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def reader_for(file_name):
    """Column expression: 'csv', 'workbook' or null from the text after the last dot, lower-cased."""
    ext = F.lower(F.regexp_extract(file_name, r"\.([^.]*)$", 1))
    expr = None
    for e, reader in READERS.items():
        cond = ext == e
        expr = F.when(cond, F.lit(reader)) if expr is None else expr.when(cond, F.lit(reader))
    return expr


# ---- CSV --------------------------------------------------------------------------------------

def _csv_records(content: bytes):
    csv.field_size_limit(max(len(content), csv.field_size_limit()))  # a note may be of any length
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    for rec in csv.reader(io.StringIO(text, newline="")):
        if rec:
            yield rec


# ---- Workbooks --------------------------------------------------------------------------------

def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    try:
        x = float(v)
    except ValueError:
        return v
    if x.is_integer() and abs(x) < 2 ** 63:
        return str(int(x))
    return repr(x)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def _plain_text(item) -> str:
    """The text of a string item or inline string; hints on how to pronounce it aren't part of it."""
    parts = [x for child in item for x in ([child] if child.tag.endswith("}t") else child.findall("m:t", _NS) if child.tag.endswith("}r") else [])]
    return "".join(x.text or "" for x in parts)


def _workbook_records(content: bytes):
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        for si in sst.findall("m:si", _NS):
            shared.append(_plain_text(si))
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells, at = {}, -1
        for c in row.findall("m:c", _NS):
            t = c.get("t")
            if t == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _plain_text(is_) if is_ is not None else None
            else:
                v = c.find("m:v", _NS)
                raw = v.text if v is not None else None
                if raw is None:
                    value = None
                elif t == "s":
                    value = shared[int(raw)]
                elif t in ("str", "e"):
                    value = raw
                elif t == "b":
                    value = "TRUE" if raw == "1" else "FALSE"
                else:
                    value = _number_text(raw)
            if value == "":
                value = None
            # A cell without a reference follows the one before it.
            at = _col_index(c.get("r")) if c.get("r") else at + 1
            cells[at] = value
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]


def _records(reader: str, content: bytes):
    if reader == "csv":
        for rec in _csv_records(content):
            yield [None if v in CSV_NULL_TOKENS else v for v in rec], rec
    else:
        for rec in _workbook_records(content):
            yield rec, rec


DECODED_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in SALES_COLUMNS]
)
HEADER_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("header", ArrayType(StringType())),
    StructField("decoded", StringType()),
])


#: Decoded rows handed to Spark at once.
CHUNK_ROWS = 10_000


def _file_rows(reader: str, content: bytes) -> list[list[str | None]]:
    """All records of one file in the order of the sales columns; none if any part of it can't be decoded."""
    try:
        rows = _records(reader, content)
        first = next(rows, None)
        if first is None:
            return []
        header = [("" if h is None else str(h)).lower() for h in first[1]]
        pos = {}
        for i, h in enumerate(header):
            pos.setdefault(h, i)
        idx = [pos.get(c) for c in SALES_COLUMNS]
        return [[values[i] if i is not None and i < len(values) else None for i in idx] for values, _ in rows]
    except Exception:  # whatever a damaged file makes the decoders raise concerns that file alone
        return []


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_id, reader, content in zip(batch["file_id"], batch["reader"], batch["content"]):
            rows = _file_rows(reader, bytes(content))
            for at in range(0, len(rows), CHUNK_ROWS):
                out = [[int(file_id), at + i, *row] for i, row in enumerate(rows[at : at + CHUNK_ROWS])]
                yield pd.DataFrame(out, columns=DECODED_SCHEMA.fieldNames())


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for file_id, reader, content in zip(batch["file_id"], batch["reader"], batch["content"]):
            try:
                records = _records(reader, bytes(content))
                first = next(records, None)
                deque(records, maxlen=0)  # damage may come later
                header = [] if first is None else [("" if h is None else str(h)) for h in first[1]]
                out.append([int(file_id), header, "yes"])
            except Exception:  # as above
                out.append([int(file_id), [], "no"])
        yield pd.DataFrame(out, columns=HEADER_SCHEMA.fieldNames())


def typed_blobs(blobs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Blobs with their file name and reader ('csv', 'workbook' or null)."""
    names = uploads.select("file_id", "file_name")
    return blobs.join(names, "file_id", "left").select("file_id", "file_name", reader_for(F.col("file_name")).alias("reader"), "content")


def decode_rows(typed: DataFrame) -> DataFrame:
    """One row per data record of every supported file: file_id, line_no and the sales columns as text.

    The blob table is spread over tasks first (a few files per task), since a
    table of large blobs can arrive in very few Parquet row groups.
    """
    supported = typed.filter(F.col("reader").isNotNull()).select("file_id", "reader", "content")
    spread = supported.repartition(F.col("file_id"))
    return spread.mapInPandas(_decode, DECODED_SCHEMA)


def headers(typed: DataFrame) -> DataFrame:
    """Header names as written (byte-order mark removed) of every supported file; ``decoded`` is 'yes' or 'no'."""
    supported = typed.filter(F.col("reader").isNotNull()).select("file_id", "reader", "content")
    return supported.repartition(F.col("file_id")).mapInPandas(_headers, HEADER_SCHEMA)

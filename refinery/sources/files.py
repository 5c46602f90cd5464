"""Reading uploaded files straight from storage: CSV and first-sheet workbooks, picked by extension.

``binaryFile`` lists and reads the files in parallel; each file is then decoded
by the same readers as upload bytes held in a table, so every file keeps its
own header (one Spark CSV read over files with differing headers would match
columns by position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.sources.blobs import decode_rows, headers, reader_for


def read_uploaded_files(spark: SparkSession, path: str, pattern: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode every CSV and workbook under ``path``.

    Returns the decoded rows (``file_id`` numbers the files by path, plus
    ``line_no`` and the sales columns as text) and a per-file report: path,
    reader, whether the extension is supported, rows read and header columns.
    Unsupported files are reported, not decoded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path).select("path", "content")
    numbered = files.select(
        F.xxhash64("path").alias("file_id"), "path", reader_for(F.col("path")).alias("reader"), "content"
    )
    rows = decode_rows(numbered)
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"))
    cols = headers(numbered).select("file_id", F.size("header").cast("int").alias("columns_read"))
    report = numbered.select("file_id", "path", "reader").join(counts, "file_id", "left").join(cols, "file_id", "left")
    report = report.select(
        "file_id", "path", "reader", F.col("reader").isNotNull().alias("supported"),
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce("columns_read", F.lit(0)).alias("columns_read"),
    )
    return rows, report


def read_csv_file(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """One CSV (or a folder of CSVs sharing a header) with Spark's reader: header, quotes escaped by doubling.

    The usual spreadsheet null tokens ('NA', 'N/A', 'NULL', ...) become null.
    Without a schema every column is read as text; parse with the cleaning
    rules rather than by inference, which costs an extra pass and guesses.
    """
    from refinery.sources.blobs import CSV_NULL_TOKENS

    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    tokens = sorted(CSV_NULL_TOKENS - {""})
    return df.select(*[
        F.when(F.col(f"`{c}`").cast("string").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        if dict(df.dtypes)[c] == "string" else F.col(f"`{c}`")
        for c in df.columns
    ])

"""Token counts of the documents in flat files of token ids, which have no index.

A file is nothing but unsigned ids of 16 or 32 bits, with a separator id after each document. Blocks
of a file are searched for separators at once; how far the last document before a block reaches into
it comes from a running maximum over the file's blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from refinery.session import fresh_folder

#: Ids that are searched at once.
BLOCK = 1 << 20
#: Blocks that one task reads at most, about.
TASK_BLOCKS = 64


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a file and the file's name in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _can_open(path: str) -> bool:
    try:
        store, name = _opened(path)
        store.open_input_file(name).close()
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def _separators(path: str, at: int, ids: np.ndarray, separator: int) -> pa.RecordBatch:
    """Of a block: its first id's place, its number of ids and the places of its separators."""
    ends = at + np.flatnonzero(ids == separator)
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([at]), pa.array([len(ids)]), pa.array([ends], pa.list_(pa.int64()))], names=["path", "at", "ids", "ends"])


def scan_blocks(batches: Iterator[pa.RecordBatch], separator: int, block: int = BLOCK, width: int = 4) -> Iterator[pa.RecordBatch]:
    """From (path, at): the separators of the block that begins there; nothing else of the file is read."""
    for batch in batches:
        for path, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, name = _opened(path)
            with store.open_input_file(name) as file:
                data = file.read_at(width * block, width * at)
            yield _separators(path, at, np.frombuffer(data, f"<u{width}", len(data) // width), separator)


def scan_files(batches: Iterator[pa.RecordBatch], separator: int, block: int = BLOCK, width: int = 4) -> Iterator[pa.RecordBatch]:
    """From (path, content): the separators of each block."""
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            ids = np.frombuffer(content.as_buffer(), f"<u{width}", content.as_buffer().size // width)
            for at in range(0, len(ids), block):
                yield _separators(path.as_py(), at, ids[at : at + block], separator)


def count_tokens(spark: SparkSession, path: str, separator: int, block: int = BLOCK, width: int = 4) -> DataFrame:
    """One row for each document in the files below `path`: path, document, start, tokens and closed.

    width: bytes of an id, 2 or 4.
    document counts from 0 in each file; start is the place of its first id; tokens leaves the
    separator out. Ids after a file's last separator are a document that isn't closed. Two separators
    in a row enclose an empty document; an empty file holds none. Blocks of a file are read by many
    tasks. Only in a store that Arrow can't open are files read whole, by Spark, which takes up to 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    schema = "path string, at long, ids long, ends array<long>"
    some = files.filter(f"length >= {width}").select("path").first()
    if some is None or _can_open(some["path"]):
        ranges = files.filter(f"length >= {width}").select("path", F.explode(F.expr(f"sequence(0L, length div {width} - 1, {block}L)")).alias("at"))
        tasks = max(1, min(n := ranges.count(), max(spark.sparkContext.defaultParallelism, -(-n // TASK_BLOCKS))))
        blocks = ranges.repartition(tasks).mapInArrow(lambda b: scan_blocks(b, separator, block, width), schema)
    else:
        blocks = files.select("path", "content").mapInArrow(lambda b: scan_files(b, separator, block, width), schema)
    found = fresh_folder(spark, "separators")
    blocks.write.parquet(found)
    blocks = spark.read.parquet(found)
    # Only a few numbers of each block pass the window; the places of its separators join them afterwards.
    order = Window.partitionBy("path").orderBy("at")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    few = blocks.select("path", "at", "ids", F.size("ends").alias("n"), (F.array_max("ends") + 1).alias("next"))
    few = few.select(
        "path", "at", F.coalesce(F.sum("n").over(earlier), none).alias("before"), F.coalesce(F.max("next").over(earlier), none).alias("open"),
        F.when(F.lead("at").over(order).isNull(), F.col("at") + F.col("ids")).alias("stop"))
    stitched = blocks.select("path", "at", "ends").join(few, ["path", "at"])
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    ends = F.concat("ends", F.array("stop"))
    spans = stitched.select("path", "before", F.size("ends").alias("closed"), F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("no", "span"))
    spans = spans.select("path", (F.col("before") + F.col("no")).alias("document"), "span.start", (F.col("span.end") - F.col("span.start")).alias("tokens"), (F.col("no") < F.col("closed")).alias("closed"))
    return spans.filter("closed or tokens > 0")


def write_token_files(df: DataFrame, path: str, separator: int, key: str = "doc_id", width: int = 4) -> DataFrame:
    """Write the `ids` of every row to flat files in the folder `path`; gives `key`, path and document: where each row went.

    ids: little-endian 32-bit integers as binary; null: an empty document. The separator follows each
    document. Every task writes one file with a new name, so nothing is shuffled. If a task is
    repeated, the file of its lost attempt stays, but the result names only the other one. An id that
    doesn't fit into `width` bytes or equals the separator is an error. The store must be one that Arrow can write to.
    """
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    root, kind = store.makeQualified(folder).toString(), f"<u{width}"
    mark = np.array([separator], kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, written = f"{root}/{uuid.uuid4().hex}", None, 0
        for batch in batches:
            if file is None and len(batch):
                place, inner = _opened(name)
                file = place.open_output_stream(inner)
            for value in batch.column(1):
                ids = np.frombuffer(value.as_py() or b"", "<u4")
                if len(ids) and (int(ids.max()) >> 8 * width or (ids == separator).any()):
                    raise ValueError(f"an id takes more than {width} bytes or is the separator")
                file.write(ids.astype(kind).tobytes() + mark)
            places = pa.array(np.arange(written, written + len(batch)))
            written += len(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([name] * len(batch), pa.string()), places], names=[key, "path", "document"])
        if file is not None:
            file.close()

    places = fresh_folder(spark, "token-places")
    df.select(key, "ids").mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, path string, document long").write.parquet(places)
    return spark.read.parquet(places)

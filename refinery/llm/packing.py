"""Packing documents into training sequences of a fixed length, by bounded-space online best-fit.

A fixed number of sequences is open. A bitset says which amounts of free space occur among them, so
the fullest one that a piece fits into is found with one shift. When a piece fits nowhere and no more
sequences may be open, the fullest one closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from refinery.llm.tokens import default_tokenizer, encoder
from refinery.session import fresh_folder

CAPACITY = 4096
OPEN = 8192
END_ID = 1
#: Pieces that are packed together, on average.
TOGETHER = 1 << 15


def best_fit(lengths: Iterable[int], capacity: int = CAPACITY, most_open: int = OPEN) -> list[tuple[int, int]]:
    """For each length in turn, the number of its sequence and its offset there."""
    places, free, levels, count, used = [], [[] for _ in range(capacity + 1)], 0, 0, 0
    for n in lengths:
        fits = levels >> n
        if fits:
            space = n + (fits & -fits).bit_length() - 1
            sequence = free[space].pop()
            if not free[space]:
                levels ^= 1 << space
        else:
            if count == most_open:
                fullest = (levels & -levels).bit_length() - 1
                free[fullest].pop()
                if not free[fullest]:
                    levels ^= 1 << fullest
                count -= 1
            sequence, space = used, capacity
            used, count = used + 1, count + 1
        places.append((sequence, capacity - space))
        if left := space - n:
            free[left].append(sequence)
            levels |= 1 << left
        else:
            count -= 1
    return places


def tokenized(df: DataFrame, key: str, text: str, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids and END_ID in pieces of `capacity`; the last may be shorter.

    Returns key, piece (from 0), start, length, ids_crc32 and, if asked for, ids (binary, little-endian
    unsigned 32-bit integers). A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for who, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()), strict=True):
                    ids += END_ID.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[start : start + 4 * capacity]
                        rows.append((who, piece, start // 4, len(cut) // 4, zlib.crc32(cut), *[cut] * with_ids))
                kinds = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)], names=names)

    names = [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long{', ids binary' * with_ids}")


def pack(df: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """All documents in sequences of at most CAPACITY tokens: the columns of `tokenized`, sequence_id and offset.

    Only documents longer than a sequence are cut. Pieces are dealt by hash into lots of about
    TOGETHER, and each lot is packed by itself, longest pieces first. Rows that repeat a key are packed
    each; other columns are left out; an empty table gives no rows. tokenizer: path of a tokenizer
    file, $TOKENIZER_DIR/word_bpe_49k.json if not given.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "pieces")
    cut = tokenized(df, key, text, tokenizer or default_tokenizer(), with_ids=with_ids)
    cut.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    lots = -(-pieces.count() // TOGETHER)

    def run(lot: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "row"], ascending=[False, True])
        places = pd.DataFrame(best_fit(rows["length"].tolist()), columns=["sequence_id", "offset"], index=rows.index)
        return pd.DataFrame({"row": rows["row"], "sequence_id": places["sequence_id"] + (lot[0] << 32), "offset": places["offset"]})

    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(max(1, lots))).alias("lot"))
    placed = dealt.groupBy("lot").applyInPandas(run, "row long, sequence_id long, offset long")
    return pieces.join(placed, "row").drop("row")

"""Nearest neighbours by cosine, from several shifted space-filling curves and an exact completion.

1. Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert curve, differently
   for each curve. Spark range-partitions each order, and every query is compared with the vectors in
   neighbouring windows of the keys. The merged results say how near its k-th neighbour is at least.
2. Stretches of the first curve are summed up by a centre and the widest angle from it. A query still
   visits the stretches that could hold a nearer vector, and no others.

So the result is exact. How many stretches remain depends on the vectors: few if they cluster, nearly
all if they point anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from refinery.llm.columns import total_before
from refinery.session import fresh_folder

CURVES = 4
DIMENSIONS, BITS = 4, 15
#: Vectors of a window, which is compared with itself and the one before.
WINDOW = 512
#: Vectors of a stretch, and queries that visit stretches together.
STRETCH, QUERIES = 4096, 1024


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along a Hilbert curve of integer points (one a row, `bits` bits a coordinate)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of each subcube, from the largest
        high, low = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (x[i] & high) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> level & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int, curves: int = CURVES) -> np.ndarray:
    """Hilbert keys of unit vectors on one of the shifted curves."""
    width = min(DIMENSIONS, vectors.shape[1])
    random = np.random.default_rng([curve, vectors.shape[1]])
    axes = np.linalg.qr(random.standard_normal((vectors.shape[1], width)))[0]
    spread = np.clip((vectors @ axes + 1) / 2, 0, 1)  # 0 to 1, of which the shift takes up to half again
    return hilbert_keys(((spread + curve / (2 * curves)) / 1.5 * ((1 << BITS) - 1)).astype(np.int64))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest among the rows but itself: query, id, score."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query": [], "id": [], "score": []}).astype({"query": "int64", "id": "int64", "score": float})
    rows = rows.sort_values("id")
    ids, asked = rows["id"].to_numpy(), queries["id"].to_numpy()
    a, b = _matrix(queries["vector"]), _matrix(rows["vector"])
    scores = (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    scores = np.round(scores, 12)  # equal vectors tie, whatever order their products were summed in
    scores[asked[:, None] == ids] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({"query": np.repeat(asked, best.shape[1]), "id": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()})
    return found[np.isfinite(found["score"])]


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.dropDuplicates(["query", "id"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(df: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), `key` and score: the k rows with the largest cosine to each query, but itself.

    is_query: a condition on df's columns. Equal scores go to the smaller key. Vectors that are null,
    zero, or hold a null or non-finite component take no part, nor do those whose length isn't the
    most frequent one. Rows that repeat a key must be equal and count once.
    """
    spark = df.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_folder(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = df.filter(sound).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")).dropDuplicates(["id"])
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not length:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    rows = rows.filter(F.size("vector") == length["n"])

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit(_matrix(batch["vector"]))
                for curve in range(CURVES):
                    yield batch.assign(curve=curve, place=curve_keys(unit, curve))

    # Windows are numbered along each curve, so none depends on where Spark cuts its partitions.
    orders = written(rows.mapInPandas(keyed, "id long, vector array<double>, query boolean, curve int, place long"), "curves")
    orders = orders.withColumn("part", F.shiftright("place", DIMENSIONS * BITS - 12))
    ranked = written(total_before(orders, F.lit(1), F.col("part"), [F.col("place"), F.col("id")], ["curve"], "no").drop("part"), "orders")

    def windows(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _nearest(rows[rows["query"]], rows, k)

    near = ranked.withColumn("window", F.explode(F.array(F.floor(F.col("no") / WINDOW), F.floor(F.col("no") / WINDOW) + 1)))
    found = near.select("curve", "window", "id", "vector", "query").groupBy("curve", "window").applyInPandas(windows, "query long, id long, score double")
    first = written(_best(found, k), "first")
    bounds = first.groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("bound"))

    def summed(who: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(_matrix(rows["vector"]))
        centre = unit.sum(0)
        centre = centre / (np.linalg.norm(centre) or 1.0)
        bound = rows["bound"].min() if "bound" in rows and rows["bound"].notna().all() else -1.0
        return pd.DataFrame({"no": [who[0]], "centre": [centre.tolist()], "angle": [float(np.arccos(np.clip(unit @ centre, -1, 1)).max())], "bound": [bound]})

    shape = "no long, centre array<double>, angle double, bound double"
    line = ranked.filter("curve = 0").select("id", "vector", "query", F.floor(F.col("no") / STRETCH).alias("stretch"), "no")
    asking = line.filter("query").join(bounds, F.col("id") == bounds["query"], "left").select("id", "vector", "bound", F.floor(F.col("no") / (STRETCH * QUERIES // 64)).alias("lot"))
    stretches = written(line.groupBy("stretch").applyInPandas(summed, shape), "stretches")
    lots = written(asking.groupBy("lot").applyInPandas(summed, shape), "lots")

    # Which lots of queries visit which stretches: the summaries alone are compared, in blocks.
    def visits(_: tuple, lots: pd.DataFrame, stretches: pd.DataFrame) -> pd.DataFrame:
        if lots.empty or stretches.empty:
            return pd.DataFrame({"lot": [], "stretch": []}).astype("int64")
        apart = np.arccos(np.clip(_matrix(lots["centre"]) @ _matrix(stretches["centre"]).T, -1, 1))
        nearest = np.cos(np.clip(apart - lots["angle"].to_numpy()[:, None] - stretches["angle"].to_numpy(), 0, np.pi))
        i, j = np.nonzero(nearest >= lots["bound"].to_numpy()[:, None] - 1e-9)
        return pd.DataFrame({"lot": lots["no"].to_numpy()[i], "stretch": stretches["no"].to_numpy()[j]})

    blocks = -(-stretches.count() // 1024)
    lots = lots.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    stretches = stretches.withColumn("block", F.col("no") % blocks)
    pairs = written(lots.groupBy("block").cogroup(stretches.groupBy("block")).applyInPandas(visits, "lot long, stretch long"), "visits")

    def visit(_: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _nearest(queries, rows, k)

    left = asking.join(pairs, "lot").select("lot", "stretch", "id", "vector")
    right = line.join(pairs, "stretch").select("lot", "stretch", "id", "vector").toDF("lot", "stretch", "id", "vector")
    rest = left.groupBy("lot", "stretch").cogroup(right.groupBy("lot", "stretch")).applyInPandas(visit, "query long, id long, score double")
    # The same pair may come from both steps, a last bit apart.
    merged = first.select("query", "id", "score").unionByName(rest).groupBy("query", "id").agg(F.max("score").alias("score"))
    return _best(merged, k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")

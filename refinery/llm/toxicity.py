"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what each word tells. Here pairs of words count as well: each term has a
vector, and the product of two terms' vectors adds to the score of texts that hold both, so an insult
can weigh more beside the mention of a group. Terms are hashed to BUCKETS numbers and count once a
text, however long it is or often they occur. A term is a word or a word's beginning, which inflected
forms share.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from refinery.llm.shingles import shingle_sets

BUCKETS = 1 << 20
#: Labelled texts of each class that the model is fitted on; the shares of the classes are counted over all labels.
SAMPLE = 5000
#: Terms the model may use: those whose presence depends most on the label, if it does beyond chance.
TERMS, LEAST_CHI2 = 1024, 15.0
FACTORS, STEPS, RATE, RIDGE = 8, 500, 0.05, 1e-4

#: Lengths of the beginnings that count as terms beside the whole word.
STEMS = 3, 5, 7

#: Words whose terms a task keeps at hand at most.
KNOWN_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    """The distinct words of a whole text, in lower case; null: none."""
    return set(_WORD.findall((text or "").lower()))


def terms(word: str) -> list[int]:
    """The buckets of a word and of its beginnings."""
    found = [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]
    return [zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in found]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's terms and its least five-word n-gram, which near-copies mostly share."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        least = [int(s[0].view(np.int64)) if len(s) else None for s in shingle_sets(texts, 5)]
        held = [np.array(sorted({b for w in words(t) for b in terms(w)}), "<i4").tobytes() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(least, pa.int64()), pa.array(held, pa.binary())], names=["label", "least", "terms"])


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts; `fit` learns a model from labelled ones.

    `buckets` are the terms in use, sorted; `weights` has a row for each: its own weight, then its vector.
    """

    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
        """`labels` holds `key` and `label`, 0 or 1; rows with null in either teach nothing.

        Of near-copies with one label mostly one counts. With labels of one class only, or none, every text
        gets the share of class 1, smoothed by one label of each class.
        """
        known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).filter("_key is not null and label in (0, 1)")
        counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        bias = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
        if len(counts) < 2:
            return cls(bias, np.empty(0, np.int64), np.empty((0, FACTORS + 1)))
        # Bounded by SAMPLE, so it may travel to every task; texts are never shuffled.
        first = [known.filter(F.col("label") == c).orderBy(F.xxhash64("_key"), "_key").limit(SAMPLE) for c in (0, 1)]
        texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("text"))
        chosen = texts.join(F.broadcast(first[0].unionByName(first[1])), F.col("_doc") == F.col("_key")).select("label", "text")
        rows = chosen.mapInArrow(_described, "label int, least long, terms binary").collect()
        rows = list({(r["label"], r["least"]): r for r in sorted(rows, key=lambda r: r["terms"])}.values())
        toxic = np.array([r["label"] for r in rows], float)
        held = [np.frombuffer(r["terms"], "<i4") for r in rows]
        buckets = informative(held, toxic)
        x = np.array([np.isin(buckets, h, assume_unique=True) for h in held], np.float32).reshape(len(held), len(buckets))
        own, weights = learn(x, toxic)
        share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        # The sample has other shares of the classes than all labels.
        return cls(own + bias - float(np.log(share / (1 - share))), buckets, weights)

    def scorer(self) -> Callable[[str | None], float]:
        """A function from whole texts to scores that remembers which words matter."""
        place = {b: i for i, b in enumerate(self.buckets.tolist())}
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            held: set[int] = set()
            for word in words(text):
                if (at := known.get(word)) is None:
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    at = known[word] = tuple(place[b] for b in terms(word) if b in place)
                held.update(at)
            w = self.weights[sorted(held)]
            pairs = (w[:, 1:].sum(0) ** 2 - (w[:, 1:] ** 2).sum(0)).sum() / 2
            return float(_probability(self.bias + w[:, 0].sum() + pairs))

        return score

    def predict(self, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """`key` and `score` (0 to 1, higher: toxic likelier) for every row; texts without known terms, and null, get the model's bias."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            score = self.scorer()
            for batch in batches:
                scores = pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[key, "score"])

        return df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, score double")


def informative(held: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The sorted buckets whose presence depends most on the label, by the chi-squared statistic."""
    seen, both = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for h, label in zip(held, toxic, strict=True):
        seen[h] += 1
        both[h] += label
    n, n1 = len(toxic), toxic.sum()
    spread = seen * (n - seen) * n1 * (n - n1)
    chi2 = np.divide(n * (both * n - seen * n1) ** 2, spread, out=np.zeros(BUCKETS), where=spread > 0)
    best = np.argsort(-chi2, kind="stable")[:TERMS]
    return np.sort(best[chi2[best] >= LEAST_CHI2])


def learn(x: np.ndarray, toxic: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias and weights (terms by 1 + FACTORS) that fit 0/1 rows of terms to labels: logistic loss, ridge penalty, Adam steps."""
    w = np.zeros((x.shape[1] + 1, FACTORS + 1), np.float32)  # the last row holds the bias
    w[:-1, 1:] = np.random.default_rng(0).normal(0, 0.05, (x.shape[1], FACTORS))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        sums = x @ w[:-1]
        pairs = (sums[:, 1:] ** 2 - x @ w[:-1, 1:] ** 2).sum(1) / 2
        error = ((_probability(w[-1, 0] + sums[:, 0] + pairs) - toxic) / len(toxic)).astype(np.float32)
        slope = np.zeros_like(w)
        slope[-1, 0] = error.sum()
        slope[:-1, 0] = error @ x
        slope[:-1, 1:] = x.T @ (error[:, None] * sums[:, 1:]) - (error @ x)[:, None] * w[:-1, 1:]
        slope[:-1] += RIDGE * w[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(w[-1, 0]), w[:-1].astype(float)

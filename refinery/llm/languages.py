"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three letters are hashed to FEATURES numbers. Their document frequencies come from
all labelled texts. The weights are learned with the follow-the-regularised-leader rule under an
elastic-net penalty, one text at a time, from a bounded sample of each language; a temperature fitted
on texts set aside turns the scores into honest probabilities.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

FEATURES = 1 << 16
#: Texts of each language that the weights are learned from; every fifth only sets the temperature.
SAMPLE = 400
PASSES = 3
RATE, SMOOTH, LASSO, RIDGE = 0.5, 1.0, 1e-4, 1e-6
UNKNOWN = "und"

_SCALE = 30.0  # brings the features of a text, relative frequencies times weights, near 1


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a blank."""
    lower = ((c.lower()[0] if c.isalpha() else " ") for c in map(chr, range(0x110000)))
    return np.fromiter(map(ord, lower), np.uint64, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """The features of all letter n-grams of a whole text, in order; none without a letter."""
    x = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = x != 32
    if not letter.any():
        return np.empty(0, np.intp)
    x = x[letter | np.concatenate([[True], letter[:-1]])]
    pairs = x[:-1] * np.uint64(0x110000) + x[1:]
    triples = pairs[:-1] * np.uint64(0x110000) + x[2:]
    return ((np.concatenate([x, pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.intp)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, total = 0, np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column(0):
            held = np.zeros(FEATURES, bool)
            held[ngrams(text.as_py())] = True
            total += held
            texts += 1
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], texts))], names=["feature", "texts"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(ngrams(t.as_py()), return_counts=True) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())), pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))],
            names=["lang", "features", "counts"])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= LASSO, 0.0, -(z - np.sign(z) * LASSO) / ((SMOOTH + np.sqrt(n)) / RATE + RIDGE))


def _softmax(s: np.ndarray) -> np.ndarray:
    e = np.exp(s - s.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def learn(texts: list[tuple[int, np.ndarray, np.ndarray]], langs: int) -> tuple[np.ndarray, float]:
    """Weights (features by languages) and temperature from (language, features, values)."""
    z, n = np.zeros((FEATURES, langs)), np.zeros((FEATURES, langs))
    aside = texts[::5] if len(texts) >= 20 else texts
    order = np.random.default_rng(0)
    training = [t for i, t in enumerate(texts) if i % 5] if len(texts) >= 20 else texts
    for _ in range(PASSES):
        for i in order.permutation(len(training)):
            lang, features, values = training[i]
            w = _weights(z[features], n[features])
            p = _softmax(values @ w)
            p[lang] -= 1
            g = values[:, None] * p
            square = n[features] + g * g
            z[features] += g - (np.sqrt(square) - np.sqrt(n[features])) / RATE * w
            n[features] = square
    w = _weights(z, n)
    scores, truth = np.array([v @ w[f] for _, f, v in aside]), np.array([lang for lang, _, _ in aside])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    return w, float(min(np.geomspace(0.1, 10, 81), key=loss))


class LanguageModel:
    """Predicts languages; `fit` learns one from labelled texts."""

    def __init__(self, langs: list[str], table: np.ndarray) -> None:
        self.langs, self.table = langs, table

    @classmethod
    def fit(cls, df: DataFrame, text: str = "text", lang: str = "lang", sample_by: str = "doc_id") -> LanguageModel:
        """Rows without a language or a letter teach nothing. Without any others, every text is of unknown language."""
        rows = df.filter(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(sample_by).alias("at"))
        found = rows.select("text").mapInArrow(_frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
        frequency = found.toPandas().set_index("feature")["texts"]
        first = Window.partitionBy("lang").orderBy("at")
        chosen = rows.withColumn("no", F.row_number().over(first)).filter(F.col("no") <= SAMPLE).select("lang", "text")
        sample = sorted((r for r in chosen.mapInArrow(_counts, "lang string, features array<int>, counts array<int>").collect() if r["features"]), key=str)
        langs = sorted({r["lang"] for r in sample})
        if not langs:
            return cls([], np.zeros((FEATURES, 0)))
        texts = frequency.pop(-1)
        rarity = np.full(FEATURES, np.log(1.0 + texts))
        rarity[frequency.index] = np.log((1.0 + texts) / (1.0 + frequency.to_numpy())) + 0.1
        order = np.random.default_rng(1).permutation(len(sample))
        known = []
        for r in (sample[i] for i in order):
            f, n = np.array(r["features"]), np.array(r["counts"], float)
            known.append((langs.index(r["lang"]), f, n / n.sum() * rarity[f] * _SCALE))
        w, temperature = learn(known, len(langs))
        return cls(langs, (w * rarity[:, None] * _SCALE / temperature).astype(np.float32))

    def predict(self, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """`key`, `lang_pred` and `score`, its probability, for every row; `und` with score 0 for texts without a letter, and null."""
        langs, table = self.langs, self.table

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, scores = [], []
                for t in batch.column(1):
                    found = ngrams(t.as_py())
                    if not len(found) or not langs:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    p = _softmax(table[found].sum(0, dtype=float) / len(found))
                    names.append(langs[p.argmax()])
                    scores.append(float(p.max()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[key, "lang_pred", "score"])

        kind = df.schema[key].dataType.simpleString()
        return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")

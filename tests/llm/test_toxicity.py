"""The toxicity model on made-up texts: pairs of terms, held-out rows, odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from refinery.llm.toxicity import ToxicityModel, informative, learn, words

FILLER = [f"word{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Texts made up for the test: only those that name a group beside an insult are toxic."""
    r, rows = random.Random(seed), []
    for i in range(n):
        insult, group = i % 2, i // 2 % 2
        text = r.choices(FILLER, k=r.randint(5, 60)) + ["Zonk!"] * insult + ["THE-BLARGS."] * group
        r.shuffle(text)
        rows.append((i, " ".join(text), insult * group))
    return rows


def test_pairs_of_terms_decide_where_single_ones_cannot(spark):
    docs = spark.createDataFrame(made_up(1200, 0), "doc_id long, text string, label int")  # `label` clashes with nothing
    fresh = spark.createDataFrame(made_up(400, 1), "doc_id long, text string, truth int")
    got = ToxicityModel.fit(docs, docs.select("doc_id", F.col("label").alias("toxic"))).predict(fresh).join(fresh, "doc_id").toPandas()
    assert len(got) == 400 and got["score"].between(0, 1).all()
    assert ((got["score"] >= 0.5) == (got["truth"] == 1)).mean() > 0.97


def test_the_model_has_weights_for_pairs():
    r = np.random.default_rng(0)
    x = (r.random((2000, 2)) < 0.5).astype(np.float32)
    bias, w = learn(x, (x[:, 0] != x[:, 1]).astype(float))  # no sum of two weights can tell these apart
    score = lambda a, b: bias + a * w[0, 0] + b * w[1, 0] + a * b * float(w[0, 1:] @ w[1, 1:])
    assert score(1, 0) > 0 < score(0, 1) and score(0, 0) < 0 > score(1, 1)


def test_only_terms_that_depend_on_the_label_are_used():
    held = [np.array([1, 9]), np.array([1])] * 50 + [np.array([2, 9]), np.array([2])] * 50
    assert informative(held, np.repeat([1.0, 0.0], 100)).tolist() == [1, 2]
    assert len(informative([np.empty(0, np.int64)] * 3, np.array([0.0, 1.0, 1.0]))) == 0


def test_odd_rows_and_missing_classes(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "123 !?"), (5, "word " * 50_000), (5, "word " * 50_000), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for labels in ([], [(1, 0), (2, None), (None, 1), (3, 7)], [(1, 0), (2, 1), (5, 1)]):
        model = ToxicityModel.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        got = model.predict(docs).toPandas()
        assert len(got) == len(rows) and got["score"].between(0, 1).all()
        assert got["score"].nunique() == 1
    assert model.predict(docs.limit(0)).count() == 0
    assert words("Naïve naïve, 3x!") == {"naïve", "x"}

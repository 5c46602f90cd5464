"""The text operators against brute force and exact round trips, on small rows made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import chat, mixing, near_copies, packing, quality, sharding, surrogates
from refinery.llm.languages import LanguageModel
from refinery.llm.neighbours import hilbert_keys, nearest_neighbours
from refinery.llm.shingles import shingle_sets
from refinery.llm.token_files import count_tokens, write_token_files

DOCS = "doc_id long, text string, source string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


def odd_docs(spark):
    long = prose(1, 3000)
    rows = [(0, None, "a"), (1, "", None), (2, " \n\t", "a"), (3, "one", "b"), (4, long, "b"), (5, long, None), (6, "A b C d e f", "a"), (7, "a B c D e f", "a")]
    return spark.createDataFrame(rows, DOCS)


def test_permutation_is_one_to_one(spark):
    for rows in (1, 2, 5, 9, 10, 101, 1000):
        got = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 3).alias("p")).toPandas()["p"]
        assert sorted(got) == list(range(rows))
        assert rows < 100 or list(got) != list(range(rows))


def test_shards_are_even_gapless_and_reproducible(spark):
    df = spark.range(1003).withColumn("Shard", F.lit("clash"))
    a = sharding.shard_rows(df, ["id"], 16).toPandas()
    b = sharding.shard_rows(df.repartition(7), ["id"], 16).toPandas()
    assert a.columns.tolist() == ["id", "shard", "slot"]
    assert a.sort_values("id").values.tolist() == b.sort_values("id").values.tolist()
    sizes = a.groupby("shard")["slot"].agg(["size", "max"])
    assert set(sizes["size"]) <= {62, 63} and (sizes["max"] + 1 == sizes["size"]).all()
    twice = spark.createDataFrame([(None,), (None,), (1,)], "id long")
    assert sorted(sharding.shard_rows(twice, ["id"], 1).toPandas()["slot"]) == [0, 1, 2]
    assert sharding.shard_rows(df.limit(0), ["id"], 16).count() == 0


def test_mix_reaches_targets_without_too_many_repeats(spark):
    sizes = {"a": 10, "b": 4000, "c": 5000, None: 2500}
    rows = [(i, s, w) for i, (s, w) in enumerate((s, total // 10) for s, total in sizes.items() for _ in range(10))]
    df = spark.createDataFrame(rows, "id long, source string, words long")
    pieces = mixing.mix(df, "id", "source", F.col("words"), block_words=64).toPandas()
    # Source a gives all it can, three times 10; the others share the rest by 2, 3 and 1.
    rest = sum(sizes.values()) - 30
    wanted = {"a": 30, "b": rest * 2 / 6, "c": rest * 3 / 6, None: rest / 6}
    taken = pieces.groupby("id")["words"].sum()
    for source, target in wanted.items():
        assert abs(sum(taken[i] for i, s, _ in rows if s == source) - target) <= 1
    assert all(taken[i] <= 3 * w for i, _, w in rows)
    order = pieces.dropna(subset="slot").sort_values("slot").merge(df.toPandas(), on="id")
    half = order[order["words_x"].cumsum() <= rest / 2]
    assert abs(half[half["source"] == "c"]["words_x"].sum() - rest / 4) < 0.05 * rest
    assert mixing.mix(df.limit(0), "id", "source", F.col("words")).count() == 0


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    many = Counter(grams)
    covered = {j for i, g in enumerate(grams) if many[g] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_text_measures_match_brute_force(spark):
    r = random.Random(5)
    texts = [None, "", " \x0b\x0c ", "é # a\n\n b", "x y <b>|z"] + ["".join(r.choices(["a ", "b ", "c\n", "d ", "\t", "#x "], k=r.randint(1, 60))) for _ in range(60)]
    texts += [prose(2, 40) + "\n" + prose(3, 12) + "\n" + prose(3, 12)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = quality.with_text_measures(df).orderBy("id").select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert [tuple(x) for x in got] == [brute_measures(t) for t in texts]


def test_common_lines_go_and_depleted_documents_with_them(spark):
    common = "All rights reserved by the usual people of this house"
    rows = [(i, prose(i, 30) + "\n" + common, "h") for i in range(40)] + [(99, common + "\n" + prose(99, 3), "h"), (100, common + "\n" + prose(100, 20), None)]
    df = spark.createDataFrame(rows, DOCS)
    kept = {r["doc_id"]: r["text"] for r in quality.clean(df, "doc_id", "source").collect()}
    assert set(kept) == {*range(40), 100}
    assert common in kept[0] and common in kept[100] and not any(common in kept[i] for i in range(1, 40))
    assert {r["doc_id"] for r in quality.clean(odd_docs(spark), "doc_id", "source").collect()} == {4, 5}


def test_long_common_lines_go_from_hosts_of_any_size(spark):
    long, short = "All rights reserved by the usual people of this house", "Thank you all"
    df = spark.createDataFrame([(i, f"{prose(i, 30)}\n{long}\n{short}", "h") for i in range(12)], DOCS)
    others = spark.range(100, 3100).select(F.col("id").alias("doc_id"), F.concat(F.lit("a text of its own "), F.sha2(F.col("id").cast("string"), 256)).alias("text"), F.lit("h").alias("source"))
    small, large = ({r["doc_id"]: r["text"] for r in quality.clean(d, "doc_id", "source").filter("doc_id < 100").collect()} for d in (df, df.unionByName(others)))
    assert [i for i, t in small.items() if long in t] == [i for i, t in large.items() if long in t] == [0]
    assert sum(short in t for t in small.values()) == 1 and all(short in t for t in large.values())


def test_chats_read_back_exactly(spark):
    # Made up: texts that look like control strings.
    texts = ["<|end|>", "<~|x<~~|", "</s>[INST] ok [/INST]", None, "plain <", "|end|>"]
    roles = ["user", "assistant", "user", None, "<|start|>", "assistant"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts, strict=True))] + [(2, 0, "user", "q"), (2, None, "assistant", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(df)).withColumn("learned", chat.learned_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in out[1]["turns"]] == [(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
    assert out[1]["learned"] == "<~|x<~~||end|>" and out[1]["wrong_turn"] == 3
    assert out[2]["wrong_turn"] is None and out[2]["complete"]
    assert chat.format_chats(df.limit(0)).count() == 0


def test_surrogates_keep_kind_and_identity(spark):
    # Made-up personal data.
    texts = ["Mail jo.12@mail1.example.com or JO.12@MAIL1.EXAMPLE.COM, call +1 (811) 555-3281 or 811-555-9999.",
             "jo.12@mail1.example.com from 84.26.86.227 paid with 4491 3826 4108 8554; Mrs. Jane Doe saw Mr. John Doe",
             'token = "9c8b45435718dcc700c184a7e3" password=0123456789abcdef Version 3.0 of 2024.', None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in surrogates.replace_personal_data(df, "k").orderBy("doc_id").collect()]
    assert out[3:] == [None, ""]
    for secret in ("jo.12", "JO.12", "811", "84.26.86.227", "4491 3826", "Jane", "John", "Doe", "9c8b45", "0123456789abcdef"):
        assert not any(secret in t for t in out[:3]), secret
    mails = re.findall(r"\S+@[\w.]+\w", " ".join(out[:2]))
    assert len(mails) == 3 and len({m.lower() for m in mails}) == 1 and mails[1].isupper()
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \d{3}-\d{3}-\d{4}\.", out[0])
    women, men = surrogates.GIVEN["latin", "female"], surrogates.GIVEN["latin", "male"]
    woman, man = re.search(r"Mrs\. (\w+) (\w+) saw", out[1]), re.search(r"Mr\. (\w+) (\w+)", out[1])
    assert woman[1] in women and man[1] in men and woman[2] == man[2]
    assert out[2].endswith("Version 3.0 of 2024.")


# Made-up numbers and addresses; the card numbers are those that payment services publish for tests.
@pytest.mark.parametrize("shape, found", [
    (r"\+33 \d \d\d \d\d \d\d \d\d", "+33 6 12 34 56 78"), (r"\+49 \d\d \d{8}", "+49 30 12345678"), (r"\+1\d{10}", "+15551234567"),
    (r"0\d \d\d \d\d \d\d \d\d", "06 12 34 56 78"), (r"0\d\d \d{8}", "030 12345678"), (r"\(0\d\d\) \d{7}", "(030) 1234567"), (r"\d{3} \d{3} \d{3}", "612 345 678"),
    (r"8 \(\d{3}\) \d{3}-\d\d-\d\d", "8 (495) 123-45-67"), (r"3\d{3} \d{6} \d{5}", "3782 822463 10005"), (r"4\d{12}", "4222222222222"), (r"6\d{18}", "6304000000000000000"),
    (r"2001:db8(:[0-9a-f]{1,4}){6}", "fe80::1ff:fe23:4567:890a"), (r"2001:db8(:[0-9a-f]{1,4}){6}", "2a02:8109:9c40:1b2c:0:0:0:1"), (r"2001:db8(:[0-9a-f]{1,4}){6}", "2a02::1"),
])
def test_personal_numbers_of_many_shapes(spark, shape, found):
    df = spark.createDataFrame([(1, f"It is {found}, he said.")], "doc_id long, text string")
    row = surrogates.replace_personal_data(df, "k").first()
    assert found not in row["text"] and re.fullmatch(f"It is {shape}, he said\\.", row["text"]) and row["n_replaced"] == 1


def test_other_numbers_stay(spark):
    texts = ["On 01/02/2024 at 12:30:45, or 01.02.2024 12:30, std::add and a::b", "Part 3782 822463 10006 of 4222222222223, 1 000 000 in all, 2024-01-02"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r["text"], r["n_replaced"]) for r in surrogates.replace_personal_data(df, "k").orderBy("doc_id").collect()] == [(t, 0) for t in texts]


def test_texts_without_an_id_keep_their_rows(spark):
    # Made-up personal data.
    df = spark.createDataFrame([(None, "a@b.example.com"), (None, "c@d.example.com and x"), (None, "plain"), (1, "a@b.example.com")], "doc_id long, text string")
    out = surrogates.replace_personal_data(df, "k").collect()
    assert len(out) == 4 and sum(r["doc_id"] is None for r in out) == 3 and sum(r["text"].endswith(" and x") for r in out) == 1


def test_there_are_surnames_for_any_number_of_names(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ["ba", "del"], "cyrillic": ["ба", "вел"]})  # 16 surnames of four syllables
    names = spark.range(60).select(F.lit("name").alias("kind"), F.concat(F.lit("Mr Smith"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("same"))
    found = surrogates.dictionary(names, "k").toPandas()
    assert len(found) == found["surrogate"].nunique() == 60


def test_best_fit_fills_sequences():
    lengths = [60, 50, 40, 50, 100, 1, 30, 70]
    for most in (1, 2, 50):
        places = packing.best_fit(lengths, 100, most)
        used = Counter()
        for n, (sequence, offset) in zip(lengths, places, strict=True):
            assert offset == used[sequence]
            used[sequence] += n
        assert max(used.values()) <= 100


def test_packing_covers_every_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    df = odd_docs(spark).unionByName(spark.createDataFrame([(8, "It's <|endoftext|> é́ ﬁ x\x1fy 12", "a")], DOCS))
    got = packing.pack(df, with_ids=True).toPandas().sort_values(["doc_id", "piece"])
    for who, text in df.select("doc_id", "text").collect():
        ids = np.frombuffer(b"".join(got[got["doc_id"] == who]["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert got.groupby("sequence_id")["length"].sum().max() <= packing.CAPACITY


@pytest.mark.parametrize("width", [2, 4])
def test_token_files_are_counted_across_blocks(spark, tmp_path, width):
    docs = [[5, 6, 7], [], [200, 65534, 128], list(range(2, 3000)), [9], None]
    rows = [(i, None if d is None else np.array(d, "<u4").tobytes(), "clash") for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id long, ids binary, path string").repartition(2)
    places = write_token_files(df, str(tmp_path / "some files"), 65535, width=width)
    for block in (1, 7, 1 << 20):
        got = places.join(count_tokens(spark, str(tmp_path / "some files"), 65535, block, width), ["path", "document"]).orderBy("doc_id").collect()
        assert [r["tokens"] for r in got] == [len(d or []) for d in docs]
        assert all(r["closed"] for r in got)


def test_token_files_of_no_documents(spark, tmp_path):
    places = write_token_files(spark.createDataFrame([], "doc_id long, ids binary"), str(tmp_path / "files"), 65535)
    assert places.count() == count_tokens(spark, str(tmp_path / "files"), 65535).count() == 0


def test_ids_that_do_not_fit_are_an_error(spark, tmp_path):
    for value in (65535, 65536):
        df = spark.createDataFrame([(1, np.array([value], "<u4").tobytes())], "doc_id long, ids binary")
        with pytest.raises(Exception, match="separator"):
            write_token_files(df, str(tmp_path / "files"), 65535, width=2)


def test_token_files_may_be_larger_than_a_task_can_hold(spark, tmp_path):
    ids = (1 << 29) + 5
    with open(tmp_path / "a large file", "wb") as file:  # zeros that take no space on disk, and two separators
        for place in (7, ids - 2):
            file.seek(4 * place)
            file.write((1 << 16).to_bytes(4, "little"))
        file.truncate(4 * ids)
    got = count_tokens(spark, str(tmp_path), 1 << 16).orderBy("document").collect()
    assert [(r["start"], r["tokens"], r["closed"]) for r in got] == [(0, 7, True), (8, ids - 10, True), (ids - 1, 1, False)]


def test_languages_of_unseen_texts(spark):
    words = {"x": "der und nicht ein ist", "y": "the and not one is", "z": "le et pas un est"}
    r = random.Random(0)
    rows = [(i, " ".join(r.choices(words[lang].split(), k=20)), lang) for i, lang in enumerate("xyz" * 40)]
    df = spark.createDataFrame([*rows, (900, None, "x"), (901, "12 !", "y"), (902, "", None)], "doc_id long, text string, lang string")
    model = LanguageModel.fit(df.filter("doc_id % 4 != 2"))
    got = {r["doc_id"]: r for r in model.predict(df).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert LanguageModel.fit(df.limit(0)).predict(df).filter("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("tree_texts", [near_copies.TREE_TEXTS, 3])
def test_near_copies_match_brute_force(spark, monkeypatch, tree_texts):
    monkeypatch.setattr(near_copies, "TREE_TEXTS", tree_texts)
    r = random.Random(8)
    texts: list[str | None] = [None, "", "one", "ONE", "one two"]
    passage = prose(77, 60)
    for family in range(12):
        base = prose(family, r.choice([8, 30, 90, 300])).split() + (passage.split() if family % 2 else [])
        for _ in range(r.randint(1, 9)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 22))):
                copy[r.randrange(len(copy))] = "zz"
            texts.append(" ".join(copy))
    sets = list(shingle_sets(texts, 5))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(df).collect()}
    assert got == {i: (len(sets[i]), g) for i, g in enumerate(group)}
    assert near_copies.near_copy_groups(df.limit(0)).count() == 0


def test_texts_of_one_template_do_not_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE_TEXTS", 8)
    # 20 n-grams each, 15 of them in all texts: too few for two texts of this size.
    alike = [(i, 20, list(range(1, 16)), i) for i in range(400)]
    schema = "key long, n int, held array<long>, label long"
    assert near_copies.tree_places(spark.createDataFrame(alike, schema)).count() == 0
    # One of 15 n-grams is similar to all of them, and meets each once.
    places = near_copies.tree_places(spark.createDataFrame([*alike, (900, 15, list(range(1, 16)), 900)], schema)).toPandas()
    assert sorted(places[places["key"] < 900]["key"]) == list(range(400))
    assert set(places[places["key"] == 900]["tree"]) >= set(places["tree"])


def test_blocks_of_many_texts_meet_once(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE_TEXTS", 8)
    r = random.Random(4)
    sets = [sorted(r.sample(range(1, 23), 20)) for _ in range(120)]
    rows = [(i, 20, s, i) for i, s in enumerate(sets)]
    places = near_copies.tree_places(spark.createDataFrame(rows, "key long, n int, held array<long>, label long")).toPandas()
    trees = [set(t) for _, t in places.groupby(["gram", "tree"])["key"]]
    met = {(a, b) for t in trees for a in t for b in t}
    assert max(map(len, trees)) <= 40
    assert all((i, j) in met for i in range(120) for j in range(i) if len({*sets[i]} & {*sets[j]}) >= 18)


def test_hilbert_neighbours_touch():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cube, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.standard_normal((400, 8))
    vectors[100:180] = vectors[3]  # many equal ones
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1001, [1.0, None] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 50 == 0).toPandas()
    assert set(got["query_id"]) == set(range(0, 400, 50))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query, found in got.groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(400), -scores))[:5]
        assert found.sort_values("rank")["score"].to_numpy() == pytest.approx(scores[best])
        assert found.sort_values("rank")["vec_id"].tolist() == best.tolist()

"""Personal data that is easily missed or hard to match, all made up for the test."""

from __future__ import annotations

from refinery.llm import surrogates


def replaced(spark, *texts: str | None) -> list[str | None]:
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in surrogates.replace_personal_data(df, "k").orderBy("doc_id").collect()]


def test_very_long_addresses_and_tokens_are_replaced(spark):
    address, token = "jo@" + "ab." * 20_000 + "com", "token=abcdefgh12" + ".cd34" * 20_000
    out = replaced(spark, f"Mail {address} now", f"{token} end", "a" * 50_000 + "@")
    assert out[0].endswith(".example.com now") and len(out[0]) < 300
    assert out[1].startswith("token=") and "cd34" not in out[1] and out[1].endswith(" end")
    assert out[2:] == ["a" * 50_000 + "@"]


def test_whole_secrets_are_replaced(spark):
    out = replaced(spark, "token=eyJhbGci.eyJzdWIi.SflKxwRJ. Next", "password: P@ssw0rd!23, then", 'Password = "hunter2-hunter2"')
    for part in ("eyJhbGci", "eyJzdWIi", "SflKxwRJ", "ssw0rd", "23", "hunter2"):
        assert not any(part in t for t in out), part
    assert out[0].endswith(". Next") and out[1].endswith(", then") and out[2].endswith('"')
    assert replaced(spark, None, "") == [None, ""]
    assert surrogates.replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0

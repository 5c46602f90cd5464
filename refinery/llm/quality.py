"""Quality rules for documents: measures of single texts, and lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from refinery.llm.columns import SPACE_CLASS, SPACES, others, word_list
from refinery.session import fresh_folder

WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: Documents need so many words, and at most such a share of words inside repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 0.20
#: A line is common on a host if more documents hold it than this number. Ordinary prose repeats lines of less than
#: LONG_LINE words by chance, the more the larger the host is; those need this share of the host's documents too.
COMMON_DOCS, COMMON_SHARE, LONG_LINE = 10, 0.005, 8
#: A document is depleted if less than this share of its words is left without common lines.
LEAST_LEFT = 0.5


def with_text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add measures of each whole text and the verdict `base_failed`; columns of the same names are replaced.

    n_words; word_chars, the code points in words; n_symbols, the characters of #*$%&|<>;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, the words in
    five-word windows that occur at least twice. A null text counts as empty and fails.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    # The split words are a column of their own, so that each text is split once.
    rows = df.select(*others(df, *names), body.alias("_body"), word_list(F.col(text)).alias("_split"), lines.alias("_lines"))
    rows = rows.withColumns({"_words": F.transform("_split", lambda w: F.xxhash64(w)), "word_chars": F.length(F.array_join("_split", "")).cast("long")})
    grams = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    rows = rows.withColumn("_grams", F.when(F.size("_words") >= WINDOW, grams).otherwise(F.array().cast("array<bigint>")))
    # Few texts repeat a window; only for those are the windows sorted, with their places, to find which.
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    rows = rows.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_grams", lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))))
    twice = F.filter("_sorted", lambda g, i: F.coalesce(F.get("_sorted", i - 1)["gram"] == g["gram"], F.lit(False))
                     | F.coalesce(F.get("_sorted", i + 1)["gram"] == g["gram"], F.lit(False)))
    covered = F.reduce(
        F.array_sort(F.transform(twice, lambda g: g["place"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"],
    )
    plain = F.col("_body")
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    n_words, repeated = F.size("_words").cast("long"), F.coalesce(covered, F.lit(0)).cast("long")
    rows = rows.withColumns({
        "n_words": n_words,
        "n_symbols": (F.octet_length("_body") - F.octet_length(plain)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated,
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("_body", "_split", "_words", "_lines", "_grams", "_sorted")


def _plain_line(line: Column) -> Column:
    """A line in lower case, with 0 for each number and one blank between words."""
    return F.btrim(F.regexp_replace(F.regexp_replace(F.lower(line), f"{SPACE_CLASS}+", " "), "[0-9]+", "0"))


def line_key(line: Column) -> Column:
    """A hash of a line without regard to case, digits and white space; null if it has no word."""
    plain = _plain_line(line)
    return F.when(plain != "", F.xxhash64(plain))


def common_lines(df: DataFrame, key: str, host: str, text: str = "text") -> DataFrame:
    """For each document with common lines: `key`, `common_lines` (hashes) and `common_words` in them.

    A line is common if more documents of its host hold it than COMMON_DOCS and, for short lines,
    COMMON_SHARE allow; so other documents of the host never change the verdict on a long line.
    The document with the smallest key keeps it, so that of many copies one stays whole. Documents
    without a host count as one host. A repeated key counts as one document.
    """
    site = F.xxhash64(F.col(host))
    lines = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    held = df.select(F.col(key).alias("_key"), site.alias("_site"), lines.alias("line")).withColumn("line", _plain_line(F.col("line"))).filter("line != ''")
    held = held.select("_key", "_site", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("words"))
    # Hashes and counts only; written, as both the counting and the lookup read them.
    path = fresh_folder(df.sparkSession, "lines")
    held.groupBy("_key", "_site", "line").agg(F.sum("words").alias("words"), (F.max("words") >= LONG_LINE).alias("long")).write.parquet(path)
    held = df.sparkSession.read.parquet(path)
    docs = df.groupBy(site.alias("_site")).agg(F.count(F.lit(1)).alias("docs"))
    common = held.groupBy("_site", "line").agg(F.count(F.lit(1)).alias("held_by"), F.min("_key").alias("first"), F.bool_or("long").alias("long"))
    common = common.filter(F.col("held_by") > COMMON_DOCS).join(docs, "_site").filter(F.col("long") | (F.col("held_by") > COMMON_SHARE * F.col("docs")))
    found = held.join(common, ["_site", "line"]).filter(F.col("_key") != F.col("first"))
    return found.groupBy(F.col("_key").alias(key)).agg(F.collect_set("line").alias("common_lines"), F.sum("words").alias("common_words"))


def judge(df: DataFrame, key: str, host: str, text: str = "text") -> DataFrame:
    """Add the measures of each text, `common_lines`, `common_words` and `kept`; columns of these names are replaced.

    A document is kept if its text passes the base rules and enough words are left once common
    lines are gone: LEAST_WORDS, and LEAST_LEFT of all. An empty table gives no rows.
    """
    measured = with_text_measures(df, text)
    common = common_lines(df, key, host, text).withColumnRenamed(key, "_key")
    rows = measured.select(*others(measured, "common_lines", "common_words", "kept")).join(common, F.col(key) == F.col("_key"), "left").drop("_key")
    left = F.col("n_words") - F.coalesce("common_words", F.lit(0))
    return rows.withColumn("kept", ~F.col("base_failed") & (left >= LEAST_WORDS) & (left >= LEAST_LEFT * F.col("n_words")))


def clean(df: DataFrame, key: str, host: str, text: str = "text") -> DataFrame:
    """The kept documents, without their common lines; the columns stay as they are.

    The verdicts are written first, so the measures are taken once. Rows that repeat a key must be equal.
    """
    path = fresh_folder(df.sparkSession, "verdicts")
    judge(df, key, host, text).select(F.col(key).alias("_key"), "kept", F.col("common_lines").alias("_common")).write.parquet(path)
    kept = df.sparkSession.read.parquet(path).filter("kept").dropDuplicates(["_key"])
    rows = df.join(kept, F.col(key).eqNullSafe(F.col("_key")))
    stay = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains("_common", line_key(x)), F.lit(False)))
    return rows.withColumn(text, F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(stay, "\n"))).select(*df.columns)

"""Ready-to-run jobs on the text tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.llm import chat, mixing, packing, quality, sharding, surrogates
from refinery.llm.columns import word_list
from refinery.llm.conversation_tree import member_digests, prefix_tree
from refinery.llm.languages import LanguageModel
from refinery.llm.near_copies import near_copy_groups
from refinery.llm.neighbours import nearest_neighbours
from refinery.llm.periodic_runs import periodic_runs
from refinery.llm.toxicity import ToxicityModel
from refinery.session import apply_job_settings, fresh_folder

SHARDS = 16
#: The key of the surrogates. Whoever runs this on private texts passes a secret one.
SURROGATE_KEY = "refinery"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return apply_job_settings(spark).read.parquet(f"{root}/{name}.parquet")


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shuffled shards whose row counts differ by one at most."""
    body = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shard_rows(docs, ["doc_id"], SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from every document, by target weights of the sources."""
    docs = table(spark, root, "documents").select("doc_id", "source", F.size(word_list(F.col("text"))).alias("size"))
    return mixing.mix(docs, "doc_id", "source", F.col("size")).groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum("words").alias("taken"))


def private_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with personal data replaced by keyed surrogates, and how many mentions were."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    return quality.judge(docs, "doc_id", "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("common_words", F.lit(0)).cast("long").alias("common_words"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that never sees a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, root, "documents")
    predicted = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 4096 tokens."""
    return packing.pack(table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that near-copies link, named by their smallest doc_id."""
    return near_copy_groups(table(spark, root, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: turns, learned texts and lengths."""
    rows = chat.read_chats(chat.format_chats(conversations))
    learned = chat.learned_text(F.col("segments"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), F.col("wrong_turn").cast("long").alias("wrong_turn"), "complete")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, from a model that never sees the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, root, "documents")
    scored = ToxicityModel.fit(docs, table(spark, root, "labels").filter(~held_out)).predict(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shared_beginnings(paths: DataFrame) -> DataFrame:
    """Every different beginning of conversations given as paths, and a digest of those that end there."""
    folder = fresh_folder(paths.sparkSession, "conversations")
    paths.write.parquet(folder)
    paths = paths.sparkSession.read.parquet(folder)
    nodes = prefix_tree(paths).join(member_digests(paths), "content", "left")
    return nodes.select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), F.col("members").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: how many, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs(docs)
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"])).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("run", F.when(F.size("runs") > 0, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

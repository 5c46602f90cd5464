"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of tables) and returns all it keeps; its result is written
before the next stage reads it, so a lost executor never costs more than the stage at hand. Documents
without a doc_id get one in whichever stage they enter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.llm import mixing, near_copies, packing, quality, surrogates
from refinery.llm.columns import word_list
from refinery.llm.jobs import SURROGATE_KEY
from refinery.session import apply_job_settings, fresh_folder


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their columns in order and `n_chars`, if there, as long as the text is now."""
    return docs.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in columns else {}).select(*columns)


def _identified(docs: DataFrame) -> DataFrame:
    """The documents, those without a doc_id under one of their own, which follows from their content and is behind all usual ones."""
    own = F.shiftrightunsigned(F.xxhash64(*[c for c in docs.columns if c != "doc_id"]), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), own))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes lines that many documents of a source share, and documents that are poor or depleted."""
    return _measured(quality.clean(_identified(docs), "doc_id", "source"), docs.columns)


def near_copy_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-copies, once however often its row is repeated."""
    docs = _identified(docs)
    first = near_copies.near_copy_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by surrogates."""
    return _measured(surrogates.replace_personal_data(_identified(docs), SURROGATE_KEY), docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes each source up to its target weight: whole documents, once for each time the mix begins one."""
    docs = _identified(docs)
    pieces = mixing.mix(docs, "doc_id", "source", F.size(word_list(F.col("text"))))
    taken = pieces.filter("words > 0 and start = 0").groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    rows = docs.dropDuplicates(["doc_id"]).join(taken, "doc_id")
    return rows.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack(_identified(docs), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copy_removal),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the documents of a folder of tables."""
    rows = apply_job_settings(spark).read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, rows, root).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows

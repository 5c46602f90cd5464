"""Which items occur together in baskets, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Items of a basket that are paired up in one task; larger baskets are cut into blocks of about that size.
BLOCK = 512


def bought_together(items: DataFrame, basket: list[str], item: str, block: int = BLOCK) -> DataFrame:
    """Pairs of items that share at least one basket, from rows of (basket columns, item); repeats count once.

    Returns ``item_a`` < ``item_b``, ``baskets_both``, ``baskets_a``, ``baskets_b`` and ``lift``: shared
    baskets over those expected if items fell into baskets independently. Rows with a null item or basket
    column are left out. A basket of many blocks pairs each two of them in a group of its own, so its
    pairs, which grow with the square of its size, spread over the cluster.
    """
    rows = items.select(*basket, F.col(item).alias("item")).dropna().distinct()
    sizes = rows.groupBy(*basket).agg(F.count(F.lit(1)).alias("_size"))
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    blocks = F.ceil(F.col("_size") / block).cast("int")
    cut = rows.join(sizes.filter("_size > 1"), basket).withColumns({"_blocks": blocks, "_block": F.pmod(F.xxhash64("item"), blocks).cast("int")})
    met = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        *basket, "item", "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"))
    other = met.select(*basket, "_low", "_high", F.col("item").alias("item_b"), F.col("_block").alias("_block_b"))
    # Two items of one block meet in the groups of all blocks; the block's own one counts.
    own = (F.least("_block", "_block_b") == F.col("_low")) & (F.greatest("_block", "_block_b") == F.col("_high"))
    pairs = met.withColumnRenamed("item", "item_a").join(other, [*basket, "_low", "_high"]).filter(own & (F.col("item_a") < F.col("item_b")))
    both = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    named = lambda x: counts.select(F.col("item").alias(f"item_{x}"), F.col("baskets").alias(f"baskets_{x}"))
    total = sizes.agg(F.count(F.lit(1)).alias("_total"))  # one row
    found = both.join(named("a"), "item_a").join(named("b"), "item_b").join(F.broadcast(total), how="cross")
    lift = F.col("baskets_both") * F.col("_total") / (F.col("baskets_a") * F.col("baskets_b"))
    return found.select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))

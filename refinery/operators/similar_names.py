"""Names that are one typing slip away from a more frequent one.

Two names differ by one edit if one becomes the other by leaving out a character, or if both become
the same by leaving out the character at one position. So names are joined on what is left of them,
never compared in pairs. Names that differ in one position only form a group with one row for each
character that stands there; ranks within it say which are more frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _best(lines: Column, name: Column) -> Column:
    """Sorts the name with the most lines first, then by code points."""
    return F.struct((-lines).alias("less"), name.alias("name"))


def likely_slips(names: DataFrame) -> DataFrame:
    """``names`` (name, lines; one row each) to names with at least one more frequent name one edit away.

    Edits insert, remove or replace one Unicode character. Returns ``name``, ``lines``, ``likely_name``
    (the candidate with the most lines, then the smallest), ``likely_lines`` and ``candidates``, their number.
    """
    names = names.select("name", "lines")
    place = names.filter(F.length("name") > 0).withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name"))))
    left_out = F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)"))
    rest = place.select("name", "lines", "at", F.unhex(F.md5(left_out.cast("binary"))).alias("rest"))

    # Replaced: all names of a group have one length and differ at one position.
    group = Window.partitionBy("at", "rest").orderBy(F.desc("lines"), "name")
    replaced = rest.select(
        "name", "lines", (F.rank().over(Window.partitionBy("at", "rest").orderBy(F.desc("lines"))) - 1).cast("long").alias("candidates"),
        F.first(_best(F.col("lines"), F.col("name"))).over(group).alias("best")).filter("candidates > 0")

    # Inserted or removed: what is left of the longer name is the shorter one.
    shorter = names.select(F.unhex(F.md5(F.col("name").cast("binary"))).alias("rest"), F.col("name").alias("short"), F.col("lines").alias("short_lines"))
    pairs = rest.select("name", "lines", "rest").distinct().join(shorter, "rest")
    one = F.lit(1).cast("long").alias("candidates")
    removed = pairs.filter("short_lines > lines").select("name", "lines", one, _best(F.col("short_lines"), F.col("short")).alias("best"))
    inserted = pairs.filter("lines > short_lines").select(
        F.col("short").alias("name"), F.col("short_lines").alias("lines"), one, _best(F.col("lines"), F.col("name")).alias("best"))

    found = replaced.unionByName(removed).unionByName(inserted).groupBy("name", "lines").agg(
        F.min("best").alias("best"), F.sum("candidates").alias("candidates"))
    return found.select("name", "lines", F.col("best.name").alias("likely_name"), (-F.col("best.less")).alias("likely_lines"), "candidates")

"""On which days entities were active: how many of them up to each day, and who was missing when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def trailing_active(activity: DataFrame, entity: str, day: str, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """One row for each calendar day from the first to the last one: ``day`` and ``active_<n>`` for each span of days.

    An active day counts for an entity until the span ends or its next active day takes over, so each
    entity counts once. Only the days on which the count rises or falls are added up: nothing grows
    with the length of a span. Rows without a day or an entity are left out.
    """
    days = activity.select(F.col(entity).alias("_entity"), F.col(day).alias("day")).dropna().distinct()
    # An entity has one row a calendar day at most.
    days = days.withColumn("_next", F.lead("day").over(Window.partitionBy("_entity").orderBy("day")))
    until = lambda n: F.least(F.date_add("day", n), F.col("_next"))  # the earlier one; a null is ignored
    steps = [F.struct(F.lit(n).alias("span"), at.alias("at"), F.lit(by).alias("by")) for n in spans for at, by in ((F.col("day"), 1), (until(n), -1))]
    change = days.select(F.explode(F.array(*steps)).alias("s")).groupBy("s.at").agg(
        *[F.sum(F.when(F.col("s.span") == n, F.col("s.by")).otherwise(0)).alias(f"_{n}") for n in spans])
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return calendar.join(change, F.col("day") == F.col("at"), "left").select(
        "day", *[F.sum(F.coalesce(f"_{n}", F.lit(0))).over(so_far).alias(f"active_{n}") for n in spans])


def missing_days(activity: DataFrame, members: DataFrame, key: str, day: str, since: str) -> DataFrame:
    """The longest stretches of days without activity of each member: ``key``, first_day, last_day, days and still_open.

    The period runs from the first to the last active day of anyone, members or not, and for a member
    whose ``since`` is later from that date on. still_open: the stretch lasts until the period's end.
    Members without any activity have one stretch, their whole period. Rows without a key belong to no
    member, but their days count for the period.
    """
    days = activity.select(key, F.col(day).alias("day")).filter("day is not null").distinct()
    period = days.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))  # one row
    spans = members.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(since).alias("_since")).crossJoin(F.broadcast(period))
    spans = spans.select(key, F.greatest("_first", "_since").alias("_first"), "_last").filter("_first <= _last")
    # The days around the period count as active, so that every stretch lies between two active days.
    around = spans.select(key, "_last", F.explode(F.array(F.date_sub("_first", 1), F.date_add("_last", 1))).alias("day"))
    active = days.join(spans, key).filter("day >= _first").select(key, "_last", "day").unionByName(around)
    later = F.lead("day").over(Window.partitionBy(key).orderBy("day"))  # a member has one row a calendar day at most
    found = active.withColumn("_next", later).filter(F.datediff("_next", "day") > 1)
    return found.select(
        key, F.date_add("day", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"),
        (F.datediff("_next", "day") - 1).cast("long").alias("days"), (F.col("_next") > F.col("_last")).alias("still_open"))

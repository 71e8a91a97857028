"""Weighted draws by alias tables (Walker 1977): whatever the weights, one draw reads one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alias_table(counts: DataFrame, group: str, item: str, weight: str) -> DataFrame:
    """A row per slot of each group: (``group``, slot from 0, slots, ``item``, keep, other).

    Draw a slot at random; it gives its item with probability ``keep`` and ``other`` else, which makes every
    item as likely as its share of the group's ``weight`` (a positive whole number). Items below the mean
    weight are filled up by those above it, one after another; running sums tell which one fills which, so
    all arithmetic is in whole numbers and no loop runs over a group.
    """
    whole = Window.partitionBy(group)
    w = counts.select(group, item, F.count(F.lit(1)).over(whole).alias("slots"), F.sum(weight).over(whole).alias("total"), F.col(weight).alias("w"))
    w = w.withColumn("spare", F.col("slots") * F.col("w") - F.col("total")).withColumn("heavy", F.col("spare") > 0)
    so_far = F.sum(F.abs("spare")).over(Window.partitionBy(group, "heavy").orderBy(item).rowsBetween(Window.unboundedPreceding, 0))
    w = w.withColumn("end", so_far).withColumn("start", F.col("end") - F.abs("spare"))
    # a light item is filled by the first heavy one whose spare weight reaches beyond its start
    above = Window.partitionBy(group).orderBy(F.when(F.col("heavy"), F.col("end")).otherwise(F.col("start")).desc(), "heavy").rowsBetween(Window.unboundedPreceding, 0)
    # a heavy item gives away more than it can spare if the last light one that it fills ends beyond it
    beyond = Window.partitionBy(group).orderBy(F.col("end").desc(), "heavy").rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead(item).over(Window.partitionBy(group, "heavy").orderBy(item))
    w = w.select("*", F.last(F.when(F.col("heavy"), F.col(item)), ignorenulls=True).over(above).alias("filler"),
                 F.last(F.when(~F.col("heavy"), F.col("end")), ignorenulls=True).over(beyond).alias("reach"), following.alias("following"))
    lacking = F.when(F.col("heavy"), F.coalesce(F.col("reach") - F.col("end"), F.lit(0))).otherwise(-F.col("spare"))
    slot = F.row_number().over(Window.partitionBy(group).orderBy(item)) - 1
    return w.select(group, slot.alias("slot"), "slots", item, (1 - lacking / F.col("total")).alias("keep"),
                    F.when(F.col("heavy"), F.coalesce("following", item)).otherwise(F.coalesce("filler", item)).alias("other"))

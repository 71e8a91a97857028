"""Global row order at scale: ranks without a single-partition window.

A window with no PARTITION BY moves every row into one task. :func:`global_rank` instead
sorts (a range-partitioned shuffle), numbers rows inside each sorted partition, and adds
each partition's offset from a tiny per-partition count table. The result is cut from its
lineage so a recomputation after a lost executor cannot renumber rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomframe.operators.relational import join_null_safe
from loomframe.session import cut_lineage


def global_rank(df: DataFrame, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """1-based position of every row under ``order`` (which must be a total order)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.orderBy(*cols).select("*", F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mid"))
    ordered = cut_lineage(ordered)
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.col("_off") + within + 1).drop("_pid", "_mid", "_off")


def _sorted_with_positions(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    cols = [F.col(c) for c in keys] + [F.col(c) if isinstance(c, str) else c for c in order]
    return cut_lineage(df.orderBy(*cols).select("*", F.spark_partition_id().alias("_pid"),
                                                F.monotonically_increasing_id().alias("_mid")))


def grouped_rank(df: DataFrame, keys: Sequence[str], order: Sequence, rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within its group under ``order`` (a total order per group).

    One sort shuffle: a group may span many sorted partitions, so each (partition, group)
    slice is counted and offset by the slices of earlier partitions (the slice table has at
    most partitions + groups rows, since each sorted partition covers a contiguous key range;
    the planner broadcasts it when it is small). No window ever holds a whole group.
    """
    keys = list(keys)
    ordered = _sorted_with_positions(df, keys, order)
    slices = ordered.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    ranked = join_null_safe(ordered, slices.select("_pid", *keys, "_off", "_first"), ["_pid", *keys])
    return ranked.withColumn(rank_col, F.col("_off") + F.col("_mid") - F.col("_first") + 1).drop("_pid", "_mid", "_off", "_first")


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence, values: Sequence[str],
                 suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``values`` within each group under ``order``.

    Windows run only inside one sorted partition (bounded by partition size); the totals of
    earlier partitions of the same group come from a small (partition, group) table.
    """
    keys = list(keys)
    ordered = _sorted_with_positions(df, keys, order)
    slices = ordered.groupBy("_pid", *keys).agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_pid", *keys, *[F.coalesce(F.sum(f"_s_{v}").over(w), F.lit(0)).alias(f"_o_{v}") for v in values])
    inner = Window.partitionBy("_pid", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    res = join_null_safe(ordered, slices, ["_pid", *keys])
    res = res.withColumns({f"{v}{suffix}": F.col(f"_o_{v}") + F.sum(v).over(inner) for v in values})
    return res.drop("_pid", "_mid", *[f"_o_{v}" for v in values])

"""Ranking, top-k and keyed-lookup operators shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (which must end in a unique tie-break), numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own best k
    and only k rows per task reach the final merge, so no full sort or shuffle of the input.
    """
    order = _cols(order)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows within each group, numbered 1..k.

    Spark plans a per-partition WindowGroupLimit before the shuffle, so at most k rows per
    group and task are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def first_by(value, *order) -> Column:
    """Aggregate: the ``value`` of the row that sorts first under ``order`` (ascending columns).

    Use a negated numeric for descending order; it stays a mergeable partial aggregate.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, F.struct(*_cols(order)))


def share_of_total(df: DataFrame, count_col: str, out_col: str, scale: float = 100.0) -> DataFrame:
    """Each row's share of the column total. Meant for already aggregated, small results."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out_col, F.lit(scale) * F.col(count_col) / total)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which null meets null; the keys come out once, from the left."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(and_, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])

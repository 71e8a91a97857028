"""Forward rules over fact tables: every rule whose conditions hold emits its recommendation.

A rule is a set of conditions on fact columns: an inclusive or exclusive numeric range, an
exact value, or a wildcard (no condition). Rules are few and fixed, so each becomes one
Column predicate; a fact row collects the ids of the rules it satisfies and joins the rule
table on that id. There is no chaining: recommendations never trigger further rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    ranges: dict = field(default_factory=dict)   # column -> (low, high, low_inclusive, high_inclusive); None = open
    equals: dict = field(default_factory=dict)   # column -> exact value
    outcome: dict = field(default_factory=dict)  # output column -> value


def _predicate(rule: Rule) -> Column:
    cond = F.lit(True)
    for col, (lo, hi, lo_inc, hi_inc) in rule.ranges.items():
        c = F.col(col)
        if lo is not None:
            cond = cond & ((c >= lo) if lo_inc else (c > lo))
        if hi is not None:
            cond = cond & ((c <= hi) if hi_inc else (c < hi))
    for col, value in rule.equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def apply_rules(facts: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per (fact, matching rule) with the rule name and its outcome columns."""
    spark = facts.sparkSession
    matched = F.array_compact(F.array(*[F.when(_predicate(r), F.lit(r.name)) for r in rules]))
    hits = facts.select(key, F.explode(matched).alias("rule"))
    out_cols = sorted({c for r in rules for c in r.outcome})
    table = spark.createDataFrame([(r.name, *[r.outcome.get(c) for c in out_cols]) for r in rules],
                                  ", ".join(["rule string"] + [f"{c} string" for c in out_cols]))
    return hits.join(F.broadcast(table), "rule")

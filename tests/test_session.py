"""Lineage cuts: a short plan that knows its real size."""

from __future__ import annotations

import re

from loomframe.session import cut_lineage, dealt_by


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    table = spark.range(10).selectExpr("id", "id * 0.5D as value")
    for _ in range(5):
        table = cut_lineage(table.join(table.withColumnRenamed("value", "other"), "id").selectExpr("id", "value + other as value"))
    assert sorted(map(tuple, table.collect())) == [(i, i * 16.0) for i in range(10)]
    table.explain(mode="cost")
    sizes = re.findall(r"sizeInBytes=([\d.E+]+) (\w+)", capsys.readouterr().out)
    assert sizes and all(unit in ("B", "KiB") and float(size) < 1024 for size, unit in sizes)


def test_joins_on_dealt_tables_shuffle_one_side(spark, capsys):
    table = dealt_by(spark.range(1000).selectExpr("id % 50 as key", "id"), "key")
    joined = spark.range(50).withColumnRenamed("id", "key").hint("merge").join(table, "key")
    assert joined.count() == 1000
    joined.explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
    table.unpersist()

"""Sparse wide-column tables as long cell tables ``(row_key, family, qualifier, value, version)``.

Batch changes replace database shell commands: every operator takes a snapshot DataFrame and
returns a new one. The latest version of a cell wins; typed views read cells with ``try_cast``
so an unreadable number is NULL rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_KEY = ["row_key", "family", "qualifier"]


def cell_text(c: Column, dtype: str) -> Column:
    """A value as cell text: integers as plain digits, doubles in shortest round-trip form."""
    if dtype in ("double", "float"):
        return c.cast("double").cast("string")
    return c.cast("string")


def rows_to_cells(df: DataFrame, key: str, mapping: Sequence[tuple[str, str, str]], version: int = 1) -> DataFrame:
    """Bulk-load columns as ``family:qualifier`` cells: ``mapping`` lists (family, qualifier, column).
    NULL values and '' give no cell."""
    types = dict(df.dtypes)
    cells = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier"),
                               cell_text(F.col(c), types[c]).alias("value")) for f, q, c in mapping])
    out = df.select(F.col(key).cast("string").alias("row_key"), F.inline(cells))
    return (out.where(F.col("value").isNotNull() & (F.col("value") != ""))
            .withColumn("version", F.lit(version).cast("bigint")))


def upsert_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """All writes together; per cell the greatest version wins."""
    allc = cells.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS))
    best = F.max_by(F.struct("value", "version"), F.col("version"))
    return allc.groupBy(*CELL_KEY).agg(best.alias("_b")).select(*CELL_KEY, "_b.value", "_b.version")


def delete_rows(cells: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Removes every cell of the listed rows."""
    return cells.join(row_keys.select("row_key"), "row_key", "left_anti")


def cells_to_rows(cells: DataFrame, columns: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Typed relational view: ``columns`` lists (family, qualifier, output name, type); a
    missing cell or unreadable value gives NULL. One row per row_key."""
    aggs = []
    for f, q, name, dtype in columns:
        pick = F.max(F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("value")))
        aggs.append((pick.try_cast(dtype) if dtype != "string" else pick).alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def filter_rows_by_cell(cells: DataFrame, conditions: Sequence[tuple[str, str, str, object]],
                        keep_missing: bool = False) -> DataFrame:
    """All cells of rows whose named cells pass every (family, qualifier, op, number) test,
    comparing as numbers. A row lacking a tested cell fails unless ``keep_missing``."""
    ops = {"<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b,
           ">=": lambda a, b: a >= b, "=": lambda a, b: a == b}
    tests = []
    for f, q, op, lit in conditions:
        here = (F.col("family") == f) & (F.col("qualifier") == q)
        passed = F.max(F.when(here, F.coalesce(ops[op](F.col("value").try_cast("double"), F.lit(lit)), F.lit(False))))
        tests.append(F.coalesce(passed, F.lit(keep_missing)))
    ok = tests[0]
    for t in tests[1:]:
        ok = ok & t
    keys = cells.groupBy("row_key").agg(ok.alias("_ok")).where("_ok").select("row_key")
    return cells.join(keys, "row_key", "left_semi")


def select_cells(cells: DataFrame, row_key: str | None = None, family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """The cells of one row, of one column family or of one column, or of any combination of these."""
    for name, wanted in (("row_key", row_key), ("family", family), ("qualifier", qualifier)):
        if wanted is not None:
            cells = cells.where(F.col(name) == wanted)
    return cells


def filter_cells(cells: DataFrame, text: str, ignore_case: bool) -> DataFrame:
    """Cells whose value contains ``text`` (exactly, or ignoring case); only matching cells."""
    if ignore_case:
        return cells.where(F.lower(F.col("value")).contains(text.lower()))
    return cells.where(F.col("value").contains(text))

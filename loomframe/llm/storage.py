"""Intermediate results as tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomframe.session import checkpoint_dir, ship_package


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: the rows survive lost executors, later
    jobs don't compute them again, and Spark knows their real size when it plans joins."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(df: DataFrame) -> SparkSession:
    """The session of ``df``, with this package on its executors' Python path."""
    ship_package(df.sparkSession)
    return df.sparkSession


def numbered(df: DataFrame, within: list[str], name: str) -> DataFrame:
    """``df`` with a gapless number from 0 for the rows of each group in ``within`` (all rows if empty)."""
    return placed(stored(df.sortWithinPartitions(*within) if within else df), within, name)


def placed(table: DataFrame, within: list[str], name: str) -> DataFrame:
    """A stored table, of which each file is sorted by the groups in ``within``, with a gapless number from 0
    for the rows of each group, in the order in which they were written.

    A row's number is its place in the file, less the place at which its group begins there, plus the
    group's rows in earlier files. So no group has to fit in one task; only one count per file and
    group is ordered.
    """
    rows = table.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    counts = rows.groupBy("__file", *within).agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    earlier = Window.partitionBy(*within).orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("__file").alias("__in"), *[F.col(c).alias(f"__of_{c}") for c in within],
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    same = F.col("__file") == F.col("__in")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"__of_{c}"))
    return rows.join(stored(starts), same).select(*table.columns, (F.col("__row") + F.col("__shift")).alias(name))


def crc_fold(key: str, folds: int) -> Column:
    """The fold a row falls into by the CRC-32 of its key written as text; a null key is fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def hashed_share(key: str, share: float | Column) -> Column:
    """True for about ``share`` of the rows, always the same ones, by a hash of their key."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share * float(1 << 30)

"""Reading raw tables and storing results as managed, partitioned or exported tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """One raw Parquet table ``<data_dir>/<name>.parquet``; an optional declared schema is applied on read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def save_table(df: DataFrame, database: str, table: str, mode: str = "overwrite",
               partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a managed table (creating the database) and return it read back by name."""
    spark = df.sparkSession
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def load_partitions(df: DataFrame, database: str, table: str, partition_col: str) -> DataFrame:
    """Store ``df`` in a table partitioned by ``partition_col``, replacing only the partitions present in ``df``.

    The first load creates the table; later loads use dynamic partition overwrite so that
    partitions absent from ``df`` keep their rows.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    ordered = df.select(*[c for c in df.columns if c != partition_col], partition_col)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        ordered.write.format("parquet").partitionBy(partition_col).saveAsTable(name)
    else:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            ordered.write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def export_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write a result as delimited text with a header, replacing an earlier export at ``path``."""
    df.write.mode("overwrite").option("header", header).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = True, quote: str = '"') -> DataFrame:
    """Typed delimited scan: declared schema, quoted separators honoured, bad fields NULL."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("quote", quote).option("escape", quote).option("mode", "PERMISSIVE").csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, with the file it came from."""
    return spark.read.text(path).withColumn("file", F.input_file_name())


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition when a scan yields fewer partitions than the cluster has cores.

    Large inputs split into many partitions already and pass through untouched; a small file
    with few row groups would otherwise leave most cores idle in CPU-heavy text jobs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def run_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Bind each DataFrame to a temporary view under its keyword name, then run ``sql``.

    Views are bound on every call, so a name always means the frame passed now.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def read_inferred(spark: SparkSession, path: str, null_value: str = "", sep: str = ",", trim: bool = True) -> DataFrame:
    """CSV with a header and inferred types (plain or compressed, codec from the suffix), padded
    fields trimmed unless told otherwise and ``null_value`` read as NULL.

    Quoted fields may hold line breaks, so one task reads a whole file: give large inputs as many files.
    """
    return (spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
            .option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim)
            .option("nullValue", null_value).csv(path))

"""Readers for text payloads: JSON envelopes with a data array, and records wrapped over two lines;
plus a checksum audit of two snapshots of a text table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json_envelope(docs: DataFrame, text_col: str, field: str, schema: StructType | str,
                       presence: Sequence[str] = ()) -> DataFrame:
    """One typed row per element of the ``field`` array of each JSON document.

    Elements are first kept as JSON text (Spark renders nested objects as text when the
    schema says string), then parsed with ``schema``. For each name in ``presence`` a boolean
    ``<name>_present`` tells whether the key exists in the element, even with a null value.
    """
    elems = docs.select(F.explode(F.from_json(F.col(text_col), f"`{field}` array<string>")[field]).alias("_e"))
    parsed = elems.select("_e", F.from_json("_e", schema).alias("_r"))
    keys = F.json_object_keys("_e")
    extra = [F.coalesce(F.array_contains(keys, name), F.lit(False)).alias(f"{name}_present") for name in presence]
    return parsed.select("_r.*", *extra)


def read_wrapped_records(spark: SparkSession, path: str, skip: int, first_line_fields: int,
                         names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Whitespace-separated records that span two lines after a ``skip``-line preamble.

    Each file is read whole (``wholetext``), split into numbered lines, and lines are paired
    by (file, (line - skip) div 2); the two halves are joined and split on white space. A
    record whose field count is wrong is kept with NULL fields and ``complete`` false.
    """
    files = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    lines = files.select("file", F.posexplode(F.split("value", "\n")).alias("line_no", "line"))
    body = lines.where((F.col("line_no") >= skip) & (F.trim("line") != ""))
    body = body.withColumn("_rec", F.floor((F.col("line_no") - skip) / 2)).withColumn("_half", (F.col("line_no") - skip) % 2)
    recs = body.groupBy("file", "_rec").agg(
        F.concat_ws(" ", F.array_sort(F.collect_list(F.struct("_half", "line"))).getField("line")).alias("_text"))
    fields = F.split(F.trim("_text"), r"\s+")
    ok = F.size(fields) == len(names)
    out = recs.select("file", F.col("_rec").cast("bigint").alias("record"), ok.alias("complete"),
                      *[F.when(ok, F.get(fields, i)).try_cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))])
    return out


def checksum_audit(before: DataFrame, after: DataFrame, key: str, text: str) -> DataFrame:
    """Per key: MD5 before and after and SHA-256 after of the UTF-8 text, with the status
    'same', 'changed', 'added' or 'removed' (a null text is a text without hashes). A key repeated in one snapshot counts by its
    smallest hash."""
    def digest(df):
        return (df.select(key, F.md5(F.col(text)).alias("md5"), F.sha2(F.col(text), 256).alias("sha256"))
                .groupBy(key).agg(F.min_by(F.struct("md5", "sha256"), F.col("md5")).alias("_d"))
                .select(key, F.col("_d.md5").alias("md5"), F.col("_d.sha256").alias("sha256")))
    b = digest(before).select(key, F.col("md5").alias("md5_before"), F.lit(True).alias("_was"))
    a = digest(after).select(key, F.col("md5").alias("md5_after"), F.col("sha256").alias("sha256_after"), F.lit(True).alias("_is"))
    j = b.join(a, key, "full_outer")
    status = (F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed")
              .when(F.col("md5_before").eqNullSafe(F.col("md5_after")), "same").otherwise("changed"))
    return j.select(key, status.alias("status"), "md5_before", "md5_after", "sha256_after")

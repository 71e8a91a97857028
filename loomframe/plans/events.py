"""Event log jobs: typed fields pulled out of JSON properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.sources import read_table


def extract_json(df: DataFrame, col: str, schema: str) -> DataFrame:
    """Adds the typed fields of a JSON text column in one parse (unreadable text gives NULLs)."""
    return df.withColumn("_j", F.from_json(F.col(col), schema)).select("*", "_j.*").drop("_j")


def event_props_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: events, how many carry a numeric property k, and its mean, minimum and maximum."""
    ev = extract_json(read_table(spark, data_dir, "events").select("event_type", "props"), "props", "k bigint")
    return ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"), F.count("k").alias("with_k"),
                                        F.avg("k").alias("mean_k"), F.min("k").alias("min_k"), F.max("k").alias("max_k"))


EVENT_PROPS_PROFILE_SQL = """
WITH e AS (SELECT event_type, TRY_CAST(json_extract(props, '$.k') AS BIGINT) AS k FROM events)
SELECT event_type, count(*) AS events, count(k) AS with_k, avg(k) AS mean_k, min(k) AS min_k, max(k) AS max_k
FROM e GROUP BY event_type
"""

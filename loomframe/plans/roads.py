"""Roads between places: routes from one town to everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.operators.graph import shortest_routes
from loomframe.sources import read_table


def road_edges(roads: DataFrame) -> DataFrame:
    """Directed edges (src, dst, cost) of ``roads`` (place_a, place_b, metres, one_way): both ways unless one_way."""
    there = F.struct(F.col("place_a").alias("src"), F.col("place_b").alias("dst"), F.col("metres").alias("cost"))
    back = F.struct(F.col("place_b").alias("src"), F.col("place_a").alias("dst"), F.col("metres").alias("cost"))
    return roads.select(F.inline(F.when(F.col("one_way"), F.array(there)).otherwise(F.array(there, back))))


def road_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest route by road from the place with the smallest id to every place that can be reached."""
    roads = read_table(spark, data_dir, "road_links")
    start = roads.agg(F.min(F.least("place_a", "place_b"))).first()[0]
    routes = shortest_routes(road_edges(roads), start)
    return routes.select(F.col("node_id").alias("place_id"), F.col("cost").alias("metres"), "path")

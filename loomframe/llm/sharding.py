"""Placement of rows on shards by a hierarchical weighted hash tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import numbered
from loomframe.sources.tables import read_table

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """``shards`` shards of weight 1, dealt in order over racks and regions."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    The other subtrees keep their weights, so every row that moves goes to the new shard.
    """
    shard = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: Column, level: str, weights: dict) -> Column:
    """The child with the smallest exponential draw -ln(u) / weight, u being hashed from key and child.

    A child is chosen in proportion to its weight, and a changed weight moves keys only to or from
    that child.
    """
    draws = []
    for child, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{child}")), 11)
        draws.append(F.struct((-F.log((bits + 0.5) / float(1 << 53)) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key: a weighted draw among regions, then among that region's racks, then among
    that rack's shards. Children of weight 0 or less get nothing. A null key is a key like any other."""
    live = {region: {rack: {s: w for s, w in shards.items() if w > 0} for rack, shards in racks.items()} for region, racks in tree.items()}
    weigh = {region: {rack: sum(shards.values()) for rack, shards in racks.items() if shards} for region, racks in live.items()}
    weigh = {region: racks for region, racks in weigh.items() if racks}
    if not weigh:
        raise ValueError("the tree has no shard with a weight")
    region = _draw(key, "region", {r: sum(racks.values()) for r, racks in weigh.items()})
    out = F.lit(None).cast("int")
    for r, racks in weigh.items():
        rack, within = _draw(key, r, racks), F.lit(None).cast("int")
        for name in racks:
            within = F.when(rack == name, _draw(key, f"{r}/{name}", live[r][name]).cast("int")).otherwise(within)
        out = F.when(region == r, within).otherwise(out)
    return out


def place_documents(documents: DataFrame, tree: Tree) -> DataFrame:
    """Shard, place within the shard and fingerprint of every row of ``documents`` (doc_id, text).

    One row per input row: ``size`` is the text's UTF-8 bytes plus 8, ``text_crc32`` its checksum
    (null texts count as empty), ``slot`` counts a shard's rows from 0 without gaps, and
    ``grown_shard`` is where the row would be with one more shard. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"))
    return numbered(rows, ["shard"], "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on 24 shards in three regions of two racks."""
    return place_documents(read_table(spark, data_dir, "documents"), even_tree(24))

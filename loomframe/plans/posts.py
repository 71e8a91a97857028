"""Social posts captured by a keyword source: flattening, streaming append, current-version upsert
and per-term, per-language, per-author and delivery-lag reports.

A post (``post_id.uri``) may be delivered again unchanged or as an edited version with a new
``cid``; the *current* version is the latest delivery (greatest ``indexed_at``, then cid).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from loomframe.operators.relational import top_k
from loomframe.operators.stats import quantile_columns
from loomframe.sources import read_table
from loomframe.streaming.sinks import run_available_now, stream_location, table_stream, write_batch_partition

TABLE = "social_posts"
SEARCH_TERMS = ["zelnor", "quirvo", "bastela", "mirafont"]
FLAT = ["uri", "cid", "text", "created_at", "handle", "display_name", "avatar"]


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, TABLE, read_posts(spark, data_dir).schema)


def flatten_posts(df: DataFrame) -> DataFrame:
    """Drops ``langs`` and flattens the id and author structs into seven named columns (plus indexed_at)."""
    return df.select(F.col("post_id.uri").alias("uri"), F.col("post_id.cid").alias("cid"), "text", "created_at",
                     F.col("author.handle").alias("handle"), F.col("author.display_name").alias("display_name"),
                     F.col("author.avatar").alias("avatar"), "indexed_at")


def mentions(term: str):
    return F.lower(F.col("text")).contains(term.lower())


def append_evolving(batch: DataFrame, batch_id: int, database: str, table: str) -> None:
    """Append one micro-batch to a managed table: created on first write, new columns added with
    ALTER TABLE, and the batch stored in its own partition so a replay replaces it."""
    spark = batch.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    data = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if not spark.catalog.tableExists(f"{database}.{table}"):
        data.write.format("parquet").partitionBy("batch_id").saveAsTable(name)
        return
    existing = {f.name for f in spark.table(name).schema.fields}
    extra = [f for f in data.schema.fields if f.name not in existing]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    target_cols = [f.name for f in spark.table(name).schema.fields]
    aligned = data.select(*[F.col(c) if c in data.columns else F.lit(None).alias(c) for c in target_cols if c != "batch_id"],
                          "batch_id")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        aligned.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return stream_location(spark, job, hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12])


def post_stream_to_table(spark: SparkSession, data_dir: str, term: str = "zelnor") -> DataFrame:
    """Stream posts mentioning ``term`` (any case), flattened, into a relational table; each
    distinct (uri, cid) once, however late a copy comes. Returns the table's rows."""
    base = _run_dir(spark, f"posts_{term}", data_dir)
    table = f"posts_{term}_{os.path.basename(base)}"

    found = flatten_posts(posts_stream(spark, data_dir)).where(mentions(term)).select(*FLAT).dropDuplicates(["uri", "cid"])
    run_available_now(found, lambda batch, i: append_evolving(batch, i, "posts", table), os.path.join(base, "checkpoint"))
    spark.catalog.refreshTable(f"posts.{table}")
    return spark.table(f"posts.{table}").select(*FLAT)


def current_versions(flat: DataFrame) -> DataFrame:
    """One row per uri: the latest delivery (indexed_at, then cid) and the distinct cids seen."""
    best = F.max_by(F.struct(*[c for c in FLAT if c != "uri"], "indexed_at"), F.struct("indexed_at", "cid"))
    return flat.groupBy("uri").agg(best.alias("_b"), F.array_sort(F.collect_set("cid")).alias("cids")).select(
        "uri", *[F.col(f"_b.{c}").alias(c) for c in FLAT if c != "uri"], F.col("_b.indexed_at").alias("indexed_at"), "cids")


def post_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version per uri, kept up as posts stream in: each micro-batch stores its own latest
    versions and the cids it saw, and reading merges them."""
    base = _run_dir(spark, "posts_current", data_dir)
    latest_path = os.path.join(base, "latest")
    run_available_now(posts_stream(spark, data_dir), lambda batch, i: write_batch_partition(current_versions(flatten_posts(batch)), i, latest_path),
                      os.path.join(base, "checkpoint"))
    stored = spark.read.schema(current_versions(flatten_posts(read_posts(spark, data_dir))).schema).parquet(latest_path)
    best = F.max_by(F.struct(*[c for c in FLAT if c != "uri"], "indexed_at"), F.struct("indexed_at", "cid"))
    merged = stored.groupBy("uri").agg(best.alias("_b"), F.size(F.array_distinct(F.flatten(F.collect_list("cids")))).alias("versions"))
    return merged.select("uri", *[F.col(f"_b.{c}").alias(c) for c in [*FLAT[1:], "indexed_at"]], F.col("versions").cast("bigint").alias("versions"))


VERSION_COLUMNS = "uri string, version int, cid string, text string, valid_from string, valid_to string, current boolean"


def version_history() -> StatefulProcessor:
    """The state of :func:`post_version_history`. Its class travels with the query, since the process that
    starts it beside Spark's driver may not find this package."""
    class VersionHistory(StatefulProcessor):
        """Keeps the versions of one post in Spark's state and tells its whole history whenever it changes."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.versions = handle.getMapState("versions", "cid string", "valid_from string, text string")

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            # each call on the state goes to another process: one reads the versions, and one stores each that changed
            before = {cid[0]: tuple(told) for cid, told in self.versions.iterator()}
            found = dict(before)
            for row in rows:
                told = (row.indexed_at, row.text)
                found[row.cid] = min(found.get(row.cid, told), told)
            changed = {cid: told for cid, told in found.items() if before.get(cid) != told}
            if not changed:
                return
            for cid, told in changed.items():
                self.versions.updateValue((cid,), told)
            known = sorted((start, cid, text) for cid, (start, text) in found.items())
            ends = [start for start, _, _ in known[1:]] + [None]
            for number, ((start, cid, text), end) in enumerate(zip(known, ends, strict=True), 1):
                yield Row(uri=key[0], version=number, cid=cid, text=text, valid_from=start, valid_to=end, current=number == len(known))

        def close(self) -> None:
            pass

    return VersionHistory()


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version (cid) of each post with the time it was valid, kept up as posts stream in.

    A version counts from its earliest delivery, so late, repeated and reordered deliveries give the same
    history. Each micro-batch stores the histories of the posts it changes; the latest one of a post holds.
    """
    base = _run_dir(spark, "posts_history", data_dir)
    path = os.path.join(base, "histories")
    # times as text keep their order, and no time zone has a say in them
    versions = flatten_posts(posts_stream(spark, data_dir)).where("uri is not null and cid is not null").select("uri", "cid", F.coalesce("text", F.lit("")).alias("text"), F.col("indexed_at").cast("string").alias("indexed_at"))
    histories = versions.groupBy("uri").transformWithState(version_history(), VERSION_COLUMNS, "Update", "None")
    run_available_now(histories, lambda batch, i: write_batch_partition(batch, i, path), os.path.join(base, "checkpoint"), "update")
    kept = spark.read.schema(f"{VERSION_COLUMNS}, batch_id long").parquet(path)
    kept = kept.join(kept.groupBy("uri").agg(F.max("batch_id").alias("batch_id")), ["uri", "batch_id"]).drop("batch_id")
    return kept.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("valid_from", "valid_to")})


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(flatten_posts(read_posts(spark, data_dir)))


def post_term_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts (current versions) and authors per search term and creation day."""
    cur = _current(spark, data_dir)
    terms = F.filter(F.array(*[F.lit(t) for t in SEARCH_TERMS]), lambda t: F.lower(F.col("text")).contains(t))
    hits = cur.select("uri", "handle", F.to_date("created_at").alias("day"), F.explode(terms).alias("term"))
    return hits.groupBy("term", "day").agg(F.count_distinct("uri").alias("posts"), F.count_distinct("handle").alias("authors"))


def post_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current posts per declared language (null or empty lists under NULL)."""
    raw = read_posts(spark, data_dir)
    best = F.max_by(F.struct("langs"), F.struct("indexed_at", F.col("post_id.cid")))
    cur = raw.groupBy(F.col("post_id.uri").alias("uri")).agg(best.alias("_b")).select("uri", F.col("_b.langs").alias("langs"))
    langs = F.when(F.size(F.coalesce("langs", F.array())) == 0, F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct("langs"))
    exploded = cur.select("uri", F.explode(langs).alias("language"))
    counts = exploded.groupBy("language").agg(F.count(F.lit(1)).alias("posts"))
    total = cur.count()
    return counts.withColumn("share", F.col("posts") / F.lit(total))


def top_post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten authors with most distinct posts, with how many of them were edited."""
    flat = flatten_posts(read_posts(spark, data_dir))
    per_post = flat.groupBy("handle", "uri").agg(F.count_distinct("cid").alias("_v"))
    per = per_post.groupBy("handle").agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("_v") > 1).alias("edited"))
    return top_k(per, [F.col("posts").desc(), F.col("handle").asc()], 10).select("rank", "handle", "posts", "edited")


def post_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag from creation to first capture of each version, per creation day: median, max, late count."""
    flat = flatten_posts(read_posts(spark, data_dir))
    first = flat.groupBy("uri", "cid").agg(F.min_by(F.struct("created_at", "indexed_at"), F.col("indexed_at")).alias("_f"))
    lag_s = (F.unix_micros(F.col("_f.indexed_at").cast("timestamp")) - F.unix_micros(F.col("_f.created_at").cast("timestamp"))) / 1e6
    lags = first.select(F.to_date(F.col("_f.created_at")).alias("day"), lag_s.alias("lag"))
    agg = lags.groupBy("day").agg(F.count(F.lit(1)).alias("versions"), F.max("lag").alias("max_lag_s"),
                                  F.count_if(F.col("lag") > 3600).alias("late"))
    med = quantile_columns(lags, "lag", {"median_lag_s": 0.5}, ["day"])
    return agg.join(med, "day").select("day", "versions", "median_lag_s", "max_lag_s", "late")



_CUR = """(SELECT post_id.uri AS uri, arg_max(struct_pack(cid := post_id.cid, text := text, created_at := created_at,
  handle := author.handle, langs := langs), (indexed_at, post_id.cid)) AS b FROM social_posts GROUP BY 1)"""

POST_TERM_DAILY_COUNTS_SQL = f"""
WITH c AS {_CUR}, t AS (SELECT * FROM (VALUES ('zelnor'), ('quirvo'), ('bastela'), ('mirafont')) v(term))
SELECT term, CAST(b.created_at AS DATE) AS day, count(DISTINCT uri) AS posts, count(DISTINCT b.handle) AS authors
FROM c JOIN t ON contains(lower(b.text), term) GROUP BY ALL
"""

POST_LANGUAGE_COUNTS_SQL = f"""
WITH c AS {_CUR},
l AS (SELECT uri, unnest(CASE WHEN len(coalesce(b.langs, [])) = 0 THEN [NULL] ELSE list_distinct(b.langs) END) AS language FROM c)
SELECT language, count(*) AS posts, count(*) / (SELECT count(*) FROM c) AS share FROM l GROUP BY language
"""

TOP_POST_AUTHORS_SQL = """
WITH p AS (SELECT author.handle AS handle, post_id.uri AS uri, count(DISTINCT post_id.cid) AS v FROM social_posts GROUP BY 1, 2),
a AS (SELECT handle, count(*) AS posts, count(*) FILTER (WHERE v > 1) AS edited FROM p GROUP BY handle)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, handle) AS INT) AS rank, handle, posts, edited FROM a
ORDER BY posts DESC, handle LIMIT 10
"""

POST_DELIVERY_LAG_SQL = """
WITH f AS (SELECT post_id.uri, post_id.cid, arg_min(created_at, indexed_at) AS c, min(indexed_at) AS i
           FROM social_posts GROUP BY 1, 2),
l AS (SELECT CAST(c AS DATE) AS day, (epoch_us(i) - epoch_us(c)) / 1e6 AS lag FROM f)
SELECT day, count(*) AS versions, quantile_cont(lag, 0.5) AS median_lag_s, max(lag) AS max_lag_s,
  count(*) FILTER (WHERE lag > 3600) AS late FROM l GROUP BY day
"""

POST_CURRENT_UPSERT_SQL = """
WITH c AS (SELECT post_id.uri AS uri, arg_max(struct_pack(cid := post_id.cid, text := text, created_at := created_at,
  handle := author.handle, display_name := author.display_name, avatar := author.avatar, indexed_at := indexed_at),
  (indexed_at, post_id.cid)) AS b, count(DISTINCT post_id.cid) AS versions FROM social_posts GROUP BY 1)
SELECT uri, b.cid, b.text, b.created_at, b.handle, b.display_name, b.avatar, b.indexed_at, versions FROM c
"""

POST_STREAM_TO_TABLE_SQL = """
SELECT DISTINCT post_id.uri AS uri, post_id.cid AS cid, text, created_at, author.handle AS handle,
  author.display_name AS display_name, author.avatar AS avatar
FROM social_posts WHERE contains(lower(text), 'zelnor')
"""

"""Property graph of users, books, films and genres: typed hops, ratings and friendship analytics.

Vertices are ``graph_nodes(node_id, label, ...)`` and edges ``graph_edges(src, dst,
edge_type, ...)``. The friendship graph is the distinct directed HAS_FRIEND pairs without
self-loops; all friendship analytics start from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomframe.functions import decade_label, seeded_md5
from loomframe.operators import graph as G
from loomframe.operators.reach import members, path_dependencies, place_sources, reach_levels
from loomframe.operators.relational import top_k_per_group
from loomframe.session import cut_lineage
from loomframe.sources import read_table

GENRE_SLICES = 32  # parts into which the readers of a genre are dealt


def nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_nodes")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes(spark, data_dir).where(F.col("label") == "User")


def friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.simple_directed(edges(spark, data_dir).where(F.col("edge_type") == "HAS_FRIEND"))


def first_user(spark: SparkSession, data_dir: str) -> int:
    return users(spark, data_dir).agg(F.min("node_id")).first()[0]


def genre_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users interested in each genre (one typed hop User -> Genre), repeated edges once."""
    n = nodes(spark, data_dir)
    u = n.where(F.col("label") == "User").select(F.col("node_id").alias("src"), "username", "birth_year")
    g = n.where(F.col("label") == "Genre").select(F.col("node_id").alias("dst"), F.col("name").alias("genre"))
    hop = edges(spark, data_dir).where(F.col("edge_type") == "INTERESTED_IN").select("src", "dst").distinct()
    return hop.join(u, "src").join(g, "dst").select("genre", F.col("src").alias("user_id"), "username", "birth_year")


def user_genre_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths User -INTERESTED_IN-> Genre <-BELONGS_TO- Book, one row per distinct path.

    The paths far outnumber users and books, so names and titles are joined first and no path is shuffled. The
    readers of a genre are dealt into slices, each of which meets all of its books: a few genres keep all cores busy.
    """
    n = nodes(spark, data_dir)
    e = edges(spark, data_dir)
    interest = e.where(F.col("edge_type") == "INTERESTED_IN").select(F.col("src").alias("user_id"), F.col("dst").alias("genre_id")).distinct()
    belongs = e.where(F.col("edge_type") == "BELONGS_TO").select(F.col("src").alias("book_id"), F.col("dst").alias("genre_id")).distinct()
    u = n.where(F.col("label") == "User").select(F.col("node_id").alias("user_id"), "username")
    g = n.where(F.col("label") == "Genre").select(F.col("node_id").alias("genre_id"), F.col("name").alias("genre"))
    b = n.where(F.col("label") == "Book").select(F.col("node_id").alias("book_id"), "title")
    part = F.pmod(F.xxhash64("user_id"), F.lit(GENRE_SLICES)).cast("int")
    readers = interest.join(u, "user_id").join(g, "genre_id").withColumn("slice", part)
    readers = readers.repartition(4 * spark.sparkContext.defaultParallelism, "genre_id", "slice")
    books = belongs.join(b, "book_id").withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(GENRE_SLICES - 1))))
    paths = readers.join(books.hint("merge"), ["genre_id", "slice"])
    return paths.select("user_id", "username", "genre", "book_id", "title")


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rating and review count per book or film, and per genre of the items."""
    n = nodes(spark, data_dir)
    e = edges(spark, data_dir)
    items = n.where(F.col("label").isin("Book", "Movie")).select(F.col("node_id").alias("item"), "title")
    rev = (e.where((F.col("edge_type") == "REVIEWS") & F.col("rating").isNotNull())
           .select(F.col("dst").alias("item"), "rating").join(items, "item"))
    per_item = rev.groupBy("item", "title").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"))
    genres = n.where(F.col("label") == "Genre").select(F.col("node_id").alias("genre_id"), F.col("name"))
    belongs = (e.where(F.col("edge_type") == "BELONGS_TO")
               .select(F.col("src").alias("item"), F.col("dst").alias("genre_id")).distinct().join(genres, "genre_id"))
    per_genre = (rev.select("item", "rating").join(belongs, "item").groupBy("genre_id", "name")
                 .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating")))
    a = per_item.select(F.lit("item").alias("level"), F.col("item").cast("string").alias("key"),
                        F.col("title").alias("name"), "reviews", "mean_rating")
    b = per_genre.select(F.lit("genre").alias("level"), F.col("genre_id").cast("string").alias("key"),
                         "name", "reviews", "mean_rating")
    return a.unionByName(b)


def reviewer_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating given per reviewer birth decade ('1980s'), rounded to two places."""
    u = users(spark, data_dir).where(F.col("birth_year").isNotNull()).select(F.col("node_id").alias("src"), "birth_year")
    rev = edges(spark, data_dir).where((F.col("edge_type") == "REVIEWS") & F.col("rating").isNotNull()).join(u, "src")
    return rev.groupBy(decade_label("birth_year").alias("decade")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("src").alias("reviewers"),
        F.round(F.avg("rating"), 2).alias("mean_rating"))


def add_subgraph(vertices: DataFrame, edge_df: DataFrame, new_vertices: DataFrame, new_edges: DataFrame):
    """Adds vertices, and those new edges whose two endpoints exist afterwards."""
    v = vertices.unionByName(new_vertices, allowMissingColumns=True)
    ids = v.select("node_id")
    ok = (new_edges.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
          .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi"))
    return v, edge_df.unionByName(ok, allowMissingColumns=True)


def detach_delete(vertices: DataFrame, edge_df: DataFrame, doomed: DataFrame):
    """Removes the ``doomed`` node ids with every edge that touches them."""
    ids = doomed.select("node_id")
    v = vertices.join(ids, "node_id", "left_anti")
    e = (edge_df.join(ids.withColumnRenamed("node_id", "src"), "src", "left_anti")
         .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_anti"))
    return v, e


def graph_inventory(vertices: DataFrame, edge_df: DataFrame) -> DataFrame:
    """Node counts per label and edge counts per type."""
    a = vertices.groupBy(F.col("label").alias("name")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("node").alias("kind"), "name", "count")
    b = edge_df.groupBy(F.col("edge_type").alias("name")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("edge").alias("kind"), "name", "count")
    return a.unionByName(b)


def prune_users(vertices: DataFrame, edge_df: DataFrame, new_vertices: DataFrame, new_edges: DataFrame,
                born_before: int) -> DataFrame:
    """Adds a subgraph, then removes users born before a year with their edges; reports what remains."""
    v, e = add_subgraph(vertices, edge_df, new_vertices, new_edges)
    doomed = v.where((F.col("label") == "User") & (F.col("birth_year") < born_before))
    v, e = detach_delete(v, e, doomed)
    return graph_inventory(v, e)


def friend_bfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth-first reach over friendships from the first user: depth and smallest parent."""
    return G.bfs(friendships(spark, data_dir), first_user(spark, data_dir)).select("node_id", "depth", "parent")


def friend_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest-hop path from the first user to every reachable user, lexicographically smallest."""
    return G.lexicographic_paths(friendships(spark, data_dir), first_user(spark, data_dir))


def friend_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct in- and out-neighbours of every user; zero when none."""
    f = friendships(spark, data_dir)
    ins = f.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = f.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    u = users(spark, data_dir).select("node_id")
    return (u.join(ins, "node_id", "left").join(outs, "node_id", "left")
            .select("node_id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def friend_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness from distances into each user: users reaching it over their summed distance."""
    u = users(spark, data_dir).select("node_id")
    *_, (_, last) = reach_levels(friendships(spark, data_dir), place_sources(u.select("node_id", F.col("node_id").alias("source"))))
    sums = last.groupBy("node_id").agg(F.sum("reached").alias("reached"), F.sum("total").alias("total_distance"))
    return u.join(sums, "node_id", "left").select(
        "node_id", F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached"), F.coalesce("total_distance", F.lit(0)).cast("bigint").alias("total_distance"),
        F.when(F.col("reached") > 0, F.col("reached") / F.col("total_distance")).otherwise(F.lit(0.0)).alias("closeness"))


def genre_spread_by_hops(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Users within 0 to ``limit`` friendship hops of each genre's fans: how far a recommendation could spread.

    A user counts at the fewest hops from any fan. The search keeps one bit per genre and user.
    """
    n = nodes(spark, data_dir)
    genres = n.where(F.col("label") == "Genre").select(F.col("node_id").alias("genre_id"), F.col("name").alias("genre"))
    fans = (edges(spark, data_dir).where(F.col("edge_type") == "INTERESTED_IN").select(F.col("src").alias("node_id"), F.col("dst").alias("source")).distinct()
            .join(users(spark, data_dir).select("node_id"), "node_id", "left_semi").join(genres.select(F.col("genre_id").alias("source")), "source", "left_semi"))
    placed = cut_lineage(place_sources(fans))
    found = [members(state).groupBy("block", "place").agg(F.count(F.lit(1)).alias("users")).withColumn("hops", F.lit(hops))
             for hops, state in reach_levels(friendships(spark, data_dir), placed, limit)]
    counts = reduce(DataFrame.unionByName, found).join(placed.select("block", "place", F.col("source").alias("genre_id")).distinct(), ["block", "place"])
    rows = genres.select("*", F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("hops")).join(counts, ["genre_id", "hops"], "left")
    so_far = Window.partitionBy("genre_id").orderBy("hops")
    return rows.select("genre_id", "hops", "genre", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")).withColumn("total", F.sum("users").over(so_far))


def friend_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed, unnormalised betweenness of each user (exact, from every source)."""
    u = users(spark, data_dir).select("node_id")
    sums = path_dependencies(friendships(spark, data_dir), u)
    return u.join(sums, "node_id", "left").select("node_id", F.coalesce("dependency", F.lit(0.0)).alias("betweenness"))


def friend_betweenness_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Betweenness estimated from a hashed sample of source users, scaled by users / sources.

    Sources are the users whose MD5 of '<seed>:<id>' falls in the lowest ``fraction`` of the
    hash space; given the sample the sums are exact.
    """
    u = users(spark, data_dir).select("node_id")
    threshold = int(fraction * (1 << 32))
    bucket = F.conv(F.substring(seeded_md5(seed, "node_id"), 1, 8), 16, 10).cast("bigint")
    sample = u.where(bucket < threshold)
    sample = cut_lineage(sample)
    k = sample.count()
    n = u.count()
    sums = path_dependencies(friendships(spark, data_dir), sample)
    scale = (n / k) if k else 0.0
    return u.join(sums, "node_id", "left").select(
        "node_id", (F.coalesce("dependency", F.lit(0.0)) * F.lit(scale)).alias("estimate"), F.lit(k).cast("bigint").alias("sources"))


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each user on the undirected friendship graph, zeros included."""
    pairs = G.undirected(friendships(spark, data_dir))
    t = G.triangles_per_node(pairs)
    return (users(spark, data_dir).select("node_id").join(t, "node_id", "left")
            .select("node_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def friend_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For unlinked user pairs a < b, the friends both point to."""
    return G.common_out_neighbors(friendships(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five suggestions per user: unlinked users sharing the most friends."""
    cn = G.common_out_neighbors(friendships(spark, data_dir))
    both = (cn.select(F.col("a").alias("user_id"), F.col("b").alias("suggested_id"), "shared")
            .unionByName(cn.select(F.col("b").alias("user_id"), F.col("a").alias("suggested_id"), "shared")))
    best = top_k_per_group(both, ["user_id"], [F.col("shared").desc(), F.col("suggested_id").asc()], 5)
    return best.select("user_id", "rank", "suggested_id", "shared")


def friend_graph_orientations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, edges, dead ends and greatest degree of the friendship graph as given, reversed and undirected."""
    friends = friendships(spark, data_dir)

    def profile(orientation: str) -> DataFrame:
        ends = F.array(F.struct(F.col("src").alias("node_id"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("node_id"), F.lit(0).alias("out")))
        degrees = G.orient(friends, orientation).select(F.inline(ends)).groupBy("node_id").agg(F.sum("out").alias("out"))
        edge_count = F.coalesce(F.sum("out"), F.lit(0)) / (2 if orientation == "undirected" else 1)
        return degrees.agg(F.count(F.lit(1)).alias("vertices"), edge_count.cast("bigint").alias("edges"),
                           F.count_if(F.col("out") == 0).alias("without_next"), F.coalesce(F.max("out"), F.lit(0)).alias("max_degree")
                           ).select(F.lit(orientation).alias("orientation"), "*")

    return profile("natural").unionByName(profile("reversed")).unionByName(profile("undirected"))


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of each user: being listed as a friend by influential users counts for more."""
    return G.influence(users(spark, data_dir), friendships(spark, data_dir))


def friend_item_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five books or films per user that most friends rated 4 or more and the user hasn't reviewed."""
    items = nodes(spark, data_dir).where(F.col("label").isin("Book", "Movie")).select(F.col("node_id").alias("item_id"), "label", "title")
    reviewed = edges(spark, data_dir).where(F.col("edge_type") == "REVIEWS").select("src", F.col("dst").alias("item_id"), "rating")
    liked = reviewed.where("rating >= 4").select(F.col("src").alias("dst"), "item_id").distinct().join(items.select("item_id"), "item_id", "left_semi")
    support = (friendships(spark, data_dir).join(liked, "dst").groupBy(F.col("src").alias("user_id"), "item_id")
               .agg(F.count(F.lit(1)).alias("supporters")))
    fresh = support.join(reviewed.select(F.col("src").alias("user_id"), "item_id"), ["user_id", "item_id"], "left_anti")
    best = top_k_per_group(fresh, ["user_id"], [F.col("supporters").desc(), F.col("item_id").asc()], 5)
    return best.join(items, "item_id").select("user_id", "rank", "item_id", "label", "title", "supporters")


def adaptation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each film beside that of the book it is based on, and the gap between them."""
    n, e = nodes(spark, data_dir), edges(spark, data_dir)
    means = e.where(F.col("edge_type") == "REVIEWS").groupBy(F.col("dst").alias("node_id")).agg(F.avg("rating").alias("rating"))
    rated = n.where(F.col("label").isin("Book", "Movie")).join(means, "node_id", "left")
    film, book = (rated.where(F.col("label") == label).select(F.col("node_id").alias(f"{name}_id"), F.col("title").alias(f"{name}_title"), F.col("rating").alias(f"{name}_rating"))
                  for label, name in (("Movie", "film"), ("Book", "book")))
    pairs = e.where(F.col("edge_type") == "BASED_ON").select(F.col("src").alias("film_id"), F.col("dst").alias("book_id")).distinct()
    return pairs.join(film, "film_id").join(book, "book_id").select(
        "film_id", "film_title", "book_id", "book_title", "film_rating", "book_rating", (F.col("film_rating") - F.col("book_rating")).alias("gap"))


_FR = "(SELECT DISTINCT src, dst FROM graph_edges WHERE edge_type = 'HAS_FRIEND' AND src <> dst)"
_USERS = "(SELECT node_id FROM graph_nodes WHERE label = 'User')"

GENRE_FANS_SQL = """
SELECT DISTINCT g.name AS genre, u.node_id AS user_id, u.username, u.birth_year
FROM graph_edges e JOIN graph_nodes u ON u.node_id = e.src AND u.label = 'User'
JOIN graph_nodes g ON g.node_id = e.dst AND g.label = 'Genre' WHERE e.edge_type = 'INTERESTED_IN'
"""

USER_GENRE_BOOKS_SQL = """
SELECT DISTINCT u.node_id AS user_id, u.username, g.name AS genre, b.node_id AS book_id, b.title
FROM graph_edges i JOIN graph_nodes u ON u.node_id = i.src AND u.label = 'User'
JOIN graph_nodes g ON g.node_id = i.dst AND g.label = 'Genre'
JOIN graph_edges bt ON bt.dst = g.node_id AND bt.edge_type = 'BELONGS_TO'
JOIN graph_nodes b ON b.node_id = bt.src AND b.label = 'Book'
WHERE i.edge_type = 'INTERESTED_IN'
"""

ITEM_RATING_SUMMARY_SQL = """
WITH r AS (SELECT e.dst AS item, n.title, e.rating FROM graph_edges e JOIN graph_nodes n ON n.node_id = e.dst
           AND n.label IN ('Book', 'Movie') WHERE e.edge_type = 'REVIEWS' AND e.rating IS NOT NULL),
b AS (SELECT DISTINCT e.src AS item, e.dst AS genre_id, g.name FROM graph_edges e
      JOIN graph_nodes g ON g.node_id = e.dst AND g.label = 'Genre' WHERE e.edge_type = 'BELONGS_TO')
SELECT 'item' AS level, CAST(item AS VARCHAR) AS key, title AS name, count(*) AS reviews, avg(rating) AS mean_rating
FROM r GROUP BY item, title
UNION ALL
SELECT 'genre', CAST(genre_id AS VARCHAR), name, count(*), avg(rating) FROM r JOIN b USING (item) GROUP BY genre_id, name
"""

REVIEWER_DECADE_RATINGS_SQL = """
SELECT CAST(floor(u.birth_year / 10) * 10 AS BIGINT) || 's' AS decade, count(*) AS reviews,
  count(DISTINCT e.src) AS reviewers, round(avg(e.rating), 2) AS mean_rating
FROM graph_edges e JOIN graph_nodes u ON u.node_id = e.src AND u.label = 'User' AND u.birth_year IS NOT NULL
WHERE e.edge_type = 'REVIEWS' AND e.rating IS NOT NULL GROUP BY 1
"""

FRIEND_BFS_SQL = f"""
WITH RECURSIVE fr AS {_FR},
reach(node_id, depth) AS (
  SELECT min(node_id), 0 FROM graph_nodes WHERE label = 'User'
  UNION
  SELECT fr.dst, reach.depth + 1 FROM reach JOIN fr ON fr.src = reach.node_id WHERE reach.depth < 60),
best AS (SELECT node_id, CAST(min(depth) AS INT) AS depth FROM reach GROUP BY node_id)
SELECT b.node_id, b.depth, (SELECT min(p.node_id) FROM best p JOIN fr ON fr.src = p.node_id
  WHERE fr.dst = b.node_id AND p.depth = b.depth - 1) AS parent
FROM best b
"""

FRIEND_IN_DEGREE_SQL = f"""
WITH fr AS {_FR}
SELECT u.node_id, (SELECT count(*) FROM fr WHERE fr.dst = u.node_id) AS in_degree,
  (SELECT count(*) FROM fr WHERE fr.src = u.node_id) AS out_degree FROM {_USERS} u
"""

FRIEND_TRIANGLES_SQL = f"""
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_FR}),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
      JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b),
c AS (SELECT x AS n FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
SELECT u.node_id, (SELECT count(*) FROM c WHERE c.n = u.node_id) AS triangles FROM {_USERS} u
"""

FRIEND_COMMON_NEIGHBORS_SQL = f"""
WITH fr AS {_FR}
SELECT e1.src AS a, e2.src AS b, count(*) AS shared, list_sort(list(e1.dst)) AS shared_ids
FROM fr e1 JOIN fr e2 ON e1.dst = e2.dst AND e1.src < e2.src
WHERE NOT EXISTS (SELECT 1 FROM fr x WHERE (x.src = e1.src AND x.dst = e2.src) OR (x.src = e2.src AND x.dst = e1.src))
GROUP BY e1.src, e2.src
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH fr AS {_FR},
cn AS (SELECT e1.src AS a, e2.src AS b, count(*) AS shared FROM fr e1 JOIN fr e2 ON e1.dst = e2.dst AND e1.src < e2.src
  WHERE NOT EXISTS (SELECT 1 FROM fr x WHERE (x.src = e1.src AND x.dst = e2.src) OR (x.src = e2.src AND x.dst = e1.src))
  GROUP BY e1.src, e2.src),
s AS (SELECT a AS user_id, b AS suggested_id, shared FROM cn UNION ALL SELECT b, a, shared FROM cn),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, suggested_id) AS INT) AS rank FROM s)
SELECT user_id, rank, suggested_id, shared FROM r WHERE rank <= 5
"""

FRIEND_GRAPH_ORIENTATIONS_SQL = f"""
WITH fr AS {_FR},
e AS (SELECT 'natural' AS orientation, src, dst FROM fr UNION ALL SELECT 'reversed', dst, src FROM fr
      UNION ALL SELECT 'undirected', src, dst FROM (SELECT src, dst FROM fr UNION SELECT dst, src FROM fr)),
d AS (SELECT orientation, node, sum(out) AS out
      FROM (SELECT orientation, src AS node, 1 AS out FROM e UNION ALL SELECT orientation, dst, 0 FROM e) GROUP BY ALL)
SELECT orientation, count(*) AS vertices, CAST(sum(out) / CASE WHEN orientation = 'undirected' THEN 2 ELSE 1 END AS BIGINT) AS edges,
  count(*) FILTER (WHERE out = 0) AS without_next, CAST(max(out) AS BIGINT) AS max_degree
FROM d GROUP BY orientation
"""

FRIEND_ITEM_SUGGESTIONS_SQL = f"""
WITH fr AS {_FR},
v AS (SELECT src, dst AS item_id, rating FROM graph_edges WHERE edge_type = 'REVIEWS'),
s AS (SELECT fr.src AS user_id, v.item_id, count(DISTINCT fr.dst) AS supporters FROM fr JOIN v ON v.src = fr.dst AND v.rating >= 4 GROUP BY ALL),
r AS (SELECT s.*, n.label, n.title, CAST(row_number() OVER (PARTITION BY user_id ORDER BY supporters DESC, item_id) AS INT) AS rank
      FROM s JOIN graph_nodes n ON n.node_id = s.item_id AND n.label IN ('Book', 'Movie')
      WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.src = s.user_id AND v.item_id = s.item_id))
SELECT user_id, rank, item_id, label, title, supporters FROM r WHERE rank <= 5
"""

ADAPTATION_RATINGS_SQL = """
WITH m AS (SELECT dst AS node_id, avg(rating) AS rating FROM graph_edges WHERE edge_type = 'REVIEWS' GROUP BY dst),
n AS (SELECT node_id, label, title, rating FROM graph_nodes LEFT JOIN m USING (node_id)),
p AS (SELECT DISTINCT src, dst FROM graph_edges WHERE edge_type = 'BASED_ON')
SELECT f.node_id AS film_id, f.title AS film_title, b.node_id AS book_id, b.title AS book_title,
  f.rating AS film_rating, b.rating AS book_rating, f.rating - b.rating AS gap
FROM p JOIN n f ON f.node_id = p.src AND f.label = 'Movie' JOIN n b ON b.node_id = p.dst AND b.label = 'Book'
"""

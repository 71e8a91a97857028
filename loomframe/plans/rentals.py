"""Short-stay rental listings and their reviews: cleaning, licence splits, price statistics, charts' data.

Listing rows repeat as exact copies, and copies share ``listing_id``, so ``distinct listing
rows`` is a de-duplication on that one key (hashing one column instead of all fourteen).
Neighbourhood names arrive in mixed case and padded; they are compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomframe.functions import decade_label, present_text
from loomframe.operators.cells import (
    cells_to_rows, delete_rows, filter_cells, filter_rows_by_cell, rows_to_cells, select_cells, upsert_cells,
)
from loomframe.operators.relational import share_of_total, top_k
from loomframe.operators.stats import (
    describe_values, normal_cdf, normal_quantile, pearson, quantile_columns,
)
from loomframe.functions import unit_hash
from loomframe.operators.density import dbscan
from loomframe.session import cut_lineage, input_tag, ship_package
from loomframe.sources import read_table, save_table


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing rows with the normalised neighbourhood ``hood`` and the ``licensed`` flag."""
    raw = read_table(spark, data_dir, "rental_listings").dropDuplicates(["listing_id"])
    return raw.withColumns({"hood": F.lower(F.trim("neighbourhood")), "licensed": present_text("license")})


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_reviews")


def neighbourhood_licence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest neighbourhoods with licensed and unlicensed counts and mean prices."""
    lic = F.col("licensed")
    per = listings(spark, data_dir).groupBy(F.col("hood").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(lic).alias("licensed"), F.count_if(~lic).alias("unlicensed"),
        F.avg(F.when(lic, F.col("price"))).alias("mean_price_licensed"),
        F.avg(F.when(~lic, F.col("price"))).alias("mean_price_unlicensed"))
    best = top_k(per, [F.col("listings").desc(), F.col("neighbourhood").asc()], 10)
    return best.select("rank", "neighbourhood", "listings", "licensed", "unlicensed",
                       "mean_price_licensed", "mean_price_unlicensed")


def listing_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price description (count, range, mean, median, mode, quartiles, sample deviation) by licence."""
    d = describe_values(listings(spark, data_dir), "price", ["licensed"])
    return d.select("licensed", "n", "min", "max", "mean", "median", "mode", "q1", "q3", "stddev")


def replace_outliers(df: DataFrame, col: str, out: str, k: float = 2.0, by: list[str] | None = None) -> DataFrame:
    """Values strictly outside mean +- k sample deviations become the mean; nulls stay null.

    Adds ``out`` and a boolean ``replaced``. The per-group moments are a small aggregate
    joined back on the group keys (or attached as literals when there are no groups).
    """
    v = F.col(col)
    if by:
        moments = df.groupBy(*by).agg(F.avg(v).alias("_m"), F.stddev_samp(v).alias("_s"))
        df = df.join(moments, by, "left")
        m, s = F.col("_m"), F.col("_s")
    else:
        row = df.agg(F.avg(v).alias("m"), F.stddev_samp(v).alias("s")).first()
        m, s = F.lit(row["m"]).cast("double"), F.lit(row["s"]).cast("double")
    outside = v.isNotNull() & s.isNotNull() & ((v < m - k * s) | (v > m + k * s))
    res = df.withColumns({out: F.when(outside, m).otherwise(v), "replaced": F.coalesce(outside, F.lit(False))})
    return res.drop("_m", "_s") if by else res


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and medians of price before and after replacing outliers beyond two deviations."""
    priced = listings(spark, data_dir).where(F.col("price").isNotNull()).select("price")
    adj = replace_outliers(priced, "price", "price_after")
    sums = adj.agg(F.count(F.lit(1)).alias("n"), F.count_if("replaced").alias("outliers"),
                   F.avg("price").alias("mean_before"), F.avg("price_after").alias("mean_after"))
    med_b = quantile_columns(adj, "price", {"median_before": 0.5})
    med_a = quantile_columns(adj, "price_after", {"median_after": 0.5})
    one = F.lit(1).alias("_one")
    res = sums.select("*", one).join(med_b.select("*", one), "_one").join(med_a.select("*", one), "_one")
    return res.select("n", "outliers", "mean_before", "median_before", "mean_after", "median_after")


def licensed_listing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of existing, licensed listings, with review, listing and reviewer counts per neighbourhood."""
    lic = listings(spark, data_dir).where("licensed").select("listing_id", F.col("hood").alias("neighbourhood"))
    r = reviews(spark, data_dir).join(lic, "listing_id")
    return r.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("reviewer_id").alias("reviewers"))


def reviews_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its listing's neighbourhood, room type and price; unknown listings keep NULLs."""
    lst = listings(spark, data_dir).select("listing_id", F.col("hood").alias("neighbourhood"), "room_type", "price",
                                           F.lit(True).alias("_found"))
    r = reviews(spark, data_dir).join(lst, "listing_id", "left")
    return r.select("review_id", "listing_id", "review_date", "neighbourhood", "room_type", "price",
                    F.coalesce("_found", F.lit(False)).alias("found"))


def room_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per room type and their percentage of all listings."""
    per = listings(spark, data_dir).groupBy("room_type").agg(F.count(F.lit(1)).alias("listings"))
    return share_of_total(per, "listings", "pct")


# Room types of the crosstab, with the column each becomes.
ROOM_TYPE_COLUMNS = {
    "Entire home/apt": "entire_home_apt",
    "Private room": "private_room",
    "Shared room": "shared_room",
    "Hotel room": "hotel_room",
}


def neighbourhood_room_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood by room type count matrix, zero-filled, with a total column."""
    pivot = (listings(spark, data_dir).groupBy(F.col("hood").alias("neighbourhood"))
             .pivot("room_type", list(ROOM_TYPE_COLUMNS)).count())
    cols = [F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("bigint").alias(v) for k, v in ROOM_TYPE_COLUMNS.items()]
    res = pivot.select("neighbourhood", *cols)
    total = None
    for v in ROOM_TYPE_COLUMNS.values():
        total = F.col(v) if total is None else total + F.col(v)
    return res.withColumn("total", total)


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed, empty bins included: i, lower, upper, count."""
    v = F.col(col)
    vals = df.where(v.isNotNull()).select(v.cast("double").alias("_x"))
    row = vals.agg(F.min("_x").alias("a"), F.max("_x").alias("b")).first()
    a, b = row["a"], row["b"]
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("i"))
    if a is None:
        return grid.select("i", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("bigint").alias("n"))
    w = (b - a) / bins
    idx = F.lit(0) if w == 0 else F.least(F.floor((F.col("_x") - F.lit(a)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(idx.alias("i")).agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, "i", "left")
            .select("i", (F.lit(a) + F.col("i") * F.lit(w)).alias("lower"),
                    (F.lit(a) + (F.col("i") + 1) * F.lit(w)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def listing_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width price bins from minimum to maximum."""
    return histogram(listings(spark, data_dir), "price", 20).withColumnRenamed("n", "listings")


def tiered_adjust(col: str) -> Column:
    """Price raised by 2% below 1000 and by 3% from 1000 on."""
    return F.when(F.col(col) < 1000, F.col(col) * 1.02).otherwise(F.col(col) * 1.03)


# Contiguous price bands on the adjusted price: upper bounds are inclusive.
PRICE_BANDS = [("group_1", 150.0), ("group_2", 300.0), ("group_3", 500.0), ("group_4", None)]


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per contiguous band of the tier-adjusted price, with before/after mean and deviation."""
    d = listings(spark, data_dir).where(F.col("price").isNotNull()).withColumn("new_price", tiered_adjust("price"))
    band = None
    for name, upper in PRICE_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(name))
        else:
            cond = F.col("new_price") <= upper
            band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    counts = d.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("listings"))
    stats = d.agg(F.avg("price").alias("mean_before"), F.stddev_samp("price").alias("std_before"),
                  F.avg("new_price").alias("mean_after"), F.stddev_samp("new_price").alias("std_after"))
    names = F.array(*[F.lit(n) for n, _ in PRICE_BANDS])
    grid = stats.select(F.explode(names).alias("band"), "*")
    return (grid.join(counts, "band", "left")
            .select("band", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                    "mean_before", "std_before", "mean_after", "std_after"))


def raster_points(df: DataFrame, x: str, y: str, width: int, height: int) -> DataFrame:
    """Point count per pixel over the data extent (clamped floor binning), with the
    histogram-equalised intensity: the share of non-empty pixels whose count is <= this one."""
    ext = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()

    def bin_of(c, lo, hi, n):
        if lo is None or hi == lo:
            return F.lit(0)
        raw = F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * n)
        return F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1)).cast("int")

    pix = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
           .groupBy(bin_of(x, ext["x0"], ext["x1"], width).alias("px"), bin_of(y, ext["y0"], ext["y1"], height).alias("py"))
           .agg(F.count(F.lit(1)).alias("points")))
    return equalize(pix, "points")


def equalize(pixels: DataFrame, count_col: str) -> DataFrame:
    """Histogram equalisation: cumulative share over the distinct counts, joined back to pixels."""
    levels = pixels.groupBy(count_col).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.orderBy(count_col).rowsBetween(Window.unboundedPreceding, 0)
    levels = levels.select(count_col, (F.sum("_k").over(w) / F.sum("_k").over(Window.partitionBy())).alias("intensity"))
    return pixels.join(levels, count_col)


def listing_point_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per pixel of a 1000 x 1000 grid over the coordinate extent, equalised intensity."""
    r = raster_points(listings(spark, data_dir), "longitude", "latitude", 1000, 1000)
    return r.select("px", "py", "points", "intensity")


CONFIDENCE_LEVELS = [0.90, 0.95, 0.99]


def room_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per room type with normal confidence intervals at 90, 95 and 99%."""
    g = listings(spark, data_dir).where(F.col("price").isNotNull()).groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("s"))
    zs = F.array(*[F.struct(F.lit(lv).alias("level"), F.lit(normal_quantile(0.5 + lv / 2)).alias("z"))
                   for lv in CONFIDENCE_LEVELS])
    e = g.select("room_type", "n", "mean", "s", F.inline(zs))
    half = F.when(F.col("n") >= 2, F.col("z") * F.col("s") / F.sqrt("n"))
    return e.select("room_type", "level", "n", "mean", (F.col("mean") - half).alias("lower"),
                    (F.col("mean") + half).alias("upper"))


# Price bands for the normal fit: (label, lower edge inclusive, upper edge exclusive).
NORMAL_BANDS = [("<50", None, 50.0), ("50-100", 50.0, 100.0), ("100-200", 100.0, 200.0), (">=200", 200.0, None)]


def room_price_normal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected (normal fit) against observed share of prices per band and room type."""
    ship_package(spark)
    d = listings(spark, data_dir).where(F.col("price").isNotNull())
    bands = F.array(*[F.struct(F.lit(n).alias("band"), F.lit(lo).cast("double").alias("lo"),
                               F.lit(hi).cast("double").alias("hi")) for n, lo, hi in NORMAL_BANDS])
    fit = d.groupBy("room_type").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mu"),
                                     F.stddev_samp("price").alias("sigma"))
    band_of = None
    for n, lo, hi in NORMAL_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("price") >= lo)
        if hi is not None:
            cond = cond & (F.col("price") < hi)
        band_of = F.when(cond, F.lit(n)) if band_of is None else band_of.when(cond, F.lit(n))
    obs = d.groupBy("room_type", band_of.alias("band")).agg(F.count(F.lit(1)).alias("k"))
    grid = fit.select("room_type", "n", "mu", "sigma", F.inline(bands))
    ok = F.col("sigma").isNotNull() & (F.col("sigma") > 0)
    z_hi = F.when(F.col("hi").isNull(), F.lit(1.0)).otherwise(normal_cdf((F.col("hi") - F.col("mu")) / F.col("sigma")))
    z_lo = F.when(F.col("lo").isNull(), F.lit(0.0)).otherwise(normal_cdf((F.col("lo") - F.col("mu")) / F.col("sigma")))
    res = grid.join(obs, ["room_type", "band"], "left")
    return res.select("room_type", "band", F.when(ok, z_hi - z_lo).alias("expected"),
                      (F.coalesce("k", F.lit(0)) / F.col("n")).alias("observed"))


def binomial_risk(rates: DataFrame, p_col: str, n: int) -> DataFrame:
    """For each row's rate p: P(exactly k of n) and P(at least k of n), k = 0..n."""
    from math import comb
    ks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(float(comb(n, k))).alias("c")) for k in range(n + 1)])
    e = rates.select("*", F.inline(ks))
    p = F.col(p_col)
    e = e.withColumn("p_exact", F.col("c") * F.pow(p, F.col("k")) * F.pow(1 - p, F.lit(n) - F.col("k")))
    keys = [c for c in rates.columns]
    w = Window.partitionBy(*keys).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return e.withColumn("p_at_least", F.sum("p_exact").over(w)).drop("c")


def unlicensed_binomial_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlicensed rate per neighbourhood and the chance that k of 5 random listings are unlicensed."""
    rates = listings(spark, data_dir).groupBy(F.col("hood").alias("neighbourhood")).agg(
        F.avg(F.when(F.col("licensed"), 0.0).otherwise(1.0)).alias("p"))
    res = binomial_risk(rates, "p", 5)
    return res.select("neighbourhood", F.col("k").cast("int").alias("k"), "p", "p_exact", "p_at_least")


def weighted_pearson(df: DataFrame, x: str, y: str, w: str, by: list[str]) -> DataFrame:
    """Weighted correlation per group: weighted means, then centred sums, each over the weight total."""
    means = df.groupBy(*by).agg((F.sum(F.col(w) * F.col(x)) / F.sum(w)).alias("_mx"),
                                (F.sum(F.col(w) * F.col(y)) / F.sum(w)).alias("_my"))
    c = df.join(means, by)
    dx, dy = F.col(x) - F.col("_mx"), F.col(y) - F.col("_my")
    sums = c.groupBy(*by).agg((F.sum(F.col(w) * dx * dy) / F.sum(w)).alias("_cxy"),
                              (F.sum(F.col(w) * dx * dx) / F.sum(w)).alias("_vx"),
                              (F.sum(F.col(w) * dy * dy) / F.sum(w)).alias("_vy"))
    ok = (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return sums.select(*by, F.when(ok, F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("weighted"))


def price_reviews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and review-weighted correlation of price with availability per room type."""
    d = (listings(spark, data_dir).where(F.col("price").isNotNull())
         .select("room_type", "price", F.col("availability_365").cast("double").alias("avail"),
                 (F.col("number_of_reviews") + 1).cast("double").alias("w")))
    plain = d.groupBy("room_type").agg(F.count(F.lit(1)).alias("n"), pearson("price", "avail").alias("pearson"))
    return plain.join(weighted_pearson(d, "price", "avail", "w", ["room_type"]), "room_type")


def host_portfolio_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty hosts with most listings, their neighbourhood spread and median price."""
    d = listings(spark, data_dir)
    per = d.groupBy("host_id").agg(F.min("host_name").alias("host_name"), F.count(F.lit(1)).alias("listings"),
                                   F.count_distinct("hood").alias("neighbourhoods"))
    best = top_k(per, [F.col("listings").desc(), F.col("host_id").asc()], 20)
    med = quantile_columns(d.join(best.select("host_id"), "host_id", "left_semi"), "price",
                           {"median_price": 0.5}, ["host_id"])
    return (best.join(med, "host_id", "left")
            .select("rank", "host_id", "host_name", "listings", "neighbourhoods", "median_price"))


def review_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per month and room type, with the distinct listings reviewed that month."""
    lst = listings(spark, data_dir).select("listing_id", "room_type")
    r = reviews(spark, data_dir).join(lst, "listing_id")
    return r.groupBy(F.trunc("review_date", "month").alias("month"), "room_type").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"))


def neighbourhood_indicator_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four per-neighbourhood indicators merged, keeping neighbourhoods complete in all four."""
    d = listings(spark, data_dir)
    price = d.groupBy("hood").agg(F.avg("price").alias("mean_price"))
    lic = d.groupBy("hood").agg(F.avg(F.col("licensed").cast("double")).alias("licensed_share"))
    r = (reviews(spark, data_dir).where(F.year("review_date") == 2025)
         .join(d.select("listing_id", "hood"), "listing_id")
         .groupBy("hood").agg(F.count(F.lit(1)).alias("reviews_2025")))
    nights = d.groupBy("hood").agg(F.avg("minimum_nights").alias("mean_minimum_nights"))
    merged = price.join(lic, "hood").join(r, "hood").join(nights, "hood").na.drop()
    return merged.select(F.col("hood").alias("neighbourhood"), "mean_price", "licensed_share", "reviews_2025",
                         "mean_minimum_nights")


def drop_subtotals(report: DataFrame, columns: list[str], marker: str = "Total") -> DataFrame:
    """Keep only detail rows of a report whose subtotal rows carry ``marker`` in a dimension."""
    keep = None
    for c in columns:
        cond = F.col(c).isNull() | (F.col(c) != marker)
        keep = cond if keep is None else keep & cond
    return report.where(keep)


_DL = "(SELECT DISTINCT ON (listing_id) *, lower(trim(neighbourhood)) AS hood, " \
      "(license IS NOT NULL AND trim(license) <> '') AS licensed FROM rental_listings)"

NEIGHBOURHOOD_LICENCE_COUNTS_SQL = f"""
WITH a AS (SELECT hood AS neighbourhood, count(*) AS listings, count(*) FILTER (WHERE licensed) AS licensed,
  count(*) FILTER (WHERE NOT licensed) AS unlicensed, avg(price) FILTER (WHERE licensed) AS mean_price_licensed,
  avg(price) FILTER (WHERE NOT licensed) AS mean_price_unlicensed FROM {_DL} GROUP BY hood)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, neighbourhood) AS INT) AS rank, * FROM a
ORDER BY listings DESC, neighbourhood LIMIT 10
"""

LISTING_PRICE_PROFILE_SQL = f"""
WITH d AS (SELECT licensed, price FROM {_DL} WHERE price IS NOT NULL),
m AS (SELECT licensed, price, count(*) AS c FROM d GROUP BY ALL)
SELECT licensed, count(price) AS n, min(price) AS min, max(price) AS max, avg(price) AS mean,
  quantile_cont(price, 0.5) AS median,
  (SELECT arg_min(price, (-c, price)) FROM m WHERE m.licensed = d.licensed) AS mode,
  quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3, stddev_samp(price) AS stddev
FROM d GROUP BY licensed
"""

LISTING_PRICE_OUTLIERS_SQL = f"""
WITH d AS (SELECT price FROM {_DL} WHERE price IS NOT NULL),
s AS (SELECT avg(price) AS m, stddev_samp(price) AS s FROM d),
a AS (SELECT price, CASE WHEN price < m - 2 * s OR price > m + 2 * s THEN m ELSE price END AS p2,
      (price < m - 2 * s OR price > m + 2 * s) AS r FROM d, s)
SELECT count(*) AS n, count(*) FILTER (WHERE r) AS outliers, avg(price) AS mean_before,
  quantile_cont(price, 0.5) AS median_before, avg(p2) AS mean_after, quantile_cont(p2, 0.5) AS median_after FROM a
"""

LICENSED_LISTING_REVIEWS_SQL = f"""
SELECT l.hood AS neighbourhood, count(*) AS reviews, count(DISTINCT r.listing_id) AS listings,
  count(DISTINCT r.reviewer_id) AS reviewers
FROM listing_reviews r JOIN {_DL} l ON l.listing_id = r.listing_id WHERE l.licensed GROUP BY l.hood
"""

REVIEWS_WITH_LISTING_SQL = f"""
SELECT r.review_id, r.listing_id, r.review_date, l.hood AS neighbourhood, l.room_type, l.price,
  l.listing_id IS NOT NULL AS found
FROM listing_reviews r LEFT JOIN {_DL} l ON l.listing_id = r.listing_id
"""

ROOM_TYPE_SHARE_SQL = f"""
SELECT room_type, count(*) AS listings, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM {_DL} GROUP BY room_type
"""

NEIGHBOURHOOD_ROOM_CROSSTAB_SQL = f"""
SELECT hood AS neighbourhood,
  count(*) FILTER (WHERE room_type = 'Entire home/apt') AS entire_home_apt,
  count(*) FILTER (WHERE room_type = 'Private room') AS private_room,
  count(*) FILTER (WHERE room_type = 'Shared room') AS shared_room,
  count(*) FILTER (WHERE room_type = 'Hotel room') AS hotel_room,
  count(*) FILTER (WHERE room_type IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')) AS total
FROM {_DL} GROUP BY hood
"""

LISTING_PRICE_HISTOGRAM_SQL = f"""
WITH d AS (SELECT price FROM {_DL} WHERE price IS NOT NULL),
e AS (SELECT min(price) AS a, max(price) AS b, (max(price) - min(price)) / 20 AS w FROM d),
b AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(CAST(floor((price - a) / w) AS INT), 19) END AS i FROM d, e)
SELECT CAST(g.i AS INT) AS i, a + g.i * w AS lower, a + (g.i + 1) * w AS upper,
  (SELECT count(*) FROM b WHERE b.i = g.i) AS listings
FROM range(20) g(i), e
"""

PRICE_BAND_COUNTS_SQL = f"""
WITH d AS (SELECT price, CASE WHEN price < 1000 THEN price * 1.02 ELSE price * 1.03 END AS np FROM {_DL}
           WHERE price IS NOT NULL),
s AS (SELECT avg(price) AS mean_before, stddev_samp(price) AS std_before, avg(np) AS mean_after,
      stddev_samp(np) AS std_after FROM d),
b AS (SELECT CASE WHEN np <= 150 THEN 'group_1' WHEN np <= 300 THEN 'group_2' WHEN np <= 500 THEN 'group_3'
      ELSE 'group_4' END AS band FROM d)
SELECT g.band, (SELECT count(*) FROM b WHERE b.band = g.band) AS listings, s.*
FROM (VALUES ('group_1'), ('group_2'), ('group_3'), ('group_4')) g(band), s
"""

LISTING_POINT_RASTER_SQL = f"""
WITH d AS (SELECT longitude AS x, latitude AS y FROM {_DL}),
e AS (SELECT min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM d),
p AS (SELECT CASE WHEN x1 = x0 THEN 0 ELSE least(greatest(CAST(floor((x - x0) / (x1 - x0) * 1000) AS INT), 0), 999) END AS px,
             CASE WHEN y1 = y0 THEN 0 ELSE least(greatest(CAST(floor((y - y0) / (y1 - y0) * 1000) AS INT), 0), 999) END AS py
      FROM d, e),
c AS (SELECT px, py, count(*) AS points FROM p GROUP BY ALL)
SELECT px, py, points, (SELECT count(*) FROM c c2 WHERE c2.points <= c.points) / (SELECT count(*) FROM c) AS intensity
FROM c
"""

ROOM_PRICE_INTERVALS_SQL = f"""
WITH g AS (SELECT room_type, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS s FROM {_DL}
           WHERE price IS NOT NULL GROUP BY room_type),
z AS (SELECT * FROM (VALUES (0.90, {normal_quantile(0.95)!r}), (0.95, {normal_quantile(0.975)!r}),
      (0.99, {normal_quantile(0.995)!r})) t(level, z))
SELECT room_type, CAST(level AS DOUBLE) AS level, n, mean,
  CASE WHEN n >= 2 THEN mean - z * s / sqrt(n) END AS lower,
  CASE WHEN n >= 2 THEN mean + z * s / sqrt(n) END AS upper
FROM g, z
"""

UNLICENSED_BINOMIAL_RISK_SQL = f"""
WITH r AS (SELECT hood AS neighbourhood, avg(CASE WHEN licensed THEN 0.0 ELSE 1.0 END) AS p FROM {_DL} GROUP BY hood),
e AS (SELECT neighbourhood, CAST(k AS INT) AS k, p,
      CAST([1, 5, 10, 10, 5, 1][k + 1] AS DOUBLE) * pow(p, k) * pow(1 - p, 5 - k) AS p_exact
      FROM r, range(6) t(k))
SELECT neighbourhood, k, p, p_exact,
  sum(p_exact) OVER (PARTITION BY neighbourhood ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS p_at_least FROM e
"""

PRICE_REVIEWS_CORRELATION_SQL = f"""
WITH d AS (SELECT room_type, price AS x, CAST(availability_365 AS DOUBLE) AS y,
           CAST(number_of_reviews + 1 AS DOUBLE) AS w FROM {_DL} WHERE price IS NOT NULL),
m AS (SELECT room_type, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my FROM d GROUP BY room_type),
c AS (SELECT d.room_type, sum(w * (x - mx) * (y - my)) / sum(w) AS cxy, sum(w * (x - mx) ^ 2) / sum(w) AS vx,
      sum(w * (y - my) ^ 2) / sum(w) AS vy FROM d JOIN m USING (room_type) GROUP BY d.room_type),
p AS (SELECT room_type, count(*) AS n,
      CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END
      AS pearson FROM d GROUP BY room_type)
SELECT p.room_type, n, pearson, CASE WHEN vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS weighted
FROM p JOIN c USING (room_type)
"""

HOST_PORTFOLIO_TOP_SQL = f"""
WITH a AS (SELECT host_id, min(host_name) AS host_name, count(*) AS listings, count(DISTINCT hood) AS neighbourhoods,
  quantile_cont(price, 0.5) AS median_price FROM {_DL} GROUP BY host_id)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, host_id) AS INT) AS rank, * FROM a
ORDER BY listings DESC, host_id LIMIT 20
"""

REVIEW_MONTH_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', r.review_date) AS DATE) AS month, l.room_type, count(*) AS reviews,
  count(DISTINCT r.listing_id) AS listings
FROM listing_reviews r JOIN {_DL} l USING (listing_id) GROUP BY ALL
"""

NEIGHBOURHOOD_INDICATOR_MERGE_SQL = f"""
WITH d AS {_DL},
a AS (SELECT hood, avg(price) AS mean_price, avg(CASE WHEN licensed THEN 1.0 ELSE 0.0 END) AS licensed_share,
      avg(minimum_nights) AS mean_minimum_nights FROM d GROUP BY hood),
r AS (SELECT d.hood, count(*) AS reviews_2025 FROM listing_reviews r JOIN d USING (listing_id)
      WHERE year(r.review_date) = 2025 GROUP BY d.hood)
SELECT a.hood AS neighbourhood, mean_price, licensed_share, reviews_2025, mean_minimum_nights
FROM a JOIN r USING (hood)
WHERE mean_price IS NOT NULL AND licensed_share IS NOT NULL AND mean_minimum_nights IS NOT NULL
"""


# Cell layout of a listing: (family, qualifier, source column).
LISTING_CELLS = [
    ("info", "name", "name"), ("info", "neighbourhood", "neighbourhood"), ("info", "room_type", "room_type"),
    ("info", "license", "license"),
    ("stats", "price", "price"), ("stats", "number_of_reviews", "number_of_reviews"),
    ("stats", "availability_365", "availability_365"),
    ("geo", "latitude", "latitude"), ("geo", "longitude", "longitude"),
]

# Typed view of the cells: (family, qualifier, output column, type).
LISTING_VIEW = [
    ("info", "neighbourhood", "neighbourhood", "string"), ("info", "room_type", "room_type", "string"),
    ("stats", "price", "price", "double"), ("stats", "number_of_reviews", "number_of_reviews", "int"),
]


def listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings as version-1 cells keyed by listing_id text."""
    return rows_to_cells(listings(spark, data_dir), "listing_id", LISTING_CELLS)


def listing_cells_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load listings into a sparse cell table (null cells skipped) and write it."""
    return save_table(listing_cells(spark, data_dir), "rentals", "listing_cells")


def listing_cells_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of listings whose price is under 100 and review count above 10, as numbers;
    a listing lacking either cell fails."""
    return filter_rows_by_cell(listing_cells(spark, data_dir),
                               [("stats", "price", "<", 100.0), ("stats", "number_of_reviews", ">", 10.0)])


def listing_cells_value_search(spark: SparkSession, data_dir: str, text: str = "room") -> DataFrame:
    """Cells whose value contains ``text`` exactly ('exact') or ignoring case ('nocase')."""
    cells = listing_cells(spark, data_dir)
    exact = filter_cells(cells, text, False).select(F.lit("exact").alias("mode"), "*")
    nocase = filter_cells(cells, text, True).select(F.lit("nocase").alias("mode"), "*")
    return exact.unionByName(nocase).select("mode", "row_key", "family", "qualifier", "value")


def listing_cells_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells of the listing with the smallest id ('row'), and the 'info' family of all listings ('family')."""
    cells = listing_cells(spark, data_dir)
    first = read_table(spark, data_dir, "rental_listings").agg(F.min("listing_id")).first()[0]
    row = select_cells(cells, row_key=str(first)).select(F.lit("row").alias("mode"), "*")
    return row.unionByName(select_cells(cells, family="info").select(F.lit("family").alias("mode"), "*"))


def rental_market_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewed listings and hosts, median price and yearly change per neighbourhood and year.

    The result is a table partitioned by year; reviews of unknown listings go to a table of their own.
    """
    known = listings(spark, data_dir).select("listing_id", "hood", "host_id", "price")
    written = reviews(spark, data_dir)
    tag = input_tag(data_dir)
    save_table(written.join(known.select("listing_id"), "listing_id", "left_anti"), "rentals", f"orphan_reviews_{tag}")
    # counted per listing before the join, so a much-reviewed listing is one row a year
    yearly = written.groupBy("listing_id", F.year("review_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    keys = ["neighbourhood", "year"]
    reviewed = cut_lineage(yearly.join(known, "listing_id").withColumnRenamed("hood", "neighbourhood"))
    totals = reviewed.groupBy(*keys).agg(F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("listings"), F.count_distinct("host_id").alias("hosts"))
    priced = reviewed.where(F.col("price").isNotNull() & ~F.isnan("price"))
    per = totals.join(quantile_columns(priced, "price", {"median_price": 0.5}, keys), keys, "left")
    before = Window.partitionBy("neighbourhood").orderBy("year")
    last = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("reviews").over(before)).otherwise(0)
    columns = ["neighbourhood", "year", "reviews", "listings", "hosts", "median_price", "change"]
    return save_table(per.withColumn("change", F.col("reviews") - last), "rentals", f"market_{tag}", partition_by=["year"]).select(*columns)


def listing_host_crosstab_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings reviewed per host and decade, one row for every pairing of the two, zeros included."""
    known = listings(spark, data_dir).select("listing_id", "host_id")
    seen = (reviews(spark, data_dir).select("listing_id", decade_label(F.year("review_date")).alias("decade")).distinct()
            .join(known, "listing_id").groupBy("host_id", "decade").agg(F.count(F.lit(1)).alias("listings")))
    seen = cut_lineage(seen)
    decades = [r[0] for r in seen.select("decade").distinct().collect()]  # as few as the calendar has
    every = F.array(*[F.lit(d) for d in decades]).cast("array<string>")
    blank = known.select("host_id").distinct().select("host_id", F.explode(every).alias("decade"), F.lit(0).cast("bigint").alias("listings"))
    return seen.unionByName(blank).groupBy("host_id", "decade").agg(F.sum("listings").alias("listings"))


def licensed_homes(listing_rows: DataFrame, least_reviews: int = 100) -> DataFrame:
    """Licensed entire homes with at least ``least_reviews`` reviews, counted per neighbourhood."""
    much_reviewed = (F.col("room_type") == "Entire home/apt") & present_text(F.col("license").cast("string")) & (F.col("number_of_reviews") >= least_reviews)
    return listing_rows.where(much_reviewed).groupBy(F.lower(F.trim("neighbourhood")).alias("neighbourhood")).agg(F.count(F.lit(1)).alias("homes"))


def current_listing_view(cells: DataFrame, puts: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Apply later writes (latest version wins) and row deletions, then the typed listing view."""
    current = delete_rows(upsert_cells(cells, puts), deleted_keys)
    view = cells_to_rows(current, LISTING_VIEW)
    return view.select(F.col("row_key").try_cast("bigint").alias("listing_id"), *[c for _, _, c, _ in LISTING_VIEW])


_CELLS = f"""(SELECT CAST(listing_id AS VARCHAR) AS row_key, f.family, f.qualifier, f.value, CAST(1 AS BIGINT) AS version
FROM {_DL} l, LATERAL (VALUES ('info', 'name', l.name), ('info', 'neighbourhood', l.neighbourhood),
  ('info', 'room_type', l.room_type), ('info', 'license', l.license),
  ('stats', 'price', CAST(l.price AS VARCHAR)), ('stats', 'number_of_reviews', CAST(l.number_of_reviews AS VARCHAR)),
  ('stats', 'availability_365', CAST(l.availability_365 AS VARCHAR)),
  ('geo', 'latitude', CAST(l.latitude AS VARCHAR)), ('geo', 'longitude', CAST(l.longitude AS VARCHAR))) f(family, qualifier, value)
WHERE f.value IS NOT NULL AND f.value <> '')"""

LISTING_CELLS_ROW_FILTER_SQL = f"""
WITH c AS {_CELLS},
ok AS (SELECT row_key FROM c GROUP BY row_key
  HAVING coalesce(bool_or(family = 'stats' AND qualifier = 'price' AND TRY_CAST(value AS DOUBLE) < 100), false)
     AND coalesce(bool_or(family = 'stats' AND qualifier = 'number_of_reviews' AND TRY_CAST(value AS DOUBLE) > 10), false))
SELECT c.* FROM c JOIN ok USING (row_key)
"""


def kmeans_assign(df: DataFrame, features: list[str], k: int, seed: int = 42, max_polish: int = 500) -> tuple[DataFrame, list]:
    """k-means with MLlib, then Lloyd steps until the assignment is stable, so every point is
    nearest (squared Euclidean) to the mean of its own cluster. Returns (rows with ``cluster``,
    centroids). Centroids are model-sized; each step is one distributed aggregation."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    data = cut_lineage(VectorAssembler(inputCols=features, outputCol="features").transform(df))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=100).fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]

    def nearest(cs):
        dists = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)) for c in cs]
        best = F.struct(dists[0].alias("d"), F.lit(0).alias("i"))
        for j, d in enumerate(dists[1:], start=1):
            cand = F.struct(d.alias("d"), F.lit(j).alias("i"))
            best = F.when(cand["d"] < best["d"], cand).otherwise(best)
        return best["i"]

    assigned = cut_lineage(data.withColumn("cluster", nearest(centres)))
    for _ in range(max_polish):
        means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features]).collect()
        by_id = {r["cluster"]: [r[f] for f in features] for r in means}
        new_centres = [by_id.get(j, centres[j]) for j in range(len(centres))]
        moved = assigned.withColumn("_new", nearest(new_centres))
        changed = moved.where(F.col("_new") != F.col("cluster")).limit(1).count()
        centres = new_centres
        if not changed:
            break
        assigned = cut_lineage(moved.withColumn("cluster", F.col("_new")).drop("_new"))
    else:
        raise RuntimeError(f"the clusters still change after {max_polish} steps")
    return assigned, centres


def listing_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of listings on standardised latitude, longitude and price, with the
    silhouette (squared Euclidean) and inertia of the returned assignment on every row."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    from loomframe.operators.models import standardize_columns
    d = listings(spark, data_dir).where(F.col("price").isNotNull())
    cols = ["latitude", "longitude", "price"]
    z, _ = standardize_columns(d, cols)
    feats = [f"z_{c}" for c in cols]
    assigned, centres = kmeans_assign(z.select("listing_id", *feats), feats, 3)
    sil = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                              distanceMeasure="squaredEuclidean").evaluate(assigned)
    table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    sq = sum((F.col(f) - F.element_at(F.element_at(table, F.col("cluster") + 1), i + 1)) ** 2 for i, f in enumerate(feats))
    inertia = assigned.agg(F.sum(sq)).first()[0]
    return assigned.select("listing_id", F.col("cluster").cast("int").alias("cluster"),
                           F.lit(float(sil)).alias("silhouette"), F.lit(float(inertia)).alias("inertia"))


def weighted_resample(spark: SparkSession, data_dir: str, seed: int = 42, bucket_rows: int = 200_000) -> DataFrame:
    """A bootstrap of n draws with replacement, each listing drawn with probability w / sum(w),
    w = number_of_reviews + 1. Returns listing_id and copies (times drawn).

    Listings are hashed into buckets; the n draws are split over buckets by one multinomial
    draw on the bucket totals (model-sized, on the driver); inside a bucket each draw is a
    hashed uniform point in the bucket's cumulative weight range, matched to the listing whose
    interval holds it through an equi-join on cells at least as wide as any weight.
    """
    import math as _math
    import numpy as np
    d = listings(spark, data_dir).select("listing_id", (F.col("number_of_reviews") + 1).cast("double").alias("w"))
    n = d.count()
    if n == 0:
        return spark.createDataFrame([], "listing_id bigint, copies bigint")
    buckets = max(1, _math.ceil(n / bucket_rows))
    d = d.withColumn("b", F.pmod(F.xxhash64(F.lit(seed), "listing_id"), F.lit(buckets)))
    stats = {r["b"]: (r["tw"], r["mw"]) for r in d.groupBy("b").agg(F.sum("w").alias("tw"), F.max("w").alias("mw")).collect()}
    ids = sorted(stats)
    totals = np.array([stats[b][0] for b in ids])
    draws = np.random.default_rng(seed).multinomial(n, totals / totals.sum())
    plan = spark.createDataFrame([(int(b), int(k), float(stats[b][0]), float(stats[b][1])) for b, k in zip(ids, draws)],
                                 "b bigint, k bigint, tw double, mw double")
    from loomframe.operators.ordering import running_sums
    cum = running_sums(d, ["b"], ["listing_id"], ["w"]).withColumn("lo", F.col("w_cum") - F.col("w"))
    cum = cum.join(F.broadcast(plan.select("b", "mw")), "b")
    cells = cum.select("b", "listing_id", "lo", F.col("w_cum").alias("hi"),
                       F.explode(F.array_distinct(F.array(F.floor(F.col("lo") / F.col("mw")),
                                                          F.floor(F.col("w_cum") / F.col("mw"))))).alias("cell"))
    pts = (plan.where(F.col("k") > 0)
           .select("b", "tw", "mw", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("k"))).alias("j"))
           .withColumn("u", unit_hash(seed, "b", "j") * F.col("tw"))
           .withColumn("cell", F.floor(F.col("u") / F.col("mw"))))
    hit = pts.join(cells, ["b", "cell"]).where((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
    return hit.groupBy("listing_id").agg(F.count(F.lit(1)).alias("copies"))


def listing_density_clusters(spark: SparkSession, data_dir: str, eps: float = 0.002, min_samples: int = 10) -> DataFrame:
    """DBSCAN over listing coordinates in degrees (eps 0.002, 10 points), noise as -1, with sizes."""
    pts = listings(spark, data_dir).select("listing_id", "latitude", "longitude")
    return dbscan(pts, "listing_id", "latitude", "longitude", eps, min_samples)

LISTING_CELLS_FETCH_SQL = f"""
WITH c AS {_CELLS}
SELECT 'row' AS mode, * FROM c WHERE row_key = (SELECT CAST(min(listing_id) AS VARCHAR) FROM rental_listings)
UNION ALL SELECT 'family', * FROM c WHERE family = 'info'
"""

RENTAL_MARKET_MART_SQL = f"""
WITH r AS (SELECT l.hood AS neighbourhood, CAST(year(v.review_date) AS INT) AS year, v.listing_id, l.host_id, l.price
           FROM listing_reviews v JOIN {_DL} l USING (listing_id)),
a AS (SELECT neighbourhood, year, count(*) AS reviews, count(DISTINCT listing_id) AS listings, count(DISTINCT host_id) AS hosts
      FROM r GROUP BY ALL),
p AS (SELECT neighbourhood, year, median(price) AS median_price
      FROM (SELECT DISTINCT neighbourhood, year, listing_id, price FROM r WHERE NOT isnan(price)) GROUP BY ALL)
SELECT a.neighbourhood, a.year, a.reviews, a.listings, a.hosts, p.median_price, a.reviews - coalesce(b.reviews, 0) AS change
FROM a LEFT JOIN p USING (neighbourhood, year) LEFT JOIN a b ON b.neighbourhood = a.neighbourhood AND b.year = a.year - 1
"""

LISTING_HOST_CROSSTAB_BY_DECADE_SQL = f"""
WITH r AS (SELECT DISTINCT l.host_id, v.listing_id, CAST(year(v.review_date) // 10 * 10 AS VARCHAR) || 's' AS decade
           FROM listing_reviews v JOIN {_DL} l USING (listing_id))
SELECT h.host_id, d.decade, count(r.listing_id) AS listings
FROM (SELECT DISTINCT host_id FROM rental_listings) h CROSS JOIN (SELECT DISTINCT decade FROM r) d
LEFT JOIN r ON r.host_id = h.host_id AND r.decade = d.decade GROUP BY ALL
"""

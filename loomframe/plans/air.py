"""Hourly air-quality readings per station: hour-24 repair, flag masking, gap fills and statistics.

Hours arrive as ``dd/MM/yyyy HH:00`` with 01..24, midnight written as 24:00 of the day before.
A measure is trusted only when its flag is exactly ``V``. After masking, repeated
(station, hour) rows collapse to one, so every per-station window runs over one row per
hour: its partition is bounded by the hours in the period, however many stations there are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomframe.functions import nan_to_null
from loomframe.operators.anomaly import isolation_flags
from loomframe.operators.ordering import global_rank
from loomframe.operators.stats import pearson, quantile_columns
from loomframe.session import cut_lineage
from loomframe.sources import read_table

POLLUTANTS = ["so2", "no", "no2"]
FLAGS = {"so2": "fl_so2", "no": "fl_no", "no2": "fl_no2"}
HOUR_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):00$"


def read_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_hourly")


def hour24_timestamp(col: str = "hour_text"):
    """``dd/MM/yyyy HH:00`` with hours 00..24 to TIMESTAMP_NTZ; hour 24 is 00:00 of the next day.

    Built from the parsed fields with ``try_make_timestamp_ntz`` so impossible dates give
    NULL and no session time zone is involved.
    """
    def part(i):
        return F.regexp_extract(F.col(col), HOUR_TEXT, i)

    ok = F.col(col).rlike(HOUR_TEXT)
    hour = part(4).cast("int")
    base = F.try_make_timestamp_ntz(part(3).cast("int"), part(2).cast("int"), part(1).cast("int"),
                                    F.when(hour == 24, F.lit(0)).otherwise(hour), F.lit(0), F.lit(0))
    shifted = F.when(hour == 24, base + F.expr("INTERVAL 1 DAY")).otherwise(base)
    return F.when(ok & (hour <= 24), shifted)


def repaired(df: DataFrame) -> DataFrame:
    """Rows with a valid reading_ts (others dropped), measures with NaN as NULL."""
    out = df.withColumn("reading_ts", hour24_timestamp()).where(F.col("reading_ts").isNotNull())
    return out.withColumns({p: nan_to_null(p) for p in POLLUTANTS})


def air_hour24_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour text to timestamps, midnight '24' moved to 00:00 of the next day; unparseable rows dropped."""
    return repaired(read_air(spark, data_dir)).select("station", "reading_ts", *POLLUTANTS)


def mask_invalid(df: DataFrame) -> DataFrame:
    """Each measure kept only when its flag is exactly 'V' (a NULL flag also masks it)."""
    return df.withColumns({p: F.when(F.col(FLAGS[p]) == "V", nan_to_null(p)) for p in POLLUTANTS})


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One masked row per (station, reading_ts) with province; repeats averaged over non-null values."""
    m = mask_invalid(repaired(read_air(spark, data_dir)))
    return m.groupBy("station", "reading_ts").agg(F.min("province").alias("province"),
                                                  *[F.avg(p).alias(p) for p in POLLUTANTS])


def fill_gaps(df: DataFrame, cols: list[str], keys: list[str], order: str) -> DataFrame:
    """Forward fill (last non-null at or before) and backward fill (next non-null at or after)."""
    # both fills use a growing frame (start of partition to current row), which Spark evaluates
    # incrementally; a frame reaching to the end of the partition would be re-scanned per row
    fwd = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumns({f"{c}_ffill": F.last(c, ignorenulls=True).over(fwd) for c in cols})
    return filled.withColumns({f"{c}_bfill": F.last(c, ignorenulls=True).over(bwd) for c in cols})


def air_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked hourly series per station with forward and backward fills of each pollutant."""
    s = fill_gaps(hourly_series(spark, data_dir), POLLUTANTS, ["station"], "reading_ts")
    return s.select("station", "reading_ts", *[c for p in POLLUTANTS for c in (p, f"{p}_ffill", f"{p}_bfill")])


def air_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, valid readings, valid percentage and mean per (station, pollutant), before and after
    filling gaps with the mean."""
    s = hourly_series(spark, data_dir)
    long = s.select("station", F.inline(F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("v"))
                                                  for p in POLLUTANTS])))
    per = long.groupBy("station", "pollutant").agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("valid"), F.avg("v").alias("mean_valid"),
        F.sum("v").alias("_sum"))
    imputed = (F.col("_sum") + (F.col("rows") - F.col("valid")) * F.col("mean_valid")) / F.col("rows")
    return per.select("station", "pollutant", "rows", "valid", (100.0 * F.col("valid") / F.col("rows")).alias("valid_pct"),
                      "mean_valid", F.when(F.col("valid") > 0, imputed).alias("mean_imputed"))


def air_outlier_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """NO2 beyond two sample deviations from its station mean replaced by that mean."""
    s = hourly_series(spark, data_dir)
    moments = s.groupBy("station").agg(F.avg("no2").alias("_m"), F.stddev_samp("no2").alias("_s"))
    j = s.join(moments, "station")
    out = (F.col("no2").isNotNull() & F.col("_s").isNotNull()
           & ((F.col("no2") < F.col("_m") - 2 * F.col("_s")) | (F.col("no2") > F.col("_m") + 2 * F.col("_s"))))
    return j.select("station", "reading_ts", "no2", F.when(out, F.col("_m")).otherwise(F.col("no2")).alias("no2_adjusted"),
                    F.coalesce(out, F.lit(False)).alias("replaced"))


def box_summary(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count per group."""
    vals = df.where(F.col(value).isNotNull())
    q = quantile_columns(vals, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    j = vals.join(q, by)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value)
    return j.groupBy(*by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))


def air_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers for NO2 per station."""
    b = box_summary(hourly_series(spark, data_dir), "no2", ["station"])
    return b.select("station", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def air_daily_province_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of each pollutant per province from valid readings."""
    s = hourly_series(spark, data_dir)
    return s.groupBy("province", F.to_date("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), *[F.avg(p).alias(f"mean_{p}") for p in POLLUTANTS])


def line_fit(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group, with r2 and rmse (residuals / n).

    Groups need two rows and a non-constant x. Residuals are summed in a second pass so the
    error is exact rather than a difference of large moments.
    """
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    coef = (d.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                               F.regr_intercept(y, x).alias("intercept"), pearson(x, y).alias("_r"),
                               F.regr_sxx(y, x).alias("_sxx"))
            .where((F.col("n") >= 2) & (F.col("_sxx") > 0)))
    resid = d.join(coef.select(*by, "slope", "intercept"), by).groupBy(*by).agg(
        F.sqrt(F.avg(F.pow(F.col(y) - F.col("intercept") - F.col("slope") * F.col(x), 2))).alias("rmse"))
    return coef.join(resid, by).select(*by, "n", "slope", "intercept", (F.col("_r") * F.col("_r")).alias("r2"), "rmse")


def air_no2_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line predicting NO2 from NO per station, with fit quality."""
    return line_fit(hourly_series(spark, data_dir), "no", "no2", ["station"])


def density_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density over a regular grid from min to max, bandwidth by Scott's rule.

    Values are first reduced to distinct values with counts; each then contributes to every
    grid point through an explode that feeds a map-side partial aggregate.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull()).select(v.cast("double").alias("_x"))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("s"),
                  F.min("_x").alias("a"), F.max("_x").alias("b")).first()
    spark = df.sparkSession
    if not st["n"] or st["s"] is None or st["s"] == 0:
        grid = spark.range(points).select(F.col("id").cast("int").alias("i"))
        a = st["a"]
        step = 0.0 if a is None or points < 2 else (st["b"] - a) / (points - 1)
        return grid.select("i", (F.lit(a) + F.col("i") * F.lit(step)).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    n, s, a, b = st["n"], st["s"], st["a"], st["b"]
    h = s * n ** (-0.2)
    step = (b - a) / (points - 1)
    xs = F.array(*[F.lit(a + i * step) for i in range(points)])
    counts = vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    contrib = counts.select("_x", "_c", F.posexplode(xs).alias("i", "x"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    kern = F.col("_c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("_x")) / F.lit(h), 2))
    return contrib.groupBy("i", "x").agg((F.lit(norm) * F.sum(kern)).alias("density")).select(
        F.col("i").cast("int").alias("i"), "x", "density")


def air_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of NO2 over 200 grid points."""
    return density_curve(hourly_series(spark, data_dir), "no2", 200)


SWEEP_LEVELS = [0.01, 0.02, 0.05, 0.1]


def air_anomaly_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For several contamination levels, count and describe the readings flagged by a fixed score
    (distance from the station mean in population deviations)."""
    s = hourly_series(spark, data_dir).where(F.col("no2").isNotNull())
    mom = s.groupBy("station").agg(F.avg("no2").alias("_m"), F.stddev_pop("no2").alias("_sd"))
    scored = s.join(mom, "station").withColumn(
        "score", F.when(F.col("_sd") > 0, F.abs(F.col("no2") - F.col("_m")) / F.col("_sd")).otherwise(F.lit(0.0)))
    ranked = global_rank(scored.select("station", "reading_ts", "no2", "score"),
                         [F.col("score").desc(), F.col("station").asc(), F.col("reading_ts").asc()])
    n = ranked.count()
    levels = F.array(*[F.struct(F.lit(c).alias("level"), F.lit(math.ceil(c * n)).alias("k")) for c in SWEEP_LEVELS])
    flagged = ranked.select("*", F.inline(levels)).where(F.col("rank") <= F.col("k"))
    agg = flagged.groupBy("level").agg(F.count(F.lit(1)).alias("flagged"), F.min("no2").alias("min_no2"),
                                       F.max("no2").alias("max_no2"), F.avg("no2").alias("mean_no2"))
    grid = spark.createDataFrame([(c,) for c in SWEEP_LEVELS], "level double")
    res = grid.join(agg, "level", "left")
    return res.select("level", F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
                      (F.coalesce("flagged", F.lit(0)) / F.lit(n if n else None)).alias("share"),
                      "min_no2", "max_no2", "mean_no2")


_TS = ("CASE WHEN regexp_full_match(hour_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:00') "
       "AND CAST(substr(hour_text, 12, 2) AS INT) <= 24 THEN "
       "try_strptime(substr(hour_text, 1, 10), '%d/%m/%Y') + to_hours(CAST(substr(hour_text, 12, 2) AS INT)) END")
_CLEAN = f"""(SELECT station, min(province) AS province, ts AS reading_ts,
  avg(CASE WHEN fl_so2 = 'V' AND NOT isnan(so2) THEN so2 END) AS so2,
  avg(CASE WHEN fl_no = 'V' AND NOT isnan(no) THEN no END) AS no,
  avg(CASE WHEN fl_no2 = 'V' AND NOT isnan(no2) THEN no2 END) AS no2
  FROM (SELECT *, {_TS} AS ts FROM air_hourly) WHERE ts IS NOT NULL GROUP BY station, ts)"""

AIR_HOUR24_REPAIR_SQL = f"""
SELECT station, CAST(ts AS TIMESTAMP) AS reading_ts, CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2,
  CASE WHEN isnan(no) THEN NULL ELSE no END AS no, CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2
FROM (SELECT *, {_TS} AS ts FROM air_hourly) WHERE ts IS NOT NULL
"""

AIR_CLEAN_SERIES_SQL = f"""
WITH c AS {_CLEAN}
SELECT station, reading_ts,
  so2, last(so2 IGNORE NULLS) OVER w1 AS so2_ffill, first(so2 IGNORE NULLS) OVER w2 AS so2_bfill,
  no, last(no IGNORE NULLS) OVER w1 AS no_ffill, first(no IGNORE NULLS) OVER w2 AS no_bfill,
  no2, last(no2 IGNORE NULLS) OVER w1 AS no2_ffill, first(no2 IGNORE NULLS) OVER w2 AS no2_bfill
FROM c WINDOW w1 AS (PARTITION BY station ORDER BY reading_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  w2 AS (PARTITION BY station ORDER BY reading_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

AIR_COMPLETENESS_REPORT_SQL = f"""
WITH c AS {_CLEAN},
l AS (SELECT station, 'so2' AS pollutant, so2 AS v FROM c UNION ALL SELECT station, 'no', no FROM c
      UNION ALL SELECT station, 'no2', no2 FROM c)
SELECT station, pollutant, count(*) AS rows, count(v) AS valid, 100.0 * count(v) / count(*) AS valid_pct,
  avg(v) AS mean_valid, CASE WHEN count(v) > 0 THEN avg(v) END AS mean_imputed
FROM l GROUP BY station, pollutant
"""

AIR_OUTLIER_REPLACE_SQL = f"""
WITH c AS {_CLEAN}, m AS (SELECT station, avg(no2) AS m, stddev_samp(no2) AS s FROM c GROUP BY station)
SELECT station, reading_ts, no2,
  CASE WHEN no2 < m - 2 * s OR no2 > m + 2 * s THEN m ELSE no2 END AS no2_adjusted,
  coalesce(no2 < m - 2 * s OR no2 > m + 2 * s, false) AS replaced
FROM c JOIN m USING (station)
"""

AIR_BOX_SUMMARY_SQL = f"""
WITH c AS (SELECT station, no2 FROM {_CLEAN} WHERE no2 IS NOT NULL),
q AS (SELECT station, quantile_cont(no2, 0.25) AS q1, quantile_cont(no2, 0.5) AS median, quantile_cont(no2, 0.75) AS q3
      FROM c GROUP BY station)
SELECT station, count(*) AS n, q1, median, q3,
  min(no2) FILTER (WHERE no2 >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(no2) FILTER (WHERE no2 <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE no2 < q1 - 1.5 * (q3 - q1) OR no2 > q3 + 1.5 * (q3 - q1)) AS outliers
FROM c JOIN q USING (station) GROUP BY station, q1, median, q3
"""

AIR_DAILY_PROVINCE_MEANS_SQL = f"""
SELECT province, CAST(reading_ts AS DATE) AS day, count(*) AS hours, avg(so2) AS mean_so2, avg(no) AS mean_no,
  avg(no2) AS mean_no2 FROM {_CLEAN} GROUP BY ALL
"""

AIR_NO2_LINEAR_FIT_SQL = f"""
WITH c AS (SELECT station, no AS x, no2 AS y FROM {_CLEAN} WHERE no IS NOT NULL AND no2 IS NOT NULL),
f AS (SELECT station, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
      regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) AS r FROM c GROUP BY station
      HAVING count(*) >= 2 AND regr_sxx(y, x) > 0)
SELECT station, n, slope, intercept, r * r AS r2, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM c JOIN f USING (station) GROUP BY station, n, slope, intercept, r
"""

AIR_ANOMALY_SWEEP_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} WHERE no2 IS NOT NULL),
m AS (SELECT station, avg(no2) AS m, stddev_pop(no2) AS sd FROM c GROUP BY station),
s AS (SELECT c.station, reading_ts, no2, CASE WHEN sd > 0 THEN abs(no2 - m) / sd ELSE 0.0 END AS score
      FROM c JOIN m USING (station)),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, station, reading_ts) AS rk, count(*) OVER () AS n FROM s),
l AS (SELECT * FROM (VALUES (0.01), (0.02), (0.05), (0.1)) t(level))
SELECT CAST(level AS DOUBLE) AS level, count(*) AS flagged, count(*) / max(n) AS share, min(no2) AS min_no2,
  max(no2) AS max_no2, avg(no2) AS mean_no2
FROM l JOIN r ON r.rk <= ceil(level * r.n) GROUP BY level
"""


def air_line_raster(spark: SparkSession, data_dir: str, width: int = 1500, height: int = 600) -> DataFrame:
    """Pixels crossed by consecutive NO and NO2 samples of every station on one shared canvas.

    Time maps to x and concentration to y over the extent shared by all stations and both
    series. Each segment between consecutive non-null samples of a station is drawn with a
    DDA walk (one point per pixel step). Returns series, px, py and segments (distinct
    segments crossing the pixel).
    """
    s = hourly_series(spark, data_dir)
    long = s.select("station", "reading_ts", F.inline(F.array(
        F.struct(F.lit("no").alias("series"), F.col("no").alias("y")),
        F.struct(F.lit("no2").alias("series"), F.col("no2").alias("y"))))).where(F.col("y").isNotNull())
    t = F.unix_micros(F.col("reading_ts").cast("timestamp")) / 1e6
    long = long.withColumn("t", t)
    ext = long.agg(F.min("t").alias("t0"), F.max("t").alias("t1"), F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    if ext["t0"] is None:
        return spark.createDataFrame([], "series string, px int, py int, segments bigint")

    def scale(c, lo, hi, n):
        if hi == lo:
            return F.lit(0.0)
        return (F.col(c) - F.lit(lo)) / F.lit(hi - lo) * (n - 1)

    pts = long.select("station", "series", "reading_ts", scale("t", ext["t0"], ext["t1"], width).alias("x"),
                      scale("y", ext["y0"], ext["y1"], height).alias("yy"))
    w = Window.partitionBy("station", "series").orderBy("reading_ts")
    seg = (pts.withColumn("x1", F.lead("x").over(w)).withColumn("y1", F.lead("yy").over(w))
           .where(F.col("x1").isNotNull())
           .withColumn("steps", F.greatest(F.ceil(F.abs(F.col("x1") - F.col("x"))), F.ceil(F.abs(F.col("y1") - F.col("yy"))), F.lit(1))))
    walk = seg.select("series", "x", "yy", "x1", "y1", "steps", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("steps").cast("bigint"))).alias("i"))

    def pixel(i: Column) -> list[Column]:
        return [F.round(F.col(a) + (F.col(b) - F.col(a)) * (i / F.col("steps"))).cast("int") for a, b in (("x", "x1"), ("yy", "y1"))]

    # a walk never turns back, so a pixel that it meets again is that of the step before
    (px, py), (last_px, last_py) = pixel(F.col("i")), pixel(F.col("i") - 1)
    pix = walk.where((F.col("i") == 0) | (px != last_px) | (py != last_py)).select("series", px.alias("px"), py.alias("py"))
    return pix.groupBy("series", "px", "py").agg(F.count(F.lit(1)).alias("segments"))


def _fit_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = hourly_series(spark, data_dir).where(F.col("no").isNotNull() & F.col("no2").isNotNull())
    even = F.hour("reading_ts") % 2 == 0
    return s.where(even).select("no", "no2"), s.where(~even).select("no", "no2")


def regression_errors(pred: DataFrame, y: str = "no2", p: str = "prediction") -> tuple[float, float, float, float]:
    """Test MSE, RMSE, MAE and R^2 in one aggregation."""
    r = pred.agg(F.avg(F.pow(F.col(y) - F.col(p), 2)).alias("mse"), F.avg(F.abs(F.col(y) - F.col(p))).alias("mae"),
                 F.var_pop(y).alias("v")).first()
    mse = float(r["mse"])
    r2 = 1 - mse / r["v"] if r["v"] else None
    return mse, math.sqrt(mse), float(r["mae"]), r2


def epsilon_svr_line(train: DataFrame, x: str, y: str, epsilon: float, rounds: int = 60,
                     reg: float = 1e-4, smoothing: float = 0.02) -> tuple[float, float]:
    """Linear epsilon-insensitive regression: (slope, intercept) in original units.

    Errors within ``epsilon`` cost nothing, larger ones their excess, with the corner rounded off over a
    width. Newton steps minimise the mean cost (x standardised) for a wide corner first, then for narrower
    ones down to ``smoothing``. Each round takes one aggregation for slope and curvature and one that tries
    all step lengths. Raises RuntimeError if the fit hasn't settled after ``rounds`` rounds.
    """
    m = train.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s"), F.avg(y).alias("my"), F.stddev_pop(y).alias("sy")).first()
    if m["m"] is None:
        raise ValueError("no rows to fit a line to")
    sx = m["s"] or 1.0
    data = cut_lineage(train.select(((F.col(x) - m["m"]) / sx).alias("z"), F.col(y).cast("double").alias("t")))
    w, b, width = 0.0, float(m["my"]), max(float(m["sy"]), smoothing)

    def excess(w: float, b: float) -> tuple[Column, Column]:
        error = F.lit(w) * F.col("z") + F.lit(b) - F.col("t")
        return F.signum(error), F.greatest(F.abs(error) - epsilon, F.lit(0.0))

    for _ in range(rounds):
        sign, over = excess(w, b)
        pull, bend = sign * F.least(over / width, F.lit(1.0)), F.when((over > 0) & (over < width), 1 / width).otherwise(0.0)
        g = data.agg(F.avg(pull * F.col("z")), F.avg(pull), F.avg(bend * F.col("z") * F.col("z")), F.avg(bend * F.col("z")), F.avg(bend)).first()
        slope = np.array([g[0] + reg * w, g[1]])
        if np.abs(slope).max() < 1e-7:
            if width <= smoothing:
                return w / sx, b - w * m["m"] / sx
            width = max(width / 8, smoothing)
            continue
        # where no error lies in a corner the cost is flat; the added curvature keeps such a step short
        curve = np.array([[g[2] + reg, g[3]], [g[3], g[4]]]) + np.eye(2) * (0.01 * np.abs(slope).max() / width)
        step = -np.linalg.solve(curve, slope)
        tries = [0.0] + [2.0**-i for i in range(-3, 20)]
        costs = []
        for length in tries:
            _, over = excess(w + length * step[0], b + length * step[1])
            costs.append(F.avg(F.when(over < width, over * over / (2 * width)).otherwise(over - width / 2)) + reg / 2 * (w + length * step[0])**2)
        best = tries[int(np.argmin(list(data.agg(*costs).first())))]
        w, b = float(w + best * step[0]), float(b + best * step[1])
    raise RuntimeError(f"the regression has not settled after {rounds} rounds")


def air_nonlinear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial (degrees 2 to 6), tree (depths 1, 3, 10) and epsilon-insensitive linear fits of
    NO2 on NO, trained on even hours and compared by test error on odd hours."""
    from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
    train, test = _fit_rows(spark, data_dir)
    train, test = cut_lineage(train), cut_lineage(test)
    lo_hi = train.agg(F.min("no"), F.max("no")).first()
    lo, hi = lo_hi[0], lo_hi[1]
    span = (hi - lo) or 1.0

    def feats(df):
        scaled = df.withColumn("u", (F.col("no") - F.lit(lo)) / F.lit(span))
        return VectorAssembler(inputCols=["u"], outputCol="x").transform(scaled)

    tr, te = feats(train), feats(test)
    rows = []
    for deg in range(2, 7):
        pe = PolynomialExpansion(degree=deg, inputCol="x", outputCol="px")
        model = LinearRegression(featuresCol="px", labelCol="no2", solver="normal", regParam=0.0).fit(pe.transform(tr))
        rows.append((f"poly_{deg}", *regression_errors(model.transform(pe.transform(te)))))
    for depth in (1, 3, 10):
        model = DecisionTreeRegressor(featuresCol="x", labelCol="no2", maxDepth=depth, seed=42).fit(tr)
        rows.append((f"tree_{depth}", *regression_errors(model.transform(te))))
    slope, intercept = epsilon_svr_line(train, "no", "no2", 1.0)
    rows.append(("svr", *regression_errors(test.withColumn("prediction", F.lit(intercept) + F.lit(slope) * F.col("no")))))
    return spark.createDataFrame(rows, "model string, mse double, rmse double, mae double, r2 double")


ROBUST_TARGETS = [0.25, 0.5, 0.75]


def air_robust_fit(spark: SparkSession, data_dir: str, trials: int = 200, seed: int = 42) -> DataFrame:
    """Consensus-sampling line of NO2 on NO that ignores gross outliers.

    Candidate lines come from disjoint pairs of rows in a hashed order (2 x trials rows, model
    sized). For each target inlier share p the candidate whose p-quantile of absolute residuals
    is smallest wins (all candidates are scored in one pass with mergeable quantile summaries);
    that quantile is the tuned threshold, and the line is refitted by least squares on the rows
    within it. Also reports the plain least-squares line for comparison.
    """
    s = hourly_series(spark, data_dir).where(F.col("no").isNotNull() & F.col("no2").isNotNull()).select(
        "station", "reading_ts", "no", "no2")
    s = cut_lineage(s)
    n = s.count()
    picks = (s.withColumn("_h", F.xxhash64(F.lit(seed), "station", "reading_ts"))
             .orderBy("_h", "station", "reading_ts").limit(2 * trials).collect())
    cands = []
    for i in range(0, len(picks) - 1, 2):
        (x1, y1), (x2, y2) = (picks[i]["no"], picks[i]["no2"]), (picks[i + 1]["no"], picks[i + 1]["no2"])
        if x1 != x2:
            slope = (y2 - y1) / (x2 - x1)
            cands.append((len(cands), slope, y1 - slope * x1))
    ols = s.agg(F.regr_slope("no2", "no").alias("b"), F.regr_intercept("no2", "no").alias("a")).first()
    out = []
    if cands:
        lines = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(b).alias("b"), F.lit(a).alias("a")) for c, b, a in cands])
        res = s.select("no", "no2", F.inline(lines)).withColumn("r", F.abs(F.col("no2") - F.col("a") - F.col("b") * F.col("no")))
        qs = res.groupBy("c").agg(F.percentile_approx("r", ROBUST_TARGETS, 10000).alias("q")).collect()
        for i, p in enumerate(ROBUST_TARGETS):
            best_c, thr = min(((r["c"], r["q"][i]) for r in qs), key=lambda t: (t[1], t[0]))
            _, b, a = cands[best_c]
            inl = s.where(F.abs(F.col("no2") - F.lit(a) - F.lit(b) * F.col("no")) <= F.lit(thr))
            fit = inl.agg(F.count(F.lit(1)).alias("k"), F.regr_slope("no2", "no").alias("b"),
                          F.regr_intercept("no2", "no").alias("a")).first()
            out.append((p, float(thr), int(fit["k"]), fit["k"] / n, fit["b"], fit["a"], len(cands)))
    out.append((None, None, n, 1.0, ols["b"], ols["a"], 0))
    return spark.createDataFrame(out, "target_share double, threshold double, inliers bigint, inlier_share double, "
                                      "slope double, intercept double, candidates int")


def air_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most isolated 1% of hourly NO2 readings per station by an isolation forest on
    (hour of year, NO2): label -1 for flagged readings, 1 otherwise."""
    s = hourly_series(spark, data_dir).where(F.col("no2").isNotNull())
    hour = (F.dayofyear("reading_ts") - 1) * 24 + F.hour("reading_ts")
    feats = s.select("station", "reading_ts", "no2", hour.cast("double").alias("hour_of_year"))
    flagged = isolation_flags(feats, "station", "reading_ts", ["hour_of_year", "no2"])
    return flagged.select("station", "reading_ts", "no2", "label")


AIR_DENSITY_CURVE_SQL = f"""
WITH c AS (SELECT no2 AS v FROM {_CLEAN} WHERE no2 IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS a, max(v) AS b FROM c),
g AS (SELECT CAST(i AS INT) AS i, a + i * (b - a) / 199 AS x, n, sd * pow(n, -0.2) AS h FROM s, range(200) t(i))
SELECT g.i, g.x, sum(exp(-0.5 * ((g.x - c.v) / g.h) ^ 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, c GROUP BY g.i, g.x, g.n, g.h
"""

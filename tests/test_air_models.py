"""Laws of the air-quality anomaly flags, checked with pandas on the same readings."""

from __future__ import annotations

import contextlib
import io
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from loomframe.operators.anomaly import grow_tree, isolation_flags, path_lengths
from loomframe.plans import air


def test_anomaly_flags_laws(spark, sf_small):
    rows = pd.DataFrame([r.asDict() for r in air.air_anomaly_flags(spark, sf_small).collect()])
    series = pd.DataFrame([r.asDict() for r in air.hourly_series(spark, sf_small).where("no2 IS NOT NULL").collect()])
    assert len(rows) == len(series)
    assert not rows.duplicated(["station", "reading_ts"]).any()
    for station, g in rows.groupby("station"):
        flagged = (g.label == -1).sum()
        assert abs(flagged - 0.01 * len(g)) <= 1
    med = rows.groupby("station").no2.transform("median")
    gross = rows[rows.no2 > med + 150]
    if len(gross):
        assert (gross.label == -1).mean() >= 0.6


def test_scores_do_not_depend_on_the_slices(spark):
    rows = spark.range(3000).selectExpr("id % 2 as place", "id", "cast(pmod(xxhash64(id), 100) + if(id in (7, 8), 900, 0) as double) as value")
    whole, sliced = (isolation_flags(rows, "place", "id", ["value"], trees=20, slice_rows=n).select("id", "score", "label").collect() for n in (10_000, 400))
    assert sorted(whole) == sorted(sliced) and len(whole) == 3000
    flagged = {r.id for r in whole if r.label == -1}
    assert len(flagged) == 30 and {7, 8} <= flagged


def test_path_lengths_follow_each_row_down():
    nodes = pd.DataFrame(grow_tree(np.array([[1.0], [2.0], [3.0], [50.0]]), np.random.default_rng(1), 8), columns=["node", "feature", "split", "left", "right", "size"])
    x = np.array([[0.0], [2.5], [60.0]])
    expected = []
    for value in x[:, 0]:
        at, depth = 0, 0
        while nodes.feature[at] >= 0:
            at, depth = (nodes.left if value < nodes.split[at] else nodes.right)[at], depth + 1
        expected.append(depth)  # every leaf holds one point
    assert path_lengths(x, nodes).tolist() == expected


def test_support_vector_line_is_optimal(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 50, 40).round(1)
    y = 3 + 0.8 * x + rng.normal(0, 2, 40) + np.where(np.arange(40) % 9 == 0, 60, 0)
    rows = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    slope, intercept = air.epsilon_svr_line(rows, "x", "y", 1.0, reg=0.0)

    def cost(a, b):
        return np.maximum(np.abs(y - a * x - b) - 1.0, 0).mean()

    # without rounded corners, some best line passes two points at a distance of exactly epsilon
    best = min(cost(a, y[i] + s - a * x[i]) for i, j in itertools.combinations(range(40), 2) if x[i] != x[j]
               for s in (-1, 1) for t in (-1, 1) for a in [(y[j] + t - y[i] - s) / (x[j] - x[i])])
    assert best - 1e-9 <= cost(slope, intercept) <= best + 0.02
    with pytest.raises(RuntimeError, match="not settled"):
        air.epsilon_svr_line(rows, "x", "y", 1.0, rounds=2)


def test_nonlinear_fits_laws(spark, sf_small):
    fits = {r.model: r for r in air.air_nonlinear_fits(spark, sf_small).collect()}
    assert set(fits) == {f"poly_{d}" for d in range(2, 7)} | {"tree_1", "tree_3", "tree_10", "svr"}
    rows = pd.DataFrame([(r.reading_ts.hour % 2, r.no, r.no2) for r in air.hourly_series(spark, sf_small).where("no IS NOT NULL AND no2 IS NOT NULL").collect()], columns=["odd", "no", "no2"])
    train, test = rows[rows.odd == 0], rows[rows.odd == 1]
    for degree in range(1, 7):
        errors = np.polyval(np.polyfit(train.no, train.no2, degree), test.no) - test.no2
        if degree == 1:
            assert fits["poly_2"].mse <= 1.05 * (errors**2).mean()
        else:
            assert np.isclose(fits[f"poly_{degree}"].mse, (errors**2).mean(), rtol=1e-4)
            assert np.isclose(fits[f"poly_{degree}"].mae, errors.abs().mean(), rtol=1e-4)
    for r in fits.values():
        assert np.isclose(r.rmse, r.mse**0.5) and np.isclose(r.r2, 1 - r.mse / test.no2.var(ddof=0))
    assert fits["tree_3"].mse <= fits["tree_1"].mse


def test_line_raster_counts_each_segment_once_a_pixel(spark, sf_small):
    """Pixels are only counted: grouping them by segment would need memory for every pixel of every line."""
    found = air.air_line_raster(spark, sf_small, 60, 40)
    series = pd.DataFrame([r.asDict() for r in air.hourly_series(spark, sf_small).select("station", "reading_ts", "no", "no2").collect()])
    lines = series.melt(["station", "reading_ts"], ["no", "no2"], "series", "y").dropna(subset="y").sort_values("reading_ts")
    t = (lines.reading_ts - lines.reading_ts.min()).dt.total_seconds()
    lines["x"], lines["y"] = t / t.max() * 59, (lines.y - lines.y.min()) / (lines.y.max() - lines.y.min()) * 39
    total = 0
    for _, g in lines.groupby(["station", "series"]):
        for x, y, x1, y1 in zip(g.x, g.y, g.x[1:], g.y[1:], strict=False):
            steps = max(math.ceil(abs(x1 - x)), math.ceil(abs(y1 - y)), 1)
            total += len({(math.floor(x + (x1 - x) * i / steps + 0.5), math.floor(y + (y1 - y) * i / steps + 0.5)) for i in range(steps + 1)})
    assert abs(sum(r.segments for r in found.collect()) - total) <= total // 1000  # a sum may round to the other side
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain()
    assert not [line for line in plan.getvalue().splitlines() if "Aggregate" in line and "px#" in line and "station#" in line]

"""Laws of the rental sampling and clustering jobs, checked with pandas on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from loomframe.plans import rentals


def _distinct(sf):
    return pd.read_parquet(f"{sf}/rental_listings.parquet").drop_duplicates("listing_id")


def test_weighted_resample_laws(spark, sf_small):
    d = _distinct(sf_small)
    w = d.set_index("listing_id").number_of_reviews + 1
    n, total = len(d), float(w.sum())
    got = {r.listing_id: r.copies for r in rentals.weighted_resample(spark, sf_small).collect()}
    assert sum(got.values()) == n
    assert all(c >= 1 for c in got.values()) and set(got) <= set(d.listing_id)
    for lid, wi in w.items():
        p = wi / total
        if n * p >= 5:
            assert abs(got.get(lid, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_listing_kmeans_laws(spark, sf_small):
    d = _distinct(sf_small).dropna(subset=["price"])
    cols = ["latitude", "longitude", "price"]
    z = (d[cols] - d[cols].mean()) / d[cols].std()
    z["listing_id"] = d.listing_id.values
    got = pd.DataFrame([r.asDict() for r in rentals.listing_kmeans(spark, sf_small).collect()])
    m = z.merge(got, on="listing_id")
    assert len(m) == len(d) and m.cluster.nunique() == 3
    centres = m.groupby("cluster")[cols].mean()
    dist = np.stack([((m[cols] - centres.loc[c]) ** 2).sum(axis=1) for c in centres.index], axis=1)
    own = dist[np.arange(len(m)), m.cluster.map({c: i for i, c in enumerate(centres.index)}).to_numpy()]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert math.isclose(float(own.sum()), float(m.inertia.iloc[0]), rel_tol=1e-6)


def _dbscan_reference(d, eps=0.002, min_samples=10):
    ids = d.listing_id.to_numpy()
    xy = d[["latitude", "longitude"]].to_numpy()
    dist = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    near = dist <= eps
    core = near.sum(axis=1) >= min_samples
    label = {}
    for i in np.argsort(ids):
        if not core[i] or i in label:
            continue
        stack, label[i] = [i], i
        while stack:
            j = stack.pop()
            for k in np.nonzero(near[j] & core)[0]:
                if k not in label:
                    label[k] = i
                    stack.append(k)
    for i in range(len(ids)):
        if not core[i]:
            cand = [k for k in np.nonzero(near[i] & core)[0]]
            if cand:
                best = min(cand, key=lambda k: (dist[i, k], ids[k]))
                label[i] = label[best]
    groups = {}
    for i, root in label.items():
        groups.setdefault(root, []).append(ids[i])
    order = sorted(groups.values(), key=min)
    out = {}
    for c, members in enumerate(order):
        for m in members:
            out[m] = (c, len(members))
    noise = [x for x in ids if x not in out]
    for x in noise:
        out[x] = (-1, len(noise))
    return out


def test_density_clusters_match_brute_force(spark, sf_small):
    d = _distinct(sf_small)
    exp = _dbscan_reference(d)
    got = {r.listing_id: (r.cluster, r.size) for r in rentals.listing_density_clusters(spark, sf_small).collect()}
    assert got == exp

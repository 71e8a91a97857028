"""Penguin jobs against NumPy / pandas brute force on the same generated survey."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from loomframe.plans import penguins as P

MEASURES = P.MEASURES


@pytest.fixture(scope="module")
def raw(sf_small):
    return pd.read_parquet(f"{sf_small}/penguin_samples.parquet")


@pytest.fixture(scope="module")
def clean(raw):
    df = raw.copy()
    for c in P.TEXT_COLUMNS:
        df[c] = df[c].where(~df[c].isin(["", "NA", "null"]), None)
    df = df.dropna(subset=["sample_id"] + P.TEXT_COLUMNS)
    for m in MEASURES:
        df[m] = pd.to_numeric(df[m].str.strip(), errors="coerce")
    return df.dropna(subset=MEASURES)


def test_clean_profile_counts(spark, sf_small, raw, clean):
    got = {r.species: (r.raw, r.clean) for r in P.penguin_clean_profile(spark, sf_small).collect()}
    exp = {s: (int((raw.species == s).sum()), int((clean.species == s).sum())) for s in raw.species.unique()}
    assert got == exp


def test_validate_records(spark, sf_small, raw):
    dom = {"species": P.SPECIES, "island": P.ISLANDS, "sex": P.SEXES}
    exp = {}
    for r in raw.itertuples():
        probs = []
        for c in P.TEXT_COLUMNS:
            v = getattr(r, c)
            if v is None or v in ("", "NA"):
                probs.append(f"missing:{c}")
            elif c in dom:
                if v not in dom[c]:
                    probs.append(f"domain:{c}")
            else:
                x = pd.to_numeric(v.strip(), errors="coerce")
                if pd.isna(x) or x <= 0:
                    probs.append(f"domain:{c}")
        exp[r.sample_id] = probs
    got = {r.sample_id: list(r.problems) for r in P.penguin_validate_records(spark, sf_small).collect()}
    assert got == exp


def test_gaussian_bayes(spark, sf_small, clean):
    train, test = clean[clean.sample_id % 5 != 0], clean[clean.sample_id % 5 == 0]
    stats = train.groupby("species")[MEASURES].agg(["mean", "std"])
    exp = {}
    for r in test.itertuples():
        best = None
        for sp in sorted(stats.index):
            sc = sum(-math.log(stats.loc[sp, (m, "std")]) - 0.5 * math.log(2 * math.pi)
                     - (getattr(r, m) - stats.loc[sp, (m, "mean")]) ** 2 / (2 * stats.loc[sp, (m, "std")] ** 2)
                     for m in MEASURES)
            if best is None or sc > best[0]:
                best = (sc, sp)
        exp[r.sample_id] = best[1]
    got = {r.sample_id: r.predicted for r in P.penguin_gaussian_bayes(spark, sf_small).collect()}
    assert got == exp


def test_knn_matches_brute_force(spark, sf_small, clean):
    train, test = clean[clean.sample_id % 5 != 0], clean[clean.sample_id % 5 == 0]
    mu, sd = train[MEASURES].mean(), train[MEASURES].std()
    zt, zs = ((train[MEASURES] - mu) / sd).to_numpy(), ((test[MEASURES] - mu) / sd).to_numpy()
    ids, labels = train.sample_id.to_numpy(), train.species.to_numpy()
    exp = {}
    for sid, z in zip(test.sample_id, zs):
        d = np.sqrt(((zt - z) ** 2).sum(axis=1))
        order = sorted(range(len(d)), key=lambda i: (d[i], ids[i]))[:5]
        votes = {}
        for rank, i in enumerate(order):
            c, first = votes.get(labels[i], (0, rank))
            votes[labels[i]] = (c + 1, first)
        exp[sid] = min(votes, key=lambda s: (-votes[s][0], votes[s][1]))
    got = {r.sample_id: r.predicted for r in P.penguin_knn(spark, sf_small).collect()}
    assert got == exp


def test_information_gain(spark, sf_small, clean):
    def h(s):
        p = s.value_counts(normalize=True)
        return float(-(p * np.log2(p)).sum())
    got = {r.feature: (r.values, r.gain) for r in P.penguin_information_gain(spark, sf_small).collect()}
    for f in ("island", "sex"):
        cond = sum(len(g) / len(clean) * h(g.species) for _, g in clean.groupby(f))
        assert got[f][0] == clean[f].nunique()
        assert got[f][1] == pytest.approx(h(clean.species) - cond)


def test_pca_matches_numpy(spark, sf_small, clean):
    z = ((clean[MEASURES] - clean[MEASURES].mean()) / clean[MEASURES].std()).to_numpy()
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T)))[::-1]
    rows = sorted(P.penguin_pca(spark, sf_small).collect(), key=lambda r: r.component)
    assert [r.eigenvalue for r in rows] == pytest.approx(list(vals))
    assert sum(r.explained_ratio for r in rows) == pytest.approx(1.0)
    for r in rows:
        v = np.array(r.loadings)
        assert v[np.argmax(np.abs(v))] > 0


def test_train_evaluate_laws(spark, sf_small, clean):
    rows = {r.model: r for r in P.penguin_train_evaluate(spark, sf_small).collect()}
    assert set(rows) == {"logistic", "forest"}
    for r in rows.values():
        assert r.n_train + r.n_test == len(clean)
        assert r.accuracy >= 0.9
    assert rows["forest"].top_feature in P.TEXT_COLUMNS


def test_score_batch_laws(spark, sf_small, raw, clean):
    rows = P.penguin_score_batch(spark, sf_small).collect()
    assert len(rows) == len(raw)
    truth = dict(zip(clean.sample_id, clean.species))
    scored = [r for r in rows if r.reason is None]
    assert {r.sample_id for r in scored} == set(truth)
    assert all(1 / 3 <= r.probability <= 1 for r in scored)
    assert sum(r.predicted_species == truth[r.sample_id] for r in scored) / len(scored) >= 0.9
    assert all(r.predicted_species is None and r.reason == "incomplete" for r in rows if r.sample_id not in truth)

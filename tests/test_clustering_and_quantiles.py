"""K-means quality against NumPy k-means++ runs, and exact quantiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.functions.stats import exact_quantiles
from basketlens.operators import kmeans, segments


def _numpy_kmeans(x, k, rng, iters=300):
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(axis=2), axis=1)
        centers.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(centers)
    for _ in range(iters):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    lab = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
    return float(((x - c[lab]) ** 2).sum())


def _points(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                 "household_key bigint, features array<double>")


def test_kmeans_recovers_planted_clusters_and_meets_cost(spark):
    rng = np.random.default_rng(1)
    centers = np.array([[0, 0, 0], [8, 0, 0], [0, 8, 0], [0, 0, 8]], dtype=float)
    x = np.concatenate([c + rng.normal(0, 0.5, size=(50, 3)) for c in centers])
    fit = segments.household_clusters(_points(spark, x), k=4, starts=10)
    labels = {r["household_key"]: r["CLUSTER"] for r in fit.labels.collect()}
    for block in range(4):
        assert len({labels[i] for i in range(block * 50, block * 50 + 50)}) == 1
    assert len(set(labels.values())) == 4
    best = min(_numpy_kmeans(x, 4, np.random.default_rng(s)) for s in range(10))
    assert fit.cost <= best * 1.01
    cost = segments.clustering_cost(_points(spark, x), fit.labels).first()["inertia"]
    assert cost == pytest.approx(fit.cost, rel=1e-6)


def test_select_k_picks_planted_count(spark):
    rng = np.random.default_rng(2)
    centers = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    x = np.concatenate([c + rng.normal(0, 0.4, size=(30, 2)) for c in centers])
    table, fits = segments.select_k(_points(spark, x), starts=4)
    rows = {r["k"]: r for r in table.collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]
    assert [k for k, r in rows.items() if r["chosen"]] == [3]


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    rng = np.random.default_rng(9)
    rows = [("big", float(v)) for v in rng.lognormal(0, 1, 20000)]
    rows += [("small", float(v)) for v in [3.0, 1.0, 2.0, 2.0]]
    rows += [("one", 7.0), ("nulls", None), ("nulls", 4.0)]
    rows += [("ties", float(v)) for v in rng.integers(0, 5, 5000)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: (r["q1"], r["q2"], r["q3"])
           for r in exact_quantiles(df, ["g"], "x", probs, ["q1", "q2", "q3"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        want = np.quantile(vals, probs)
        assert got[g] == pytest.approx(tuple(want), rel=1e-12, abs=1e-12), g


def test_exact_quantiles_without_keys(spark):
    rng = np.random.default_rng(4)
    vals = rng.normal(size=3001)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    row = exact_quantiles(df, [], "x", [0.5], ["m"]).first()
    assert row["m"] == pytest.approx(float(np.median(vals)), rel=1e-12)


def test_exact_quantiles_take_several_passes(spark):
    rng = np.random.default_rng(12)
    vals = np.concatenate([rng.normal(size=30000), np.full(5000, 0.25), [1e12, -1e300]])  # far values make the first parts wide
    rows = [("hot", float(v)) for v in vals] + [("cold", float(v)) for v in rng.normal(size=50)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.1, 0.5, 0.9]
    got = {r["g"]: (r["a"], r["b"], r["c"])
           for r in exact_quantiles(df, ["g"], "x", probs, ["a", "b", "c"]).collect()}
    for g in ("hot", "cold"):
        want = np.quantile(np.array([v for gg, v in rows if gg == g]), probs)
        assert got[g] == pytest.approx(tuple(want), rel=1e-12, abs=1e-12), g


def test_exact_quantiles_with_infinite_values(spark):
    df = spark.createDataFrame([(v,) for v in (float("-inf"), 1.0, 2.0, 4.0, float("inf"))], "x double")
    assert tuple(exact_quantiles(df, [], "x", [0.0, 0.375, 0.5, 1.0]).first()) == (float("-inf"), 1.5, 2.0, float("inf"))
    parts = exact_quantiles(df.where("x < 0"), [], "x", [0.5])
    assert parts.first()[0] == float("-inf") and exact_quantiles(df.limit(0), [], "x", [0.5]).collect() == []


def test_clusters_sit_at_nearest_member_mean(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(c, 1.0, size=(40, 2)) for c in ([0, 0], [3, 0], [0, 3], [3, 3])])
    fit = segments.household_clusters(_points(spark, x), k=4, starts=5)
    labels = np.array([r["CLUSTER"] for r in fit.labels.orderBy("household_key").collect()])
    means = np.array([x[labels == j].mean(axis=0) for j in sorted(set(labels))])
    nearest = ((x[:, None, :] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    remap = {j: i for i, j in enumerate(sorted(set(labels)))}
    assert (nearest == np.array([remap[v] for v in labels])).all()


def _numpy_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouettes_match_numpy(spark):
    rng = np.random.default_rng(21)
    x = np.concatenate([rng.normal(c, 0.7, size=(23, 3)) for c in ([0, 0, 0], [3, 0, 1], [0, 3, 2])])
    first = np.repeat([0, 1, 2], 23)
    second = (np.arange(len(x)) % 2).astype(int)
    labels = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(first, second))],
                                   "household_key bigint, g1 int, g2 int")
    got = {r["labeling"]: r["silhouette"]
           for r in segments.silhouettes(_points(spark, x), labels, ["g1", "g2"]).collect()}
    assert got["g1"] == pytest.approx(_numpy_silhouette(x, first), abs=1e-9)
    assert got["g2"] == pytest.approx(_numpy_silhouette(x, second), abs=1e-9)


def test_silhouettes_of_more_households_than_cells_stay_close(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.standard_t(3, size=(1500, 8)) + c for c in (0.0, 2.0)])
    x[:40] = x[0]  # equal households
    halves = np.repeat([0, 1], 1500)
    lone = np.where(np.arange(3000) == 7, 4, halves)
    labels = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(halves, lone))],
                                   "household_key bigint, halves int, lone int")
    got = {r["labeling"]: r["silhouette"]
           for r in segments.silhouettes(_points(spark, x), labels, ["halves", "lone"], cells=1000).collect()}
    assert got["halves"] == pytest.approx(_numpy_silhouette(x, halves), abs=1e-3)
    assert got["lone"] == pytest.approx(_numpy_silhouette(x, lone), abs=1e-3)


def test_tasks_add_up_before_the_driver_sees_them(spark):
    points = spark.range(1000).selectExpr("id AS household_key", "array(double(id), 1.0) AS features")
    centers = {0: np.array([[0.0, 1.0], [900.0, 1.0]]), 1: np.array([[0.0, 1.0], [500.0, 1.0], [1000.0, 1.0]])}
    for tasks in (1, 40):
        sums = {(r.run, r.cluster): r.sums for r in kmeans.cluster_sums(points.repartition(tasks), centers).collect()}
        assert sorted(sums) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]
        assert sums[0, 0] == [451, sum(n * n for n in range(451)), sum(range(451)), 451]
        assert sum(s[0] for (run, _), s in sums.items() if run == 1) == 1000

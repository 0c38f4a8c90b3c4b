"""Many k-means runs at once: k-means++ seeding and Lloyd iterations over one shared scan.

Choosing k compares several cluster counts, each with several seeded starts.
Fitting them one after another costs one Spark job per start and iteration;
here every pass over the households serves all runs together.  Each task
reduces its rows to per-run, per-cluster sums (a few hundred numbers), and the
executors add these up.  The driver gets one row per run and cluster, however
many tasks and households there are.

Seeding is k-means++: every new center is drawn with probability
proportional to the squared distance to the nearest chosen center, using a
weighted reservoir key per row.  The random number of a row comes from a hash
of its household key, so a retried task draws the same numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def _uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1] from 64-bit keys (SplitMix64 finalizer)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) ^ np.uint64(salt & 0xFFFFFFFFFFFFFFFF)
        x = x + _GOLDEN
        x = (x ^ (x >> np.uint64(30))) * _MIX1
        x = (x ^ (x >> np.uint64(27))) * _MIX2
        x = x ^ (x >> np.uint64(31))
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def _salt(seed: int, run: int, step: int) -> int:
    return (seed * 1_000_003 + run * 7919 + step * 104_729 + 12345) * 2654435761


def _features(pdf: pd.DataFrame, dims: int) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, dims))
    return np.stack([np.asarray(v, dtype=float) for v in pdf["features"].to_numpy()])


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d = (x * x).sum(axis=1)[:, None] - 2.0 * x @ c.T + (c * c).sum(axis=1)[None, :]
    return np.maximum(d, 0.0)


class Run:
    """One k-means run: its cluster count, seed offset and centroids."""

    def __init__(self, run_id: int, k: int, start: int):
        self.run_id, self.k, self.start = run_id, k, start
        self.centers: list[np.ndarray] = []
        self.cost = math.inf
        self.done = False


def _seed_round(points: DataFrame, runs: list[Run], step: int, seed: int, dims: int) -> None:
    """Choose center number ``step`` for every run that still needs one."""
    need = [r for r in runs if len(r.centers) == step and r.k > step]
    if not need:
        return
    chosen = {r.run_id: (np.array(r.centers) if r.centers else None) for r in need}
    salts = {r.run_id: _salt(seed, r.start * 100 + r.k, step) for r in need}

    def pick(batches):
        best = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _features(pdf, dims)
            keys = pdf["household_key"].to_numpy().astype(np.int64).view(np.uint64)
            for run_id, centers in chosen.items():
                u = _uniform(keys, salts[run_id])
                if centers is None:
                    score = np.log(u)
                else:
                    w = _sq_dist(x, centers).min(axis=1) + 1e-300
                    score = np.log(u) / w
                i = int(np.argmax(score))
                if run_id not in best or score[i] > best[run_id][0]:
                    best[run_id] = (float(score[i]), x[i].tolist())
        yield pd.DataFrame([(run_id, *b) for run_id, b in best.items()], columns=["run", "score", "point"])

    # One candidate per task and run; the best score per run wins.
    candidates = points.mapInPandas(pick, "run int, score double, point array<double>")
    best = candidates.groupBy("run").agg(F.max(F.struct("score", "point"))["point"].alias("point")).collect()
    by_run = {r.run: np.asarray(r.point, dtype=float) for r in best}
    for r in need:
        if r.run_id in by_run:
            r.centers.append(by_run[r.run_id])


def cluster_sums(points: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """One row per run and non-empty cluster: members, cost (squared distances) and feature sums, in one array.

    ``centers`` holds the centers of each run.  A task adds up its own rows;
    the sums of all tasks are then added in the order of the tasks, so that a
    repeated pass gives the same result to the last digit.
    """
    dims = len(next(iter(centers.values()))[0])

    def partial(batches):
        totals = {run_id: np.zeros((len(c), 2 + dims)) for run_id, c in centers.items()}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _features(pdf, dims)
            for run_id, c in centers.items():
                d = _sq_dist(x, c)
                lab = d.argmin(axis=1)
                best = d[np.arange(len(x)), lab]
                np.add.at(totals[run_id], lab, np.column_stack((np.ones(len(x)), best, x)))
        task = TaskContext.get().partitionId()
        rows = [(run_id, j, task, row.tolist()) for run_id, t in totals.items() for j, row in enumerate(t) if row[0]]
        yield pd.DataFrame(rows, columns=["run", "cluster", "task", "sums"])

    parts = points.mapInPandas(partial, "run int, cluster int, task int, sums array<double>")
    in_order = F.sort_array(F.collect_list(F.struct("task", "sums")))
    added = F.aggregate(in_order, F.array_repeat(F.lit(0.0), 2 + dims), lambda total, part: F.zip_with(total, part["sums"], lambda a, b: a + b))
    return parts.groupBy("run", "cluster").agg(added.alias("sums"))


def _lloyd_pass(points: DataFrame, runs: list[Run]) -> dict[int, dict]:
    """One assignment pass: per run and cluster the member count and feature sums, plus cost."""
    result: dict[int, dict] = {}
    for row in sorted(cluster_sums(points, {r.run_id: np.array(r.centers) for r in runs}).collect()):
        entry = result.setdefault(row.run, {"cost": 0.0, "n": {}, "sum": {}})
        members, cost, *sums = row.sums
        entry["cost"] += cost
        entry["n"][row.cluster] = int(members)
        entry["sum"][row.cluster] = np.array(sums)
    return result


def fit_many(points: DataFrame, ks: list[int], starts: int, seed: int = 42,
             max_iter: int = 300, tol: float = 1e-4) -> list[Run]:
    """Fit ``starts`` seeded k-means++ runs for every k in ``ks`` on one shared scan per pass.

    ``points`` has ``household_key`` and ``features`` (array of doubles of one
    length).  Returns every run with its final centroids and cost (sum of
    squared distances to the nearest centroid).  A run has converged when the
    squared shifts of its centroids add up to at most ``tol`` times the mean
    per-feature variance of the points; a run that needs more than ``max_iter``
    passes is an error.
    """
    first = points.select(F.size("features").alias("d")).first()
    if first is None:
        return []
    dims = int(first["d"])
    spread = points.select(F.posexplode("features").alias("dim", "x")).groupBy("dim").agg(
        F.var_pop("x").alias("v")).agg(F.avg("v")).first()[0]
    threshold = tol * float(spread or 0.0)
    runs = [Run(i, k, s) for i, (k, s) in enumerate((k, s) for k in ks for s in range(starts))]
    # Every pass rescans the points; keep them in executor memory (spilling to disk) meanwhile.
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    for step in range(max(ks)):
        _seed_round(points, runs, step, seed, dims)
    for run in runs:
        if len(run.centers) < run.k:
            # Fewer distinct points than clusters: repeat the last center.
            while len(run.centers) < run.k:
                run.centers.append(run.centers[-1])
    for _ in range(max_iter):
        active = [r for r in runs if not r.done]
        if not active:
            break
        stats = _lloyd_pass(points, active)
        for r in active:
            s = stats.get(r.run_id)
            if s is None:
                r.done = True
                continue
            shift = 0.0
            new_centers = []
            for j, old in enumerate(r.centers):
                n = s["n"].get(j, 0)
                new = s["sum"][j] / n if n > 0 else old
                shift += float(((new - old) ** 2).sum())
                new_centers.append(new)
            r.centers = new_centers
            if shift <= threshold:
                r.done = True
    if not all(r.done for r in runs):
        points.unpersist()
        raise RuntimeError(f"k-means did not converge within {max_iter} passes; raise max_iter or tol")
    final = _lloyd_pass(points, runs)
    for r in runs:
        r.cost = final.get(r.run_id, {"cost": math.inf})["cost"]
    points.unpersist()
    return runs


def best_runs(runs: list[Run]) -> dict[int, Run]:
    """Lowest-cost run per k (ties to the earlier start)."""
    best: dict[int, Run] = {}
    for r in runs:
        if r.k not in best or r.cost < best[r.k].cost:
            best[r.k] = r
    return best


def assign_clusters(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Label every household with its nearest centroid (ties to the lower label), JVM-side."""
    return points.select("household_key", _nearest(centers).alias("CLUSTER"))


def _nearest(centers: list[list[float]]) -> Column:
    """0-based index of the nearest center to ``features`` (ties to the lower index).

    Written as one SQL expression so that many centers cost one call to build.
    """
    dists = []
    for c in centers:
        terms = [f"POW(element_at(features, {i + 1}) - CAST('{float(v)!r}' AS DOUBLE), 2)" for i, v in enumerate(c)]
        dists.append(" + ".join(terms))
    arr = f"array({', '.join(dists)})"
    return F.expr(f"CAST(array_position({arr}, array_min({arr})) - 1 AS INT)")


def assign_many(points: DataFrame, centers_by_name: dict[str, list[list[float]]]) -> DataFrame:
    """One label column per named set of centers, all in one projection."""
    return points.select("household_key", *[_nearest(c).alias(name) for name, c in centers_by_name.items()])


def settle(points: DataFrame, runs: list[Run], max_iter: int = 10_000) -> list[Run]:
    """Continue Lloyd passes on ``runs`` until no centroid moves at all.

    The convergence tolerance of ``fit_many`` stops a run once its centroids
    barely move; the chosen runs are then carried to a fixed point, where
    every centroid is exactly the mean of its members and every point sits
    at its nearest centroid.  Costs are recomputed at the end.
    """
    if not runs:
        return runs
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    active = list(runs)
    for _ in range(max_iter):
        if not active:
            break
        stats = _lloyd_pass(points, active)
        moving = []
        for r in active:
            s = stats.get(r.run_id)
            if s is None:
                continue
            new_centers = [s["sum"][j] / s["n"][j] if s["n"].get(j, 0) > 0 else old
                           for j, old in enumerate(r.centers)]
            if any(not np.array_equal(a, b) for a, b in zip(new_centers, r.centers)):
                moving.append(r)
            r.centers = new_centers
        active = moving
    if active:
        points.unpersist()
        raise RuntimeError(f"centroids still moved after {max_iter} passes; raise max_iter")
    final = _lloyd_pass(points, runs)
    for r in runs:
        r.cost = final.get(r.run_id, {"cost": math.inf})["cost"]
    points.unpersist()
    return runs

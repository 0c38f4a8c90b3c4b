"""Ordinary least squares per group from sufficient statistics.

The heavy part, one pass over the panel, is a Spark aggregation: per group
the row count, the sums of every feature and of every product of two
features (intercept included), the sums with and of y, and each feature's
minimum and maximum.  Those few dozen numbers per group are all a regression
needs, so only one small row per group reaches Python, where a batch of
groups is solved in NumPy.

Rules of the fit:

* an all-zero feature gets coefficient 0 and a null p-value;
* when a feature is a non-zero constant no intercept is added (that feature
  plays its part);
* a rank-deficient design takes the minimum-norm solution;
* residual degrees of freedom are n minus the rank, p-values are two-sided t;
* R² is centred, adjusted R² = 1 − (1 − R²)(n − 1)/ν.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.stats import t_two_sided_pvalue

OLS_STATS = ["r_squared", "adj_r_squared", "n_observations"]


def ols_moments(df: DataFrame, keys: list[str], y: str, features: list[str]) -> DataFrame:
    """Sufficient statistics per group: n, Σx, Σxxᵀ (upper triangle), Σxy, Σy, Σy², min, max."""
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    yy = F.col(y).cast("double")
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(cols[i] * yy).alias(f"xy_{i}") for i in range(p)]
    aggs += [F.sum(yy * yy).alias("yy")]
    aggs += [F.min(F.col(f).cast("double")).alias(f"mn_{i + 1}") for i, f in enumerate(features)]
    aggs += [F.max(F.col(f).cast("double")).alias(f"mx_{i + 1}") for i, f in enumerate(features)]
    return df.groupBy(*keys).agg(*aggs)


def _solve_group(row, p: int, rank_tol: float = 1e-11):
    """Solve one group's regression from its moments; returns (coef, pvalues, r2, adj, n) or None."""
    n = int(row["n"])
    if n <= 0:
        return None
    m = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            m[i, j] = m[j, i] = row[f"xx_{i}_{j}"]
    b = np.array([row[f"xy_{i}"] for i in range(p)])
    yy = float(row["yy"])
    mins = np.array([row[f"mn_{i}"] for i in range(1, p)])
    maxs = np.array([row[f"mx_{i}"] for i in range(1, p)])
    zero = (mins == 0) & (maxs == 0)
    nonzero_const = (mins == maxs) & ~zero
    use_intercept = not nonzero_const.any()
    cols = ([0] if use_intercept else []) + [i + 1 for i in range(p - 1) if not zero[i]]
    coef = np.zeros(p)
    pval = np.full(p, np.nan)
    if not cols:
        return None
    mm = m[np.ix_(cols, cols)]
    bb = b[cols]
    d = np.sqrt(np.maximum(np.diag(mm), 0.0))
    d[d == 0] = 1.0
    scaled = mm / np.outer(d, d)
    evals, evecs = np.linalg.eigh(scaled)
    top = evals.max() if evals.size else 0.0
    rank = int((evals > rank_tol * max(top, 1e-300)).sum())
    if rank == len(cols):
        inv_scaled = (evecs / evals) @ evecs.T
        cov = inv_scaled / np.outer(d, d)
    else:
        # Minimum-norm solution of the design as given: truncated pseudo-inverse of XᵀX.
        ev, vec = np.linalg.eigh(mm)
        order = np.argsort(ev)[::-1][:rank]
        cov = (vec[:, order] / ev[order]) @ vec[:, order].T
    beta = cov @ bb
    sse = max(yy - 2.0 * beta @ bb + beta @ mm @ beta, 0.0)
    dof = n - rank
    sum_y = float(row["xy_0"])
    sst = yy - sum_y * sum_y / n
    sigma2 = sse / dof if dof > 0 else math.nan
    for idx, c in enumerate(cols):
        coef[c] = beta[idx]
        var = sigma2 * cov[idx, idx]
        if var > 0 and not math.isnan(var):
            pval[c] = t_two_sided_pvalue(beta[idx] / math.sqrt(var), dof)
        elif var == 0 and beta[idx] != 0 and dof > 0:
            pval[c] = 0.0
    r2 = 1.0 - sse / sst if sst > 0 else math.nan
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if dof > 0 and not math.isnan(r2) else math.nan
    return coef, pval, r2, adj, n


def grouped_ols(df: DataFrame, keys: list[str], y: str, features: list[str]) -> DataFrame:
    """Fit y on an intercept and ``features`` per group of ``keys``.

    Returns keys, ``coef_<feature>``, ``pvalue_<feature>``, ``intercept``,
    ``r_squared``, ``adj_r_squared`` and ``n_observations``; NaN results
    become null.
    """
    moments = ols_moments(df, keys, y, features)
    p = len(features) + 1
    key_fields = [f for f in moments.schema.fields if f.name in keys]
    out_fields = [f"{f.name} {f.dataType.simpleString()}" for f in key_fields]
    out_fields += ["intercept double"]
    out_fields += [f"coef_{f} double" for f in features]
    out_fields += [f"pvalue_{f} double" for f in features]
    out_fields += ["r_squared double", "adj_r_squared double", "n_observations bigint"]
    schema = ", ".join(out_fields)
    names = [s.split(" ")[0] for s in out_fields]

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                res = _solve_group(rec, p)
                if res is None:
                    continue
                coef, pval, r2, adj, n = res
                rows.append([rec[k] for k in keys] + [float(coef[0])] + [float(c) for c in coef[1:]]
                            + [float(v) for v in pval[1:]] + [r2, adj, n])
            yield pd.DataFrame(rows, columns=names)

    fitted = moments.mapInPandas(solve, schema)
    nan_to_null = [F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c)
                   if c.startswith(("pvalue_", "coef_", "r_squared", "adj_", "intercept")) else F.col(c)
                   for c in names]
    return fitted.select(*nan_to_null)

"""Grouped least squares against NumPy on raw rows, including degenerate designs."""

from __future__ import annotations

import math

import numpy as np

from basketlens.functions.stats import t_two_sided_pvalue
from basketlens.operators.regression import grouped_ols

FEATURES = ["a", "b", "z"]


def _rows(rng, group, n, z_zero=True, exact=False):
    out = []
    for i in range(n):
        a = rng.normal(1.5, 0.3)
        b = rng.uniform(0, 1)
        z = 0.0 if z_zero else rng.normal()
        y = 5 - 1.5 * a + (0.0 if exact else 0.7 * b + rng.normal(0, 0.1))
        out.append((group, float(a), float(b), float(z), float(y)))
    return out


def _numpy_fit(rows):
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    y = np.array([r[4] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, p = x.shape
    dof = n - p
    sigma2 = resid @ resid / dof
    cov = np.linalg.inv(x.T @ x) * sigma2
    t = beta / np.sqrt(np.diag(cov))
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    return beta, t, dof, r2


def test_matches_numpy_and_handles_zero_feature(spark):
    rng = np.random.default_rng(7)
    rows = _rows(rng, "g1", 40) + _rows(rng, "g2", 25)
    df = spark.createDataFrame(rows, "g string, a double, b double, z double, y double")
    got = {r["g"]: r for r in grouped_ols(df, ["g"], "y", FEATURES).collect()}
    for g in ("g1", "g2"):
        sub = [r for r in rows if r[0] == g]
        beta, t, dof, r2 = _numpy_fit(sub)
        row = got[g]
        assert math.isclose(row["intercept"], beta[0], rel_tol=1e-7)
        assert math.isclose(row["coef_a"], beta[1], rel_tol=1e-7)
        assert math.isclose(row["coef_b"], beta[2], rel_tol=1e-7)
        assert row["coef_z"] == 0.0 and row["pvalue_z"] is None
        assert math.isclose(row["pvalue_a"], t_two_sided_pvalue(t[1], dof), rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(row["r_squared"], r2, rel_tol=1e-9)
        n = len(sub)
        assert math.isclose(row["adj_r_squared"], 1 - (1 - r2) * (n - 1) / dof, rel_tol=1e-9)
        assert row["n_observations"] == n


def test_exact_fit_gives_slope_and_unit_r2(spark):
    rng = np.random.default_rng(3)
    rows = _rows(rng, "g", 30, exact=True)
    df = spark.createDataFrame(rows, "g string, a double, b double, z double, y double")
    row = grouped_ols(df, ["g"], "y", FEATURES).first()
    assert math.isclose(row["coef_a"], -1.5, rel_tol=1e-9)
    assert math.isclose(row["r_squared"], 1.0, rel_tol=1e-9)


def test_collinear_features_take_minimum_norm_solution(spark):
    rng = np.random.default_rng(11)
    rows = []
    for _ in range(30):
        a = float(rng.normal())
        rows.append(("g", a, 2 * a, 0.0, float(3 + a + rng.normal(0, 0.01))))
    df = spark.createDataFrame(rows, "g string, a double, b double, z double, y double")
    row = grouped_ols(df, ["g"], "y", FEATURES).first()
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    y = np.array([r[4] for r in rows])
    expected = np.linalg.pinv(x) @ y
    assert math.isclose(row["coef_a"], expected[1], rel_tol=1e-6)
    assert math.isclose(row["coef_b"], expected[2], rel_tol=1e-6)


def test_t_pvalues_at_critical_values():
    # Two-sided 5% critical values of Student's t.
    for dof, crit in [(1, 12.7062047), (2, 4.30265273), (13, 2.16036866), (100, 1.98397152)]:
        assert abs(t_two_sided_pvalue(crit, dof) - 0.05) < 1e-7

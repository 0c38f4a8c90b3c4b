"""Stages after the clustering, checked against DuckDB and NumPy given the same segments.

The household segments come from the pipeline's own clustering run; they are
handed to DuckDB as a view, so the weekly panel, its baselines, the
regression fits and the offer scoring can be restated independently.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketlens.functions.stats import t_two_sided_pvalue
from basketlens.operators import budget, demand, promotions
from basketlens.plans import jobs
from comparing import assert_same_rows, duck, rows_of_spark

FEATURES = ["log_price", "promo_share", "display_share", "mailer_share", "is_festive", "time_trend"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def setting(spark, folder):
    con = duck(folder)
    seg = jobs.segment_households(spark, folder).select("household_key", "CLUSTER", "SEGMENT_NAME").toPandas()
    con.register("segments", seg)
    con.register("elasticity_results", jobs.estimate_elasticities(spark, folder).toPandas())
    con.register("demand_baselines", jobs.demand_baselines(spark, folder).toPandas())
    con.register("weekly_demand", jobs.weekly_demand(spark, folder).toPandas())
    return con


def _compare(df, con, sql, places=6):
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert set(cols) == set(df.columns), (cols, df.columns)
    assert_same_rows(rows_of_spark(df, cols), expected, places)


@pytest.mark.parametrize("name,job,sql", [
    ("weekly_demand", jobs.weekly_demand, demand.WEEKLY_DEMAND_SQL),
    ("demand_baselines", jobs.demand_baselines, demand.DEMAND_BASELINES_SQL),
    ("top_weekly_categories", jobs.top_weekly_categories, demand.TOP_WEEKLY_CATEGORIES_SQL),
    ("regression_panel", jobs.regression_panel, demand.REGRESSION_PANEL_SQL),
    ("score_promotion_grid", jobs.score_promotion_grid, promotions.SCENARIO_GRID_SQL),
    ("best_promotions", jobs.best_promotions, promotions.BEST_PROMOTIONS_SQL),
    ("allocation_inputs", jobs.allocation_inputs, budget.ALLOCATION_INPUTS_SQL),
], ids=lambda v: v if isinstance(v, str) else "")
def test_stage_matches_sql(spark, folder, setting, name, job, sql):
    _compare(job(spark, folder), setting, sql)


def _numpy_fit(x, y):
    """Least squares with the fit's rules: zero features dropped, no intercept beside a constant."""
    n = len(y)
    zero = np.all(x == 0, axis=0)
    const = np.all(x == x[0], axis=0) & ~zero
    cols = [np.ones(n)] if not const.any() else []
    keep = [i for i in range(x.shape[1]) if not zero[i]]
    design = np.column_stack(cols + [x[:, i] for i in keep])
    beta, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    dof = n - rank
    sse = float(resid @ resid)
    sst = float(((y - y.mean()) ** 2).sum())
    coef = np.zeros(x.shape[1])
    pvals = [None] * x.shape[1]
    offset = len(cols)
    full_rank = rank == design.shape[1]
    if full_rank and dof > 0:
        cov = np.linalg.inv(design.T @ design) * sse / dof
    for pos, i in enumerate(keep):
        coef[i] = beta[offset + pos]
        if full_rank and dof > 0:
            pvals[i] = t_two_sided_pvalue(coef[i] / math.sqrt(cov[offset + pos, offset + pos]), dof)
    return coef, pvals, 1 - sse / sst, n


def test_grouped_fits_match_numpy(spark, folder, setting):
    panel = setting.execute(demand.REGRESSION_PANEL_SQL).df()
    fits = {(r["COMMODITY_DESC"], r["SEGMENT_NAME"]): r for r in jobs.grouped_ols(spark, folder).collect()}
    groups = panel.groupby(["COMMODITY_DESC", "SEGMENT_NAME"])
    assert set(fits) == set(groups.groups)
    names = ["elasticity_raw", "promo_effect", "display_effect", "mailer_effect", "festive_effect",
             "time_trend_effect"]
    for key, g in groups:
        coef, pvals, r2, n = _numpy_fit(g[FEATURES].to_numpy(dtype=float), g["log_quantity"].to_numpy(dtype=float))
        row = fits[key]
        assert row["n_observations"] == n
        for i, name in enumerate(names):
            assert row[name] == pytest.approx(coef[i], rel=1e-6, abs=1e-9), (key, name)
        assert row["elasticity"] == pytest.approx(min(coef[0], 0.0), rel=1e-6, abs=1e-9)
        assert row["r_squared"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
        if pvals[0] is not None:
            assert row["elasticity_pvalue"] == pytest.approx(pvals[0], rel=1e-5, abs=1e-9), key


def test_pooled_category_fits_match_numpy(spark, folder, setting):
    weekly = setting.execute(demand.WEEKLY_DEMAND_SQL).df()
    top = setting.execute(demand.TOP_WEEKLY_CATEGORIES_SQL.replace("rank <= 15", "rank <= 20")).df()
    fits = {r["COMMODITY_DESC"]: r for r in jobs.category_elasticity(spark, folder).collect()}
    kept = weekly[weekly["COMMODITY_DESC"].isin(top["COMMODITY_DESC"])]
    expected = {}
    for cat, g in kept.groupby("COMMODITY_DESC"):
        if len(g) < 20:
            continue
        g = g.sort_values(["WEEK_NO", "SEGMENT_NAME"]).assign(time_trend=np.arange(len(g)))
        expected[cat] = _numpy_fit(g[FEATURES].to_numpy(dtype=float), g["log_quantity"].to_numpy(dtype=float))
    assert set(fits) == set(expected)
    for cat, (coef, _, r2, n) in expected.items():
        assert fits[cat]["elasticity_raw"] == pytest.approx(coef[0], rel=1e-6, abs=1e-9)
        assert fits[cat]["r_squared"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
        assert fits[cat]["n_observations"] == n

"""Report views over the pipeline's own tables, restated in pandas.

Each view is a small aggregation of an upstream table (segmented households,
elasticities, scenarios, best offers, the budget plan); pandas recomputes it
from the same upstream rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from basketlens.plans import jobs

PROFILE = ["frequency", "monetary", "avg_spend_per_visit", "promo_purchase_rate", "discount_sensitivity"]


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return {
        "seg": jobs.segment_households(spark, sf01).toPandas(),
        "el": jobs.estimate_elasticities(spark, sf01).toPandas(),
        "grid": jobs.score_promotion_grid(spark, sf01).toPandas(),
        "best": jobs.best_promotions(spark, sf01).toPandas(),
        "plan": jobs.allocate_budget(spark, sf01).toPandas(),
        "drivers": jobs.top_category_drivers(spark, sf01).toPandas(),
    }


def _frame(df):
    return df.toPandas()


def test_segment_summary_and_shares(spark, sf01, tables):
    seg = tables["seg"]
    summary = _frame(jobs.segment_summary(spark, sf01)).set_index("SEGMENT_NAME")
    shares = _frame(jobs.segment_shares(spark, sf01)).set_index("SEGMENT_NAME")
    for name, g in seg.groupby("SEGMENT_NAME"):
        assert summary.loc[name, "households"] == len(g)
        assert summary.loc[name, "avg_monetary"] == pytest.approx(round(g["monetary"].mean(), 2), abs=0.005)
        assert shares.loc[name, "household_pct"] == pytest.approx(100 * len(g) / len(seg))
        assert shares.loc[name, "revenue_pct"] == pytest.approx(100 * g["monetary"].sum() / seg["monetary"].sum())
    assert shares["household_pct"].sum() == pytest.approx(100.0)
    assert shares["revenue_pct"].sum() == pytest.approx(100.0)


def test_profiles_ranks_and_names(spark, sf01, tables):
    seg = tables["seg"]
    med = seg.groupby("SEGMENT_NAME")[PROFILE].median()
    ranks = _frame(jobs.segment_rank_profile(spark, sf01))
    minmax = _frame(jobs.segment_minmax_profile(spark, sf01))
    for feature in PROFILE:
        want_rank = med[feature].rank(method="average") / len(med)
        col = med[feature]
        want_scaled = (col - col.min()) / (col.max() - col.min() + 1e-9)
        got = ranks[ranks["feature"] == feature].set_index("SEGMENT_NAME")
        got_mm = minmax[minmax["feature"] == feature].set_index("SEGMENT_NAME")
        for name in med.index:
            assert got.loc[name, "median_value"] == pytest.approx(col[name])
            assert got.loc[name, "pct_rank"] == pytest.approx(want_rank[name])
            assert got_mm.loc[name, "scaled"] == pytest.approx(want_scaled[name])
    profiles = _frame(jobs.cluster_profiles(spark, sf01)).set_index("CLUSTER")
    for cluster, g in seg.groupby("CLUSTER"):
        assert profiles.loc[cluster, "count"] == len(g)
        assert profiles.loc[cluster, "med_monetary"] == pytest.approx(g["monetary"].median())
        assert profiles.loc[cluster, "med_promo_rate"] == pytest.approx(g["promo_purchase_rate"].median())
    names = _frame(jobs.segment_names(spark, sf01)).set_index("household_key")
    assert (names.loc[seg["household_key"], "SEGMENT_NAME"].to_numpy() == seg["SEGMENT_NAME"].to_numpy()).all()
    assert seg.groupby("CLUSTER")["SEGMENT_NAME"].nunique().max() == 1
    assert seg["household_key"].is_unique


def test_segment_kpis_and_demographics(spark, sf01, tables):
    seg = tables["seg"]
    largest = seg.groupby("SEGMENT_NAME").size().sort_values(ascending=False)
    name = sorted(largest[largest == largest.max()].index)[0]
    g = seg[seg["SEGMENT_NAME"] == name]
    kpi = _frame(jobs.segment_kpis(spark, sf01)).iloc[0]
    assert kpi["SEGMENT_NAME"] == name and kpi["households"] == len(g)
    assert kpi["avg_spend"] == pytest.approx(g["monetary"].mean())
    demo = _frame(jobs.segment_demographics(spark, sf01))
    inc = demo[demo["attribute"] == "INCOME_DESC"].set_index("value")["households"].to_dict()
    assert inc == g["INCOME_DESC"].dropna().value_counts().to_dict()


def test_elasticity_views(spark, sf01, tables):
    el = tables["el"]
    filt = el[(el["n_observations"] >= 20) & el["is_significant"]]
    got = _frame(jobs.filtered_elasticity(spark, sf01))
    assert len(got) == len(filt)
    med = _frame(jobs.channel_median_effect(spark, sf01))
    for seg_name, g in el.groupby("SEGMENT_NAME"):
        row = med[(med["SEGMENT_NAME"] == seg_name) & (med["channel"] == "Discount")]["effect"].iloc[0]
        assert row == pytest.approx(g["promo_effect"].median())
    best = _frame(jobs.best_channel(spark, sf01)).set_index("SEGMENT_NAME")
    order = [("In-Store Displays", "display_effect"), ("Mailers", "mailer_effect"), ("Discounts", "promo_effect")]
    for seg_name, g in el.groupby("SEGMENT_NAME"):
        means = [(label, g[col].mean()) for label, col in order]
        means = [(label, -999.0 if pd.isna(v) else v) for label, v in means]
        top = max(means, key=lambda lv: lv[1])
        assert best.loc[seg_name, "channel"] == top[0]
    ext = _frame(jobs.sensitivity_extremes(spark, sf01))
    most = ext[ext["kind"] == "most"].sort_values("rank")
    want = el.sort_values(["elasticity", "COMMODITY_DESC", "SEGMENT_NAME"]).head(3)
    assert list(most["elasticity"]) == pytest.approx(list(want["elasticity"]))


def test_promotion_views(spark, sf01, tables):
    grid, best = tables["grid"], tables["best"]
    pivot = _frame(jobs.promotion_pivot(spark, sf01))
    counts = grid.groupby("category").size().reset_index(name="n").sort_values(["n", "category"],
                                                                                 ascending=[False, True])
    assert set(pivot["category"]) == set(counts["category"].head(3))
    roi = _frame(jobs.roi_matrix(spark, sf01))
    means = best.groupby("category")["promo_roi"].mean()
    for row in roi.itertuples():
        assert row.row_mean == pytest.approx(means[row.category])
    top = _frame(jobs.top_opportunities(spark, sf01)).sort_values("rank")
    want = best.sort_values(["promo_roi", "category", "segment"], ascending=[False, True, True]).head(5)
    assert list(top["promo_roi"]) == pytest.approx(list(want["promo_roi"]))
    recs = _frame(jobs.promotion_recommendations(spark, sf01))
    order = ["HIGH ROI OPPORTUNITY", "HIGH SENSITIVITY", "MARGIN RISK", "STRATEGY SHIFT", "DISCOUNT WASTE"]
    positions = [order.index(t) for t in recs.sort_values("rank")["type"]]
    assert positions == sorted(positions)
    sens = recs[recs["type"] == "HIGH SENSITIVITY"]
    flat = grid[grid["promo_key"] == "flat_10"].sort_values("volume_lift_pct", ascending=False).head(2)
    assert sorted(sens["value"]) == pytest.approx(sorted(flat["volume_lift_pct"]))


def test_budget_views(spark, sf01, tables):
    plan = tables["plan"]
    inputs = _frame(jobs.allocation_inputs(spark, sf01))
    budget = _frame(jobs.default_budget(spark, sf01))["budget"].iloc[0]
    assert budget == pytest.approx(0.4 * inputs["base_revenue"].sum())
    spend = (plan["optimal_discount"] * plan["base_price"]
             * np.maximum(0.0, plan["base_qty"] * (1 - plan["elasticity"] * plan["optimal_discount"])) * 4).sum()
    assert spend <= budget * (1 + 1e-9)
    evaluated = _frame(jobs.evaluate_plan(spark, sf01)).iloc[0]
    assert evaluated["cost"] == pytest.approx(spend)
    assert evaluated["pairs"] == len(inputs)
    summary = _frame(jobs.allocation_summary(spark, sf01)).iloc[0]
    assert summary["total_promo_cost"] == pytest.approx(plan["promo_cost"].sum())
    water = _frame(jobs.profit_waterfall(spark, sf01)).sort_values("step")["amount"].tolist()
    assert water[0] + water[1] + water[2] == pytest.approx(water[3])
    sweep = _frame(jobs.budget_sweep(spark, sf01)).sort_values("budget")
    assert (np.diff(sweep["optimized_profit"]) >= -1e-6).all()
    assert (sweep["spend"] <= sweep["budget"] * (1 + 1e-9)).all()
    replan = _frame(jobs.replan_budget(spark, sf01))
    assert len(replan) == len(plan)
    with pytest.raises(ValueError):
        jobs.replan_budget(spark, sf01, 999.0)


def test_driver_views(spark, sf01, tables):
    drv = tables["drivers"]
    sig = drv[drv["significant"]]
    ranking = _frame(jobs.driver_ranking(spark, sf01)).sort_values("rank")
    want = sig.groupby("label")["abs_effect"].mean().reset_index().sort_values(
        ["abs_effect", "label"], ascending=[False, True])
    assert list(ranking["label"]) == list(want["label"])
    strongest = _frame(jobs.strongest_driver(spark, sf01)).set_index("category")
    pos = sig[sig["standardized_effect"] > 0]
    for cat, g in pos.groupby("category"):
        assert strongest.loc[cat, "standardized_effect"] == pytest.approx(g["standardized_effect"].max())
    pivot = _frame(jobs.driver_pivot(spark, sf01))
    assert len(pivot) == len(sig.groupby(["label", "category"]))
    assert (pivot["header"].str.len() <= 20).all()

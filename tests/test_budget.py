"""Budget allocation against brute force, plus the laws a plan must keep.

The category and segment inputs are made up for the tests (random elasticities,
quantities and prices).
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from basketlens.operators import budget

SCHEMA = "COMMODITY_DESC string, SEGMENT_NAME string, elasticity double, base_qty double, base_revenue double, " \
         "base_price double"
G, W, CAP = 0.35, 4, 0.25


def _inputs(spark, rows):
    return spark.createDataFrame([(f"C{i}", "S", e, q, q * p, p) for i, (e, q, p) in enumerate(rows)], SCHEMA)


def _plan(spark, rows, amount):
    return {r["COMMODITY_DESC"]: r for r in budget.allocate_budget(_inputs(spark, rows), amount).collect()}


def _profit_cost(rows, ds):
    profit = cost = 0.0
    for (e, q, p), d in zip(rows, ds):
        q2 = max(0.0, q * (1 - e * d))
        profit += p * (G - d) * q2 * W
        cost += d * p * q2 * W
    return profit, cost


def test_single_pair_budgets(spark):
    rows = [(-5.0, 100.0, 2.0)]
    assert _plan(spark, rows, 1000.0)["C0"]["optimal_discount"] == pytest.approx(0.075)
    assert _plan(spark, rows, 1000.0)["C0"]["promo_cost"] == pytest.approx(82.5)
    plan = _plan(spark, rows, 50.0)["C0"]
    assert plan["optimal_discount"] == pytest.approx(0.05, rel=1e-9)
    assert plan["promo_cost"] == pytest.approx(50.0)
    assert _plan(spark, rows, 0.0)["C0"]["optimal_discount"] == 0.0
    assert _plan(spark, [(-2.0, 100.0, 2.0)], 1000.0)["C0"]["optimal_discount"] == 0.0


def test_rejects_negative_budget_and_cap(spark):
    inputs = _inputs(spark, [(-5.0, 100.0, 2.0)])
    with pytest.raises(ValueError):
        budget.allocate_budget(inputs, -1.0)
    with pytest.raises(ValueError):
        budget.allocate_budget(inputs, 10.0, max_discount=-0.1)


def test_never_beaten_by_grid_search(spark):
    rng = np.random.default_rng(17)
    grid = np.linspace(0.0, CAP, 51)
    for _ in range(6):
        rows = [(float(rng.uniform(-9, -0.5)), float(rng.uniform(10, 200)), float(rng.uniform(0.5, 5)))
                for _ in range(3)]
        _, unlimited = _profit_cost(rows, [min(max(G / 2 - 1 / (2 * -e), 0.0), CAP) for e, _, _ in rows])
        amount = float(rng.uniform(0.1, 1.2)) * max(unlimited, 1.0)
        plan = _plan(spark, rows, amount)
        ds = [plan[f"C{i}"]["optimal_discount"] for i in range(3)]
        profit, cost = _profit_cost(rows, ds)
        assert cost <= amount * (1 + 1e-9)
        best = max(p for p, c in (_profit_cost(rows, combo) for combo in itertools.product(grid, repeat=3))
                   if c <= amount)
        assert profit >= best - 1e-9 * abs(best)


def test_sweep_laws(spark):
    rng = np.random.default_rng(23)
    rows = [(float(rng.uniform(-9, -0.5)), float(rng.uniform(10, 200)), float(rng.uniform(0.5, 5)))
            for _ in range(12)]
    amounts = [float(b) for b in range(0, 3001, 250)]
    out = budget.budget_sweep(_inputs(spark, rows), amounts).orderBy("budget").collect()
    assert [r["budget"] for r in out] == amounts
    profits = [r["optimized_profit"] for r in out]
    assert all(b >= a - 1e-9 for a, b in zip(profits, profits[1:]))
    assert all(r["spend"] <= r["budget"] * (1 + 1e-9) + 1e-9 for r in out)
    for r in out[1:4]:
        plan = _plan(spark, rows, r["budget"])
        assert sum(p["optimized_profit"] for p in plan.values()) == pytest.approx(r["optimized_profit"], abs=0.01 * 12)


def test_summary_waterfall_and_kpis(spark):
    rows = [(-5.0, 100.0, 2.0), (-8.0, 50.0, 3.0), (-1.0, 80.0, 1.0)]
    plan = budget.allocate_budget(_inputs(spark, rows), 60.0)
    summary = budget.allocation_summary(plan, 60.0).first()
    steps = {r["step"]: r["amount"] for r in budget.profit_waterfall(plan).collect()}
    assert steps[1] + steps[2] + steps[3] == pytest.approx(steps[4])
    assert summary["total_optimized_profit"] == pytest.approx(steps[4])
    active = budget.active_allocations(plan).collect()
    assert [r["rank"] for r in active] == list(range(1, len(active) + 1))
    assert sum(r["spend_share_pct"] or 0.0 for r in active) == pytest.approx(100.0)
    assert all(" — S" in r["label"] for r in active)
    kpis = budget.allocation_kpis(plan).first()
    assert kpis["active_pairs"] == len(active)

"""Budget allocation: one discount per (category, segment) pair that maximizes total profit.

With a = −elasticity > 0, weekly value w = p·q·W and h = 1/(2a), profit
w(g − d)(1 + a·d) is concave and cost w·d(1 + a·d) convex in the discount d,
so the optimum is unique and one threshold t serves every pair:

    d(t) = clip(t − h, 0, cap),    cost(t) = w·a·(t² − h²) while 0 < d < cap.

If spending at t = g/2 (no budget limit) fits, that is the plan.  Otherwise
each pair contributes two breakpoints in u = t²: (h², +w·a) and
((h + cap)², −w·a).  With running sums S = Σs and C = Σs·u over breakpoints in
order of u, the total cost at u is S·u − C; the last breakpoint within
budget gives t = √((budget + C)/S).  Running sums are taken within value
buckets of u plus each bucket's offset, so no window ever holds all pairs.
The threshold is a one-row DataFrame joined to every pair; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_even
from basketlens.functions.text import title_case
from basketlens.operators.demand import PAIR, drop_non_products

PLAN_COLUMNS = ["COMMODITY_DESC", "SEGMENT_NAME", "elasticity", "base_qty", "base_price", "optimal_discount",
                "optimal_discount_pct", "new_qty", "volume_lift_pct", "base_profit", "optimized_profit",
                "profit_change", "profit_change_pct", "promo_cost"]


def eligible_pairs(el: DataFrame, threshold: float = -0.1) -> DataFrame:
    """Pairs of product categories whose elasticity is below ``threshold`` (null drops)."""
    return drop_non_products(el).where(F.col("elasticity") < F.lit(threshold))


def allocation_inputs(eligible: DataFrame, weekly: DataFrame) -> DataFrame:
    """Eligible elasticities joined to median weekly quantity, revenue and price per pair."""
    med = drop_non_products(weekly).groupBy(*PAIR).agg(
        F.median("total_quantity").alias("base_qty"),
        F.median("total_revenue").alias("base_revenue"),
        F.median("avg_unit_price").alias("base_price"))
    joined = eligible.select(*PAIR, "elasticity").join(med, on=PAIR, how="inner")
    return (joined.where(F.col("elasticity").isNotNull() & F.col("base_qty").isNotNull()
                         & F.col("base_price").isNotNull() & (F.col("base_qty") > 0))
            .select(*PAIR, "elasticity", "base_qty", "base_revenue", "base_price"))


def default_budget(inputs: DataFrame, share: float = 0.10, weeks: int = 4) -> DataFrame:
    """One row: ``share`` × ``weeks`` × Σ base_revenue (0 when there are no pairs)."""
    return inputs.agg((F.lit(share * weeks) * F.coalesce(F.sum("base_revenue"), F.lit(0.0))).alias("budget"))


def _qty(q: Column, e: Column, d: Column) -> Column:
    return F.greatest(F.lit(0.0), q * (F.lit(1.0) - e * d))


def evaluate_plan(inputs: DataFrame, plan: DataFrame, gross_margin: float = 0.35, weeks: int = 4) -> DataFrame:
    """Total profit and cost of a discount plan; pairs missing from the plan get d = 0."""
    joined = inputs.join(plan.select(*PAIR, F.col("discount").alias("_d")), on=PAIR, how="left")
    d = F.coalesce(F.col("_d"), F.lit(0.0))
    q2 = _qty(F.col("base_qty"), F.col("elasticity"), d)
    p, w, g = F.col("base_price"), F.lit(float(weeks)), F.lit(gross_margin)
    return joined.agg(F.coalesce(F.sum(p * (g - d) * q2 * w), F.lit(0.0)).alias("profit"),
                      F.coalesce(F.sum(d * p * q2 * w), F.lit(0.0)).alias("cost"),
                      F.count(F.lit(1)).alias("pairs"))


def _pair_terms(inputs: DataFrame, cap: float, gross_margin: float, weeks: int) -> DataFrame:
    a = -F.col("elasticity")
    return inputs.select(
        "*", a.alias("_a"),
        (F.col("base_price") * F.col("base_qty") * F.lit(float(weeks))).alias("_w"),
        F.when(a > 0, F.lit(1.0) / (2.0 * a)).alias("_h"),
    ).withColumn("_fund", F.col("_h").isNotNull() & (F.col("_h") < F.lit(gross_margin / 2.0)) & F.lit(cap > 0))


def _clip_discount(t: Column, cap: float) -> Column:
    return F.when(F.col("_fund") & t.isNotNull(),
                  F.least(F.greatest(t - F.col("_h"), F.lit(0.0)), F.lit(float(cap)))).otherwise(F.lit(0.0))


def _breakpoint_costs(terms: DataFrame, cap: float, buckets: int = 64) -> DataFrame:
    """Cost of the plan at every breakpoint u = t², with the running sums S and C there.

    Each funded pair adds slope w·a at u = h² and removes it at u = (h + cap)².
    Running sums over u are taken inside value buckets (bounded by approximate
    quantiles of u) plus an offset per bucket, so no window partition ever
    holds all pairs.
    """
    fund = terms.where("_fund")
    wa = F.col("_w") * F.col("_a")
    points = fund.select(F.explode(F.array(
        F.struct((F.col("_h") * F.col("_h")).alias("u"), wa.alias("s")),
        F.struct(((F.col("_h") + F.lit(cap)) * (F.col("_h") + F.lit(cap))).alias("u"), (-wa).alias("s")),
    )).alias("b")).select("b.u", "b.s")
    merged = points.groupBy("u").agg(F.sum("s").alias("s"), F.sum(F.col("s") * F.col("u")).alias("su"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = merged.agg(F.percentile_approx("u", probs, 10000)).scalar()
    # Bucket = number of bounds strictly below u: the first position of u
    # among the sorted bounds with u added, minus one.
    sorted_with_u = F.sort_array(F.concat(bounds, F.array(F.col("u"))))
    bucketed = merged.withColumn("bucket", (F.array_position(sorted_with_u, F.col("u")) - 1).cast("int"))
    totals = bucketed.groupBy("bucket").agg(F.sum("s").alias("bs"), F.sum("su").alias("bsu"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("bucket", F.coalesce(F.sum("bs").over(before), F.lit(0.0)).alias("os"),
                            F.coalesce(F.sum("bsu").over(before), F.lit(0.0)).alias("osu"))
    running = Window.partitionBy("bucket").orderBy("u").rowsBetween(Window.unboundedPreceding, 0)
    prefix = (bucketed.join(F.broadcast(offsets), on="bucket")
              .select("u", (F.col("os") + F.sum("s").over(running)).alias("S"),
                      (F.col("osu") + F.sum("su").over(running)).alias("C")))
    return prefix.withColumn("cost", F.col("S") * F.col("u") - F.col("C"))


def _unlimited_cost(terms: DataFrame, cap: float, gross_margin: float) -> Column:
    """Total cost when every pair takes its unconstrained best discount (t = g/2), as a scalar."""
    d_full = _clip_discount(F.lit(gross_margin / 2.0), cap)
    return terms.agg(F.coalesce(F.sum(F.col("_w") * d_full * (F.lit(1.0) + F.col("_a") * d_full)),
                                F.lit(0.0))).scalar()


def _threshold_from(bp: Column, budget: Column, full_cost: Column, gross_margin: float) -> Column:
    """t for one budget from the last breakpoint within it (a struct S, C, u)."""
    half = gross_margin / 2.0
    shrink = 1.0 - 1e-12
    u_star = F.when(bp["S"] > 0, (budget * shrink + bp["C"]) / bp["S"]).otherwise(bp["u"])
    t = F.least(F.sqrt(F.greatest(u_star, F.lit(0.0))), F.lit(half))
    return F.when(full_cost <= budget, F.lit(half)).otherwise(t)


def _threshold(terms: DataFrame, budget: Column, cap: float, gross_margin: float) -> Column:
    """The threshold t of the optimal plan for one budget, as a scalar subquery."""
    prefix = _breakpoint_costs(terms, cap)
    last = prefix.where(F.col("cost") <= budget).agg(F.max_by(F.struct("S", "C", "u"), F.col("u")).alias("bp"))
    full = _unlimited_cost(terms, cap, gross_margin)
    return last.select(_threshold_from(F.col("bp"), budget, full, gross_margin)).scalar()


def _thresholds(terms: DataFrame, budgets: list[float], cap: float, gross_margin: float) -> DataFrame:
    """Threshold t for each budget of a list (one row per budget)."""
    prefix = _breakpoint_costs(terms, cap)
    per_budget = (prefix.select("*", F.explode(F.array(*[F.lit(float(b)) for b in budgets])).alias("budget"))
                  .where(F.col("cost") <= F.col("budget"))
                  .groupBy("budget").agg(F.max_by(F.struct("S", "C", "u"), F.col("u")).alias("bp")))
    listed = terms.sparkSession.createDataFrame([(float(b),) for b in budgets], "budget double")
    full = _unlimited_cost(terms, cap, gross_margin)
    return (listed.join(per_budget, on="budget", how="left")
            .select("budget", _threshold_from(F.col("bp"), F.col("budget"), full, gross_margin).alias("_t")))


def _check(budget, max_discount, min_margin_pct, gross_margin):
    cap = min(max_discount, gross_margin - min_margin_pct)
    if budget is not None and budget < 0:
        raise ValueError("budget must not be negative")
    if max_discount < 0 or cap < 0:
        raise ValueError("discount cap must not be negative")
    return cap


def allocate_budget(inputs: DataFrame, budget: float | None = None, max_discount: float = 0.25,
                    min_margin_pct: float = 0.10, gross_margin: float = 0.35, weeks: int = 4) -> DataFrame:
    """Profit-maximizing discount per pair within ``budget`` (default: ``default_budget``)."""
    cap = _check(budget, max_discount, min_margin_pct, gross_margin)
    amount = default_budget(inputs).scalar() if budget is None else F.lit(float(budget))
    terms = _pair_terms(inputs, cap, gross_margin, weeks)
    t = _threshold(terms, amount, cap, gross_margin)
    planned = terms.withColumn("optimal_discount", _clip_discount(t, cap))
    return plan_outcomes(planned, gross_margin, weeks)


def plan_outcomes(planned: DataFrame, gross_margin: float = 0.35, weeks: int = 4) -> DataFrame:
    """Per-pair outcomes of a plan carrying ``optimal_discount``."""
    d, e, q, p = F.col("optimal_discount"), F.col("elasticity"), F.col("base_qty"), F.col("base_price")
    w, g = F.lit(float(weeks)), F.lit(gross_margin)
    q2 = _qty(q, e, d)
    base_profit = p * g * q * w
    new_profit = p * (g - d) * q2 * w
    return planned.select(
        *PAIR, "elasticity", "base_qty", "base_price", "optimal_discount",
        round_half_even(100.0 * d, 1).alias("optimal_discount_pct"),
        round_half_even(q2, 0).alias("new_qty"),
        round_half_even(-100.0 * e * d, 1).alias("volume_lift_pct"),
        round_half_even(base_profit, 2).alias("base_profit"),
        round_half_even(new_profit, 2).alias("optimized_profit"),
        round_half_even(new_profit - base_profit, 2).alias("profit_change"),
        round_half_even(F.when(base_profit > 0, 100.0 * (new_profit - base_profit) / base_profit)
                        .otherwise(F.lit(0.0)), 1).alias("profit_change_pct"),
        round_half_even(d * p * q2 * w, 2).alias("promo_cost"),
    )


def budget_sweep(inputs: DataFrame, budgets: list[float] | None = None, max_discount: float = 0.25,
                 min_margin_pct: float = 0.10, gross_margin: float = 0.35, weeks: int = 4) -> DataFrame:
    """Optimal profit and spend for each budget of a list (default 1,000 to 50,000 by 1,000).

    Every pair is evaluated under every listed budget; the list is a small
    parameter, so the work stays linear in the number of pairs.
    """
    budgets = budgets or [float(b) for b in range(1000, 50001, 1000)]
    cap = _check(min(budgets), max_discount, min_margin_pct, gross_margin)
    terms = _pair_terms(inputs, cap, gross_margin, weeks)
    t = _thresholds(terms, budgets, cap, gross_margin)
    d = _clip_discount(F.col("_t"), cap)
    q2 = _qty(F.col("base_qty"), F.col("elasticity"), d)
    p, w, g = F.col("base_price"), F.lit(float(weeks)), F.lit(gross_margin)
    per_budget = terms.select("*", F.explode(F.array(*[F.lit(float(b)) for b in budgets])).alias("budget"))
    per = (per_budget.join(F.broadcast(t), on="budget", how="inner").groupBy("budget").agg(
        F.sum(p * (g - d) * q2 * w).alias("optimized_profit"),
        F.sum(d * p * q2 * w).alias("spend"),
        F.count(F.when(d > 0, 1)).alias("funded_pairs")))
    return (t.select("budget").join(per, on="budget", how="left")
            .select("budget", F.coalesce("optimized_profit", F.lit(0.0)).alias("optimized_profit"),
                    F.coalesce("spend", F.lit(0.0)).alias("spend"),
                    F.coalesce("funded_pairs", F.lit(0)).cast("bigint").alias("funded_pairs"),
                    (F.abs(F.coalesce("spend", F.lit(0.0)) - F.col("budget"))
                     <= F.lit(1e-6) * F.greatest(F.abs(F.col("budget")), F.lit(1e-12))).alias("binding")))


def allocation_summary(plan: DataFrame, budget: Column | float) -> DataFrame:
    """Totals of the rounded per-pair profits and spend, the gain and its percentage."""
    amount = budget if isinstance(budget, Column) else F.lit(float(budget))
    sums = plan.agg(F.coalesce(F.sum("base_profit"), F.lit(0.0)).alias("total_base_profit"),
                    F.coalesce(F.sum("optimized_profit"), F.lit(0.0)).alias("total_optimized_profit"),
                    F.coalesce(F.sum("promo_cost"), F.lit(0.0)).alias("total_promo_cost"))
    gain = F.col("total_optimized_profit") - F.col("total_base_profit")
    return sums.select(
        amount.cast("double").alias("budget"), "total_base_profit", "total_optimized_profit", "total_promo_cost",
        gain.alias("profit_gain"),
        F.when(F.col("total_base_profit") > 0, 100.0 * gain / F.col("total_base_profit"))
        .otherwise(F.lit(0.0)).alias("profit_gain_pct"))


def profit_waterfall(plan: DataFrame) -> DataFrame:
    """Baseline profit, volume lift, promotion cost and optimized profit as four steps."""
    sums = plan.agg(F.coalesce(F.sum("base_profit"), F.lit(0.0)).alias("B"),
                    F.coalesce(F.sum("optimized_profit"), F.lit(0.0)).alias("O"),
                    F.coalesce(F.sum("promo_cost"), F.lit(0.0)).alias("C"))
    steps = [(1, "Baseline Profit", F.col("B")), (2, "Volume Lift", F.col("O") - F.col("B") + F.col("C")),
             (3, "Promotion Cost", -F.col("C")), (4, "Optimized Profit", F.col("O"))]
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(label).alias("label"), amount.alias("amount"))
        for i, label, amount in steps])))


def active_allocations(plan: DataFrame, min_pct: float = 0.1) -> DataFrame:
    """Funded pairs, deepest discount first, with a label and their share of spend."""
    kept = plan.where(F.col("optimal_discount_pct") > min_pct)
    total = kept.agg(F.sum(F.when(F.col("promo_cost") > 0, F.col("promo_cost")))).scalar()
    w = Window.orderBy(F.col("optimal_discount_pct").desc(), *PAIR)
    return kept.withColumn("_total", total).select(
        F.row_number().over(w).cast("int").alias("rank"), *PAIR,
        F.concat(title_case(F.col("COMMODITY_DESC")), F.lit(" — "), F.col("SEGMENT_NAME")).alias("label"),
        "optimal_discount_pct", "promo_cost",
        F.when(F.col("promo_cost") > 0, 100.0 * F.col("promo_cost") / F.col("_total")).alias("spend_share_pct"))


def allocation_kpis(plan: DataFrame, min_pct: float = 0.1) -> DataFrame:
    """Spend, profit lift and the discount of the pair with the best profit change, over funded pairs."""
    kept = plan.where(F.col("optimal_discount_pct") > min_pct)
    # Highest profit change first, ties to the lower category and segment.
    best = F.min_by(F.col("optimal_discount_pct"),
                    F.struct((-F.col("profit_change_pct")).alias("k"), *[F.col(c) for c in PAIR]))
    return kept.agg(
        F.count(F.lit(1)).alias("active_pairs"),
        F.sum("promo_cost").alias("total_spend"),
        F.sum("profit_change").alias("profit_lift"),
        best.alias("top_discount_pct"),
    )


# Equivalent DuckDB SQL for the allocation inputs.  It reads the views
# ``elasticity_results`` and ``weekly_demand``.
ALLOCATION_INPUTS_SQL = """
WITH el AS (SELECT * FROM elasticity_results
            WHERE COMMODITY_DESC NOT IN ('COUPON/MISC ITEMS', 'MISC ITEMS', 'MISCELLANEOUS', 'COUPON',
                                         'NO COMMODITY DESCRIPTION')
              AND elasticity < -0.1),
med AS (SELECT COMMODITY_DESC, SEGMENT_NAME, median(total_quantity) AS base_qty,
          median(total_revenue) AS base_revenue, median(avg_unit_price) AS base_price
        FROM weekly_demand
        WHERE COMMODITY_DESC NOT IN ('COUPON/MISC ITEMS', 'MISC ITEMS', 'MISCELLANEOUS', 'COUPON',
                                     'NO COMMODITY DESCRIPTION')
        GROUP BY COMMODITY_DESC, SEGMENT_NAME)
SELECT el.COMMODITY_DESC, el.SEGMENT_NAME, el.elasticity, med.base_qty, med.base_revenue, med.base_price
FROM el JOIN med ON el.COMMODITY_DESC = med.COMMODITY_DESC AND el.SEGMENT_NAME = med.SEGMENT_NAME
WHERE med.base_qty IS NOT NULL AND med.base_price IS NOT NULL AND med.base_qty > 0
"""

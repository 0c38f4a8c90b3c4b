"""Promotion scoring: every (category, segment, offer) scenario is one row of arithmetic.

A scenario needs the pair's elasticity and weekly baselines and the offer's
discount and cost multiplier, so the whole scenario grid is a join and a
projection.  The seven offers are a fixed literal array that each pair
explodes into; no join against a generated table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_even

# Offers in tie-break order: key, label, discount depth, cost multiplier.
OFFERS = [
    ("flat_5", "5% Off", 0.05, 1.0),
    ("flat_10", "10% Off", 0.10, 1.0),
    ("flat_15", "15% Off", 0.15, 1.0),
    ("flat_20", "20% Off", 0.20, 1.0),
    ("bogo", "Buy 1 Get 1 Free", 0.50, 1.3),
    ("bundle", "Bundle Deal (2 products)", 0.12, 0.8),
    ("cashback", "10% Cashback", 0.10, 0.9),
]
OFFER_KEYS = [o[0] for o in OFFERS]

SCENARIO_COLUMNS = [
    "category", "segment", "promo_type", "promo_key", "discount_depth", "duration_weeks", "elasticity",
    "base_weekly_qty", "promo_weekly_qty", "volume_lift_pct", "incremental_units", "baseline_revenue",
    "promo_revenue", "incremental_revenue", "baseline_margin", "promo_margin", "margin_impact",
    "margin_impact_pct", "total_promo_cost", "promo_roi", "cannibalization_loss", "net_incremental_revenue",
]


def offers_array() -> Column:
    """The seven offers as an array of structs (position, key, label, depth, multiplier)."""
    return F.array(*[
        F.struct(F.lit(i).alias("offer_pos"), F.lit(k).alias("promo_key"), F.lit(label).alias("promo_type"),
                 F.lit(d).alias("discount_depth"), F.lit(m).alias("cost_multiplier"))
        for i, (k, label, d, m) in enumerate(OFFERS)])


def offer_position(col: str = "promo_key") -> Column:
    expr = None
    for i, key in enumerate(OFFER_KEYS):
        expr = F.when(F.col(col) == key, i) if expr is None else expr.when(F.col(col) == key, i)
    return expr.otherwise(len(OFFER_KEYS))


def _score(df: DataFrame, duration_weeks: int, gross_margin: float) -> DataFrame:
    """Apply the scenario formulas to rows carrying e, q, p, r and the offer's d and m."""
    e, q, p, r = F.col("_e"), F.col("_q"), F.col("_p"), F.col("_r")
    d, m = F.col("discount_depth"), F.col("cost_multiplier")
    w, g = F.lit(float(duration_weeks)), F.lit(float(gross_margin))
    q2 = q * (F.lit(1.0) - e * d)
    base_rev = r * w
    promo_rev = q2 * p * (F.lit(1.0) - d) * w
    inc_rev = promo_rev - base_rev
    base_margin = p * g * q * w
    promo_margin = p * (g - d) * q2 * w
    impact = promo_margin - base_margin
    cost = d * p * q2 * w * m
    return df.select(
        "category", "segment", "promo_type", "promo_key", "discount_depth",
        F.lit(duration_weeks).cast("int").alias("duration_weeks"),
        F.col("_e").alias("elasticity"),
        round_half_even(q, 0).alias("base_weekly_qty"),
        round_half_even(q2, 0).alias("promo_weekly_qty"),
        round_half_even(-100.0 * e * d, 1).alias("volume_lift_pct"),
        round_half_even((q2 - q) * w, 0).alias("incremental_units"),
        round_half_even(base_rev, 2).alias("baseline_revenue"),
        round_half_even(promo_rev, 2).alias("promo_revenue"),
        round_half_even(inc_rev, 2).alias("incremental_revenue"),
        round_half_even(base_margin, 2).alias("baseline_margin"),
        round_half_even(promo_margin, 2).alias("promo_margin"),
        round_half_even(impact, 2).alias("margin_impact"),
        round_half_even(F.when(base_margin > 0, 100.0 * impact / base_margin).otherwise(F.lit(0.0)), 1)
        .alias("margin_impact_pct"),
        round_half_even(cost, 2).alias("total_promo_cost"),
        round_half_even(F.when(cost > 0, inc_rev / cost).otherwise(F.lit(0.0)), 2).alias("promo_roi"),
        round_half_even(0.2 * inc_rev, 2).alias("cannibalization_loss"),
        round_half_even(0.8 * inc_rev, 2).alias("net_incremental_revenue"),
    )


def _pair_inputs(el: DataFrame, baselines: DataFrame) -> DataFrame:
    """Elasticity and baselines per pair; pairs missing any of them drop out."""
    return (el.select(F.col("COMMODITY_DESC").alias("category"), F.col("SEGMENT_NAME").alias("segment"),
                      F.col("elasticity").alias("_e"))
            .join(baselines.select(F.col("COMMODITY_DESC").alias("category"), F.col("SEGMENT_NAME").alias("segment"),
                                   F.col("base_weekly_quantity").alias("_q"), F.col("base_avg_price").alias("_p"),
                                   F.col("base_weekly_revenue").alias("_r")),
                  on=["category", "segment"], how="inner")
            .where(F.col("_e").isNotNull() & F.col("_q").isNotNull() & F.col("_p").isNotNull()
                   & F.col("_r").isNotNull()))


def score_promotions(requests: DataFrame, el: DataFrame, baselines: DataFrame,
                     duration_weeks: int = 4, gross_margin: float = 0.35) -> DataFrame:
    """Score requested (category, segment, promo_key) offers; unknown pairs or offers give no row."""
    offers = requests.sparkSession.range(1).select(F.inline(offers_array()))
    req = requests.select("category", "segment", "promo_key").join(F.broadcast(offers), on="promo_key", how="inner")
    scored = _score(req.join(_pair_inputs(el, baselines), on=["category", "segment"], how="inner"),
                    duration_weeks, gross_margin)
    return scored.select(*SCENARIO_COLUMNS)


def grid_categories(eligible: DataFrame, baselines: DataFrame, n_categories: int = 10) -> DataFrame:
    """Top categories present in both inputs by baseline weekly quantity summed over all segments."""
    in_both = eligible.select("COMMODITY_DESC").distinct().join(
        baselines.select("COMMODITY_DESC").distinct(), on="COMMODITY_DESC", how="inner")
    totals = (baselines.join(in_both, on="COMMODITY_DESC", how="left_semi")
              .groupBy("COMMODITY_DESC").agg(F.sum("base_weekly_quantity").alias("_total")))
    return totals.orderBy(F.col("_total").desc(), "COMMODITY_DESC").limit(n_categories).select("COMMODITY_DESC")


def promotion_grid(eligible: DataFrame, baselines: DataFrame, n_categories: int = 10,
                   duration_weeks: int = 4, gross_margin: float = 0.35) -> DataFrame:
    """All seven offers for every eligible pair of the top categories that has a baseline."""
    top = grid_categories(eligible, baselines, n_categories)
    pairs = eligible.join(F.broadcast(top), on="COMMODITY_DESC", how="left_semi")
    inputs = _pair_inputs(pairs, baselines)
    with_offers = inputs.select("*", F.inline(offers_array()))
    return _score(with_offers, duration_weeks, gross_margin).select(*SCENARIO_COLUMNS)


def best_promotions(grid: DataFrame, optimize_for: str = "promo_roi") -> DataFrame:
    """Best offer per pair: rows with ROI > 0 (every row if none has), then the largest target value."""
    if optimize_for not in ("promo_roi", "net_incremental_revenue", "margin_impact"):
        raise ValueError(f"cannot optimize for {optimize_for}")
    hits = grid.agg(F.count(F.when(F.col("promo_roi") > 0, 1))).scalar()
    kept = grid.where((F.col("promo_roi") > 0) | (hits == 0))
    w = Window.partitionBy("category", "segment").orderBy(F.col(optimize_for).desc(), offer_position())
    return kept.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*SCENARIO_COLUMNS)


COMPARE_COLUMNS = ["promo_key", "promo_type", "discount_depth", "volume_lift_pct", "incremental_revenue",
                   "margin_impact", "total_promo_cost", "promo_roi", "net_incremental_revenue", "is_best"]


def compare_pair_offers(el: DataFrame, baselines: DataFrame, category: str, segment: str,
                        duration_weeks: int = 4, gross_margin: float = 0.35) -> DataFrame:
    """All seven offers for one pair, with the best ROI marked (ties to the earlier offer)."""
    pair_el = el.where((F.col("COMMODITY_DESC") == category) & (F.col("SEGMENT_NAME") == segment))
    pair_base = baselines.where((F.col("COMMODITY_DESC") == category) & (F.col("SEGMENT_NAME") == segment))
    rows = _pair_inputs(pair_el, pair_base).select("*", F.inline(offers_array()))
    scored = _score(rows, duration_weeks, gross_margin)
    w = Window.partitionBy("category", "segment").orderBy(F.col("promo_roi").desc(), offer_position())
    return scored.withColumn("is_best", F.row_number().over(w) == 1).select(*COMPARE_COLUMNS)


def promotion_pivot(grid: DataFrame, n: int = 3) -> DataFrame:
    """Offer × segment means of incremental revenue and ROI for the categories with most scenarios."""
    counts = grid.groupBy("category").agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.orderBy(F.col("_rows").desc(), "category").limit(n).select("category")
    return (grid.join(F.broadcast(top), on="category", how="left_semi")
            .groupBy("category", "promo_type", "segment")
            .agg(F.avg("incremental_revenue").alias("mean_incremental_revenue"),
                 F.avg("promo_roi").alias("mean_roi")))


def roi_matrix(best: DataFrame) -> DataFrame:
    """Best-offer ROI per pair with its category's mean ROI and the category order (highest first)."""
    with_mean = best.withColumn("row_mean", F.avg("promo_roi").over(Window.partitionBy("category")))
    order = with_mean.select("category", "row_mean").distinct().select(
        "category", F.dense_rank().over(Window.orderBy(F.col("row_mean").desc(), "category"))
        .cast("int").alias("category_order"))
    return with_mean.join(order, on="category").select("category", "segment", "promo_key", "promo_roi",
                                                       "row_mean", "category_order")


def top_opportunities(best: DataFrame, positive_margin: bool = False, n: int = 5) -> DataFrame:
    """The ``n`` best offers by ROI; optionally only margin-raising ones (all if none raises margin)."""
    rows = best
    if positive_margin:
        hits = best.agg(F.count(F.when(F.col("margin_impact") > 0, 1))).scalar()
        rows = best.where((F.col("margin_impact") > 0) | (hits == 0))
    order = [F.col("promo_roi").desc(), F.col("category"), F.col("segment"), offer_position()]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "segment", "promo_key", "promo_roi", "volume_lift_pct", "margin_impact")


def _fmt(col, places: int = 2) -> Column:
    return F.format_number(col, places)


def promotion_recommendations(best: DataFrame, grid: DataFrame, lift_min: float = 1.0,
                              waste_lift: float = 3.0, shift_ratio: float = 1.3, n_risks: int = 3,
                              risk_lift: float | None = 0.5) -> DataFrame:
    """Typed findings in a fixed order: high ROI, high sensitivity, margin risk, strategy shift, discount waste.

    Margin risks are the ``n_risks`` largest losses among offers that move
    volume by more than ``risk_lift`` percent (None: among all offers).
    """
    order_cols = [F.col("category"), F.col("segment"), offer_position()]

    hits = best.agg(F.count(F.when(F.col("volume_lift_pct") > lift_min, 1))).scalar()
    high_roi_rows = (best
                     .where(F.when(hits > 0, F.col("volume_lift_pct") > lift_min)
                            .otherwise(F.col("volume_lift_pct") > 0))
                     .orderBy(F.col("promo_roi").desc(), *order_cols).limit(3))
    high_roi = high_roi_rows.select(
        F.lit(1).alias("_t"), (-F.col("promo_roi")).alias("_o"),
        "category", "segment", "promo_key", F.col("promo_roi").alias("value"),
        F.concat(F.lit("HIGH ROI OPPORTUNITY: "), F.col("promo_type"), F.lit(" on "), F.col("category"),
                 F.lit(" for "), F.col("segment"), F.lit(" returns "), _fmt(F.col("promo_roi")),
                 F.lit(" per dollar spent, lifting volume "), _fmt(F.col("volume_lift_pct"), 1),
                 F.lit("% with margin impact "), _fmt(F.col("margin_impact")), F.lit(".")).alias("finding"),
        F.concat(F.lit("Prioritise "), F.col("promo_type"), F.lit(" for "), F.col("segment"),
                 F.lit(" shoppers in "), F.col("category"), F.lit(".")).alias("action"))

    sens_rows = (grid.where(F.col("promo_key") == "flat_10")
                 .orderBy(F.col("volume_lift_pct").desc(), *order_cols).limit(2))
    sensitivity = sens_rows.select(
        F.lit(2).alias("_t"), (-F.col("volume_lift_pct")).alias("_o"),
        "category", "segment", "promo_key", F.col("volume_lift_pct").alias("value"),
        F.concat(F.lit("HIGH SENSITIVITY: a 10% discount on "), F.col("category"), F.lit(" lifts "),
                 F.col("segment"), F.lit(" volume by "), _fmt(F.col("volume_lift_pct"), 1), F.lit("%.")).alias("finding"),
        F.concat(F.lit("Use short, shallow discounts on "), F.col("category"),
                 F.lit(" to drive traffic.")).alias("action"))

    moves = F.lit(True) if risk_lift is None else F.abs(F.col("volume_lift_pct")) > risk_lift
    risk_rows = (grid.where((F.col("margin_impact") < 0) & moves)
                 .orderBy(F.col("margin_impact").asc(), *order_cols).limit(n_risks))
    risk = risk_rows.select(
        F.lit(3).alias("_t"), F.col("margin_impact").alias("_o"),
        "category", "segment", "promo_key", F.col("margin_impact").alias("value"),
        F.concat(F.lit("MARGIN RISK: "), F.col("promo_type"), F.lit(" on "), F.col("category"), F.lit(" for "),
                 F.col("segment"), F.lit(" changes margin by "), _fmt(F.col("margin_impact")),
                 F.lit(".")).alias("finding"),
        F.concat(F.lit("Avoid "), F.col("promo_type"), F.lit(" on "), F.col("category"),
                 F.lit(" unless it serves a traffic goal.")).alias("action"))

    per_segment = grid.groupBy("segment").agg(
        F.avg(F.when(F.col("promo_key") == "flat_10", F.col("promo_roi"))).alias("_flat"),
        F.avg(F.when(F.col("promo_key") == "bundle", F.col("promo_roi"))).alias("_bundle"))
    shift_rows = per_segment.where((F.col("_flat") > 0) & (F.col("_bundle") > shift_ratio * F.col("_flat")))
    gain = 100.0 * (F.col("_bundle") / F.col("_flat") - 1.0)
    shift = shift_rows.select(
        F.lit(4).alias("_t"), F.lit(0.0).alias("_o"),
        F.lit(None).cast("string").alias("category"), "segment", F.lit("bundle").alias("promo_key"),
        gain.alias("value"),
        F.concat(F.lit("STRATEGY SHIFT: bundles return "), _fmt(F.col("_bundle")), F.lit(" per dollar for "),
                 F.col("segment"), F.lit(" against "), _fmt(F.col("_flat")), F.lit(" for 10% off (+"),
                 _fmt(gain, 0), F.lit("%).")).alias("finding"),
        F.concat(F.lit("Shift "), F.col("segment"), F.lit(" promotions from flat discounts to bundles.")).alias("action"))

    weak = grid.where((F.col("promo_key") == "flat_10") & (F.abs(F.col("volume_lift_pct")) < waste_lift))
    waste_rows = weak.groupBy("segment").agg(
        F.count_distinct("category").alias("_n"),
        F.array_join(F.slice(F.array_sort(F.collect_set("category")), 1, 3), ", ").alias("_cats")
    ).where(F.col("_n") >= 2)
    waste = waste_rows.select(
        F.lit(5).alias("_t"), F.lit(0.0).alias("_o"),
        F.lit(None).cast("string").alias("category"), "segment", F.lit("flat_10").alias("promo_key"),
        F.col("_n").cast("double").alias("value"),
        F.concat(F.lit("DISCOUNT WASTE: "), F.col("_n").cast("string"), F.lit(" categories barely respond to 10% off for "),
                 F.col("segment"), F.lit(" (for example "), F.col("_cats"), F.lit(").")).alias("finding"),
        F.concat(F.lit("Stop blanket discounts for "), F.col("segment"),
                 F.lit(" in these categories; use displays or loyalty rewards.")).alias("action"))

    allrows = high_roi.unionByName(sensitivity).unionByName(risk).unionByName(shift).unionByName(waste)
    w = Window.orderBy("_t", "_o", F.col("category").asc_nulls_first(), "segment", offer_position())
    return allrows.select(F.row_number().over(w).cast("int").alias("rank"),
                          F.when(F.col("_t") == 1, "HIGH ROI OPPORTUNITY").when(F.col("_t") == 2, "HIGH SENSITIVITY")
                          .when(F.col("_t") == 3, "MARGIN RISK").when(F.col("_t") == 4, "STRATEGY SHIFT")
                          .otherwise("DISCOUNT WASTE").alias("type"),
                          "category", "segment", "promo_key", "value", "finding", "action")


# Equivalent DuckDB SQL for the scenario grid and the best offers.  It reads
# the views ``elasticity_results`` and ``demand_baselines`` (the two inputs of
# the grid) and rounds half to even as the scoring does.
_OFFERS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{k}' AS promo_key, '{label}' AS promo_type, CAST({d} AS DOUBLE) AS d, "
    f"CAST({m} AS DOUBLE) AS m"
    for i, (k, label, d, m) in enumerate(OFFERS))

SCENARIO_GRID_SQL = f"""
WITH el AS (SELECT * FROM elasticity_results
            WHERE COMMODITY_DESC NOT IN ('COUPON/MISC ITEMS', 'MISC ITEMS', 'MISCELLANEOUS', 'COUPON',
                                         'NO COMMODITY DESCRIPTION')
              AND elasticity < -0.1),
cats AS (SELECT COMMODITY_DESC FROM demand_baselines
         WHERE COMMODITY_DESC IN (SELECT COMMODITY_DESC FROM el)
         GROUP BY COMMODITY_DESC ORDER BY sum(base_weekly_quantity) DESC, COMMODITY_DESC LIMIT 10),
p AS (SELECT el.COMMODITY_DESC AS category, el.SEGMENT_NAME AS segment, el.elasticity AS e,
        b.base_weekly_quantity AS q, b.base_avg_price AS p, b.base_weekly_revenue AS r
      FROM el JOIN demand_baselines b ON el.COMMODITY_DESC = b.COMMODITY_DESC AND el.SEGMENT_NAME = b.SEGMENT_NAME
      WHERE el.COMMODITY_DESC IN (SELECT COMMODITY_DESC FROM cats)
        AND q IS NOT NULL AND p IS NOT NULL AND r IS NOT NULL),
o AS ({_OFFERS_SQL}),
x AS (SELECT p.*, o.*, q * (1 - e * d) AS q2 FROM p, o),
v AS (SELECT *, r * 4 AS base_rev, q2 * p * (1 - d) * 4 AS promo_rev, p * 0.35 * q * 4 AS base_margin,
        p * (0.35 - d) * q2 * 4 AS promo_margin, d * p * q2 * 4 * m AS cost FROM x)
SELECT category, segment, promo_type, promo_key, d AS discount_depth, 4 AS duration_weeks, e AS elasticity,
  round_even(q, 0) AS base_weekly_qty, round_even(q2, 0) AS promo_weekly_qty,
  round_even(-100 * e * d, 1) AS volume_lift_pct, round_even((q2 - q) * 4, 0) AS incremental_units,
  round_even(base_rev, 2) AS baseline_revenue, round_even(promo_rev, 2) AS promo_revenue,
  round_even(promo_rev - base_rev, 2) AS incremental_revenue, round_even(base_margin, 2) AS baseline_margin,
  round_even(promo_margin, 2) AS promo_margin, round_even(promo_margin - base_margin, 2) AS margin_impact,
  round_even(CASE WHEN base_margin > 0 THEN 100 * (promo_margin - base_margin) / base_margin ELSE 0 END, 1)
    AS margin_impact_pct,
  round_even(cost, 2) AS total_promo_cost,
  round_even(CASE WHEN cost > 0 THEN (promo_rev - base_rev) / cost ELSE 0 END, 2) AS promo_roi,
  round_even(0.2 * (promo_rev - base_rev), 2) AS cannibalization_loss,
  round_even(0.8 * (promo_rev - base_rev), 2) AS net_incremental_revenue
FROM v
"""

BEST_PROMOTIONS_SQL = f"""
WITH g AS ({SCENARIO_GRID_SQL}),
o AS ({_OFFERS_SQL}),
k AS (SELECT g.*, o.pos FROM g JOIN o ON g.promo_key = o.promo_key
      WHERE g.promo_roi > 0 OR NOT EXISTS (SELECT 1 FROM g WHERE promo_roi > 0)),
r AS (SELECT *, row_number() OVER (PARTITION BY category, segment ORDER BY promo_roi DESC, pos) AS rn FROM k)
SELECT * EXCLUDE (pos, rn) FROM r WHERE rn = 1
"""

"""Runnable jobs: each takes a Spark session and the folder of raw feeds and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Every job reads
the raw feeds below ``data_dir`` and shares materialized stages with the other
jobs over the same folder (see ``stages.stages_for``).  Jobs that publish
tables write them below the results folder (``spark.basketlens.results.dir``, or a
folder inside the shared checkpoint folder), replacing earlier copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import budget, campaigns, demand, drivers, elasticity, feed_quality, planning, prepare, promotions, reports, response, segments
from basketlens.plans.stages import stages_for
from basketlens.session import results_dir
from basketlens.sources import feeds as feed_io
from basketlens.sources import results as result_io
from basketlens.streaming import clean_lines, live_campaigns

PAIR = demand.PAIR

# Output column lists of the jobs whose operator returns a wider frame.
LINE_PRICING_COLUMNS = ["BASKET_ID", "PRODUCT_ID", "QUANTITY", "SALES_VALUE", "UNIT_PRICE", "TOTAL_DISCOUNT",
                        "SHELF_PRICE", "SHELF_UNIT_PRICE", "DISCOUNT_DEPTH", "ON_PROMO", "HAS_RETAIL_DISC",
                        "HAS_COUPON_DISC"]
TIME_FEATURE_COLUMNS = ["BASKET_ID", "PRODUCT_ID", "WEEK_NO", "QUARTER", "MONTH_PROXY", "YEAR_HALF", "IS_FESTIVE"]
EXPOSURE_COLUMNS = ["BASKET_ID", "PRODUCT_ID", "STORE_ID", "WEEK_NO", "display_num", "mailer_num", "HAD_DISPLAY",
                    "HAD_MAILER"]
ENRICHED_COLUMNS = ["household_key", "BASKET_ID", "PRODUCT_ID", "SALES_VALUE", "DEPARTMENT", "COMMODITY_DESC",
                    "SUB_COMMODITY_DESC", "BRAND", "INCOME_DESC", "HOUSEHOLD_SIZE_DESC", "INCOME_NUMERIC",
                    "HH_SIZE_NUMERIC"]
RFM_DEMO_COLUMNS = ["household_key", "recency", "frequency", "monetary", "INCOME_DESC", "HOUSEHOLD_SIZE_DESC",
                    "INCOME_NUMERIC", "HH_SIZE_NUMERIC"]
SEGMENTED_LINE_COLUMNS = ["household_key", "BASKET_ID", "PRODUCT_ID", "WEEK_NO", "COMMODITY_DESC", "SEGMENT_NAME",
                          "CLUSTER"]
PANEL_COLUMNS = ["COMMODITY_DESC", "SEGMENT_NAME", "WEEK_NO", "log_quantity", "log_price", "promo_share",
                 "display_share", "mailer_share", "is_festive", "time_trend"]
ELIGIBLE_COLUMNS = ["COMMODITY_DESC", "SEGMENT_NAME", "elasticity", "elasticity_pvalue", "is_significant",
                    "n_observations"]
REPLAN_COLUMNS = ["COMMODITY_DESC", "SEGMENT_NAME", "optimal_discount", "optimal_discount_pct", "new_qty",
                  "volume_lift_pct", "base_profit", "optimized_profit", "profit_change", "profit_change_pct",
                  "promo_cost"]

# Budget range a user may choose when re-planning.
REPLAN_MIN, REPLAN_MAX, REPLAN_DEFAULT = 1000.0, 50000.0, 5000.0


def _p(spark: SparkSession, data_dir: str):
    return stages_for(spark, data_dir)


# Prepare ----------------------------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines without whole-row repeats and with positive sales and quantity."""
    return _p(spark, data_dir).cleaned_lines()


def line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and shelf prices, discounts, depth and promotion flags of every cleaned line."""
    return prepare.line_pricing(_p(spark, data_dir).cleaned_lines()).select(*LINE_PRICING_COLUMNS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalized catalog row per product."""
    return _p(spark, data_dir).products()


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per household with numeric income and household size."""
    return _p(spark, data_dir).demographics()


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter, month, year half and festive flag of every purchase line."""
    return prepare.time_features(_p(spark, data_dir).transactions()).select(*TIME_FEATURE_COLUMNS)


def promo_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display and mailer exposure of every cleaned line."""
    p = _p(spark, data_dir)
    return prepare.promo_exposure(p.cleaned_lines(), p.causal()).select(*EXPOSURE_COLUMNS)


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with product texts and household demographics."""
    p = _p(spark, data_dir)
    return prepare.enrich_lines(p.cleaned_lines(), p.products(), p.demographics()).select(*ENRICHED_COLUMNS)


def prepare_master_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the master lines, household measures, demographics and redemptions."""
    p = _p(spark, data_dir)
    p.rfm()
    p.clean_demo()
    p.redemptions()
    return p.master().select(*prepare.MASTER_COLUMNS)


def household_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary and promotion-response measures per household."""
    return _p(spark, data_dir).rfm()


def rfm_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household measures with demographics (null where a household has none)."""
    return _p(spark, data_dir).rfm_demo().select(*RFM_DEMO_COLUMNS)


def ingest_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eight feeds as tables and report rows, columns and repeated rows per feed."""
    return feed_io.ingest_raw_feeds(spark, data_dir, f"{results_dir(spark, data_dir).rstrip('/')}/raw")


def check_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rule that contradict others or point nowhere; publish them as ``quarantined_records``."""
    feeds = feed_io.read_all_feeds(spark, data_dir)
    bad = result_io.publish(feed_quality.quarantine(feed_quality.broken_rules(feeds)), results_dir(spark, data_dir), "quarantined_records")
    return feed_quality.feed_quality(feeds, bad)


# Segment ----------------------------------------------------------------------

def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight standardized clustering features per household."""
    return _p(spark, data_dir).scaled()


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cluster (k = 4, best of 10 seeded starts) per household."""
    return _p(spark, data_dir).clusters(4).labels


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the published household segments."""
    p = _p(spark, data_dir)
    return segments.cluster_silhouette(p.scaled(), p.segmented().select("household_key", "CLUSTER"))


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and inertia for k = 2..7 and the chosen k."""
    return _p(spark, data_dir).k_table()


def merge_small_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-cluster k-means labels after folding clusters under 3% into their nearest large cluster."""
    fit = _p(spark, data_dir).clusters(4)
    return segments.merge_small_clusters(fit.labels, fit.centroids)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household count and medians per published cluster."""
    return segments.cluster_profiles(_p(spark, data_dir).segmented())


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based segment name of every household's cluster."""
    return segments.segment_names(_p(spark, data_dir).segmented())


def segment_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, merge, name and publish the segmented household table."""
    return _p(spark, data_dir).segmented().select(*segments.SEGMENTED_COLUMNS)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per segment and their mean measures, rounded to two places."""
    return segments.segment_summary(_p(spark, data_dir).segmented())


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households and spend per segment, each with its percentage of the total."""
    return segments.segment_shares(_p(spark, data_dir).segmented())


def segment_rank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment medians of five purchase measures as average percentage ranks across segments."""
    return segments.segment_rank_profile(_p(spark, data_dir).segmented())


def segment_minmax_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment medians of five purchase measures scaled to 0..1 across segments."""
    return segments.segment_minmax_profile(_p(spark, data_dir).segmented())


def _largest_segment(segmented: DataFrame) -> str:
    """Name of the segment with the most households (ties by name); one scalar to the driver."""
    row = (segmented.groupBy("SEGMENT_NAME").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "SEGMENT_NAME").first())
    return row["SEGMENT_NAME"] if row else ""


def segment_kpis(spark: SparkSession, data_dir: str, segment: str | None = None) -> DataFrame:
    """Headline figures of one segment (the largest when none is named)."""
    seg = _p(spark, data_dir).segmented()
    return segments.segment_kpis(seg, segment if segment is not None else _largest_segment(seg))


def segment_demographics(spark: SparkSession, data_dir: str, segment: str | None = None) -> DataFrame:
    """Income and size counts within one segment (the largest when none is named)."""
    seg = _p(spark, data_dir).segmented()
    return segments.segment_demographics(seg, segment if segment is not None else _largest_segment(seg))


# Fit --------------------------------------------------------------------------

def attach_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master line with its household's segment and cluster."""
    return _p(spark, data_dir).segmented_lines().select(*SEGMENTED_LINE_COLUMNS)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand panel per category and segment."""
    return _p(spark, data_dir).weekly()


def demand_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median weekly quantity, revenue, prices and baskets per category and segment."""
    return _p(spark, data_dir).baselines()


def top_weekly_categories(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n categories with the most weekly baskets in the demand panel."""
    return demand.top_weekly_categories(_p(spark, data_dir).weekly(), n)


def top_basket_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n categories found in the most distinct baskets."""
    return demand.top_basket_categories(_p(spark, data_dir).master(), n)


def regression_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows of pairs with at least 20 weeks, numbered by a time trend."""
    return demand.regression_panel(_p(spark, data_dir).weekly()).select(*PANEL_COLUMNS)


def grouped_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand regression for every pair of the panel (no top-category cut)."""
    panel = demand.regression_panel(_p(spark, data_dir).weekly())
    return elasticity.demand_fit(panel, PAIR)


def estimate_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish elasticities of the 15 busiest categories, with the weekly panel."""
    p = _p(spark, data_dir)
    p.weekly()
    return p.elasticities().select(*elasticity.ELASTICITY_COLUMNS)


def category_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled elasticity per category for the 20 busiest categories."""
    return elasticity.category_elasticity(_p(spark, data_dir).weekly())


def elasticity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category by segment elasticities for a heat map, preferring significant negative ones."""
    return elasticity.elasticity_pivot(_p(spark, data_dir).elasticities())


def filtered_elasticity(spark: SparkSession, data_dir: str, min_obs: int = 20, sig_only: bool = True) -> DataFrame:
    """Elasticities with at least ``min_obs`` weeks, by default only significant ones; no fallback."""
    return elasticity.filtered_elasticity(_p(spark, data_dir).elasticities(), min_obs, sig_only)


def channel_median_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median discount, display and mailer effect per segment."""
    return elasticity.channel_median_effect(_p(spark, data_dir).elasticities())


def channel_mean_effect(spark: SparkSession, data_dir: str, min_obs: int = 20, sig_only: bool = True) -> DataFrame:
    """Mean discount, display and mailer effect per segment over the filtered elasticities."""
    return elasticity.channel_mean_effect(_p(spark, data_dir).elasticities(), min_obs, sig_only)


def sensitivity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most and three least price-sensitive pairs."""
    return elasticity.sensitivity_extremes(_p(spark, data_dir).elasticities())


def best_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promotion channel with the largest mean effect per segment."""
    return elasticity.best_channel(_p(spark, data_dir).elasticities())


def eligible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories and segments price-sensitive enough to promote."""
    return _p(spark, data_dir).eligible().select(*ELIGIBLE_COLUMNS)


# Explain ----------------------------------------------------------------------

def demand_drivers(spark: SparkSession, data_dir: str, category: str | None = None,
                   segment: str | None = None) -> DataFrame:
    """Driver rows of one category (the busiest when none is named), pooled over segments."""
    weekly = _p(spark, data_dir).weekly()
    if category is None:
        top = demand.top_weekly_categories(weekly, 1).first()
        category = top["COMMODITY_DESC"] if top else ""
    return drivers.demand_drivers(weekly, category, segment)


def top_category_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish driver rows of the eight busiest categories."""
    return _p(spark, data_dir).drivers().select("category", *drivers.DRIVER_COLUMNS, "r_squared")


def driver_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant driver effects as driver by category, with short headers."""
    return drivers.driver_pivot(_p(spark, data_dir).drivers())


def strongest_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest significant positive driver per category."""
    return drivers.strongest_driver(_p(spark, data_dir).drivers())


def driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers ranked by mean absolute significant effect."""
    return drivers.driver_ranking(_p(spark, data_dir).drivers())


# Score ------------------------------------------------------------------------

def score_promotions(spark: SparkSession, data_dir: str, requests: DataFrame | None = None, duration_weeks: int = 4,
                     gross_margin: float = 0.35) -> DataFrame:
    """Score the offers of ``requests`` (category, segment, promo_key); by default every offer for every fitted pair."""
    p = _p(spark, data_dir)
    el = p.elasticities()
    if requests is None:
        requests = el.select(F.col("COMMODITY_DESC").alias("category"), F.col("SEGMENT_NAME").alias("segment"),
                             F.explode(F.array(*[F.lit(k) for k in promotions.OFFER_KEYS])).alias("promo_key"))
    return promotions.score_promotions(requests, el, p.baselines(), duration_weeks, gross_margin)


def scenario_grid(spark: SparkSession, data_dir: str, categories: list[str] | None = None, segments: list[str] | None = None,
                  duration_weeks: int = 4, gross_margin: float = 0.35) -> DataFrame:
    """All offers for the eligible pairs of chosen categories and segments; nothing is published.

    Without ``categories``, the ten with most baseline volume are taken.
    """
    p = _p(spark, data_dir)
    chosen = p.eligible()
    if categories is not None:
        chosen = chosen.where(F.col("COMMODITY_DESC").isin(categories))
    if segments is not None:
        chosen = chosen.where(F.col("SEGMENT_NAME").isin(segments))
    return promotions.promotion_grid(chosen, p.baselines(), 10 if categories is None else len(categories),
                                     duration_weeks, gross_margin).select(*promotions.SCENARIO_COLUMNS)


def score_promotion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and publish all offers for the eligible pairs of the top ten categories."""
    return _p(spark, data_dir).grid().select(*promotions.SCENARIO_COLUMNS)


def best_promotions(spark: SparkSession, data_dir: str, optimize_for: str = "promo_roi") -> DataFrame:
    """Publish the best offer per pair by ROI; with another target, only return the best offers by it."""
    p = _p(spark, data_dir)
    best = p.best() if optimize_for == "promo_roi" else promotions.best_promotions(p.grid(), optimize_for)
    return best.select(*promotions.SCENARIO_COLUMNS)


def compare_pair_offers(spark: SparkSession, data_dir: str, category: str | None = None,
                        segment: str | None = None) -> DataFrame:
    """All offers for one pair; by default the pair whose best offer has the highest ROI."""
    p = _p(spark, data_dir)
    if category is None or segment is None:
        top = promotions.top_opportunities(p.best(), n=1).first()
        category, segment = (top["category"], top["segment"]) if top else ("", "")
    return promotions.compare_pair_offers(p.elasticities(), p.baselines(), category, segment)


def promotion_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer by segment means of incremental revenue and ROI for the categories with most scenarios."""
    return promotions.promotion_pivot(_p(spark, data_dir).grid())


def roi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-offer ROI per category and segment, categories ordered by mean ROI."""
    return promotions.roi_matrix(_p(spark, data_dir).best())


def top_opportunities(spark: SparkSession, data_dir: str, positive_margin: bool = False) -> DataFrame:
    """The five best offers by ROI, optionally only margin-raising ones."""
    return promotions.top_opportunities(_p(spark, data_dir).best(), positive_margin)


def promotion_recommendations(spark: SparkSession, data_dir: str, n_risks: int = 3, risk_lift: float | None = 0.5) -> DataFrame:
    """Typed findings from the best offers and the scenario grid."""
    p = _p(spark, data_dir)
    return promotions.promotion_recommendations(p.best(), p.grid(), n_risks=n_risks, risk_lift=risk_lift)


# Allocate ---------------------------------------------------------------------

def allocation_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible elasticities with median weekly quantity, revenue and price per pair."""
    return _p(spark, data_dir).allocation_inputs()


def default_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten percent of four weeks of baseline revenue over the allocation pairs."""
    return budget.default_budget(_p(spark, data_dir).allocation_inputs())


def allocate_budget(spark: SparkSession, data_dir: str, total_budget: float | None = None) -> DataFrame:
    """Allocate the budget (default: ten percent of four weeks of revenue) and publish the plan."""
    plan = _p(spark, data_dir).plan(total_budget)
    return result_io.publish(plan, results_dir(spark, data_dir), "optimization_results").select(*budget.PLAN_COLUMNS)


def replan_budget(spark: SparkSession, data_dir: str, total_budget: float = REPLAN_DEFAULT) -> DataFrame:
    """Re-plan for a budget between 1,000 and 50,000 and overwrite the saved plan."""
    if not REPLAN_MIN <= total_budget <= REPLAN_MAX:
        raise ValueError(f"budget must lie between {REPLAN_MIN:,.0f} and {REPLAN_MAX:,.0f}")
    plan = _p(spark, data_dir).plan(float(total_budget))
    return result_io.publish(plan, results_dir(spark, data_dir), "optimization_results").select(*REPLAN_COLUMNS)


def evaluate_plan(spark: SparkSession, data_dir: str, plan: DataFrame | None = None) -> DataFrame:
    """Profit and cost of ``plan`` (category, segment, discount), by default of the optimal plan."""
    p = _p(spark, data_dir)
    if plan is None:
        plan = p.plan().select(*PAIR, F.col("optimal_discount").alias("discount"))
    return budget.evaluate_plan(p.allocation_inputs(), plan)


def allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of baseline profit, optimized profit and spend of the default plan."""
    p = _p(spark, data_dir)
    return budget.allocation_summary(p.plan(), p.budget_value().scalar())


def profit_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline profit, volume lift, promotion cost and optimized profit of the default plan."""
    return budget.profit_waterfall(_p(spark, data_dir).plan())


def active_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funded pairs of the default plan, deepest discount first, with their share of spend."""
    return budget.active_allocations(_p(spark, data_dir).plan())


def allocation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, profit lift and the discount of the best pair in the default plan."""
    return budget.allocation_kpis(_p(spark, data_dir).plan())


def budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimal profit and spend for budgets of 1,000 to 50,000."""
    return budget.budget_sweep(_p(spark, data_dir).allocation_inputs())


# Reports ----------------------------------------------------------------------

def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, households, products, departments and week range of the master lines."""
    p = _p(spark, data_dir)
    return reports.dataset_profile(p.master(), p.rfm())


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, baskets and mean line value per week."""
    return reports.weekly_revenue(_p(spark, data_dir).master())


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten departments with the most revenue."""
    return reports.top_departments(_p(spark, data_dir).master())


def top_revenue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen categories with the most revenue."""
    return reports.top_revenue_categories(_p(spark, data_dir).master())


def promo_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines at full price and discounted."""
    return reports.promo_split(_p(spark, data_dir).master())


def discount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount depth of promoted lines in fifty equal-width bins."""
    return reports.discount_histogram(_p(spark, data_dir).master())


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of household recency, frequency and spend."""
    return reports.rfm_histograms(_p(spark, data_dir).rfm())


def channel_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines with a retail discount, coupon, display or mailer."""
    return reports.channel_exposure(_p(spark, data_dir).master())


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of unit price for the ten categories with the most revenue."""
    return reports.price_distribution(_p(spark, data_dir).master())


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of revenue, baskets, promotions and leading department and category."""
    p = _p(spark, data_dir)
    return reports.sales_summary(p.master(), p.rfm())


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households, segments, modelled categories and scored scenarios."""
    p = _p(spark, data_dir)
    return reports.overview_kpis(p.segmented(), p.elasticities(), p.grid())


def campaign_redemption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions per targeted household and share of late redemptions per campaign type."""
    p = _p(spark, data_dir)
    return campaigns.campaign_redemption_rates(p.feed("coupon_redempt"), p.feed("campaign_table"), p.feed("campaign_desc"))


def measure_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in spending of targeted households during each campaign, less that of the others."""
    p = _p(spark, data_dir)
    return campaigns.campaign_lift(p.cleaned_lines(), p.feed("campaign_table"), p.feed("campaign_desc"))


def target_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three coupons of a campaign that best match what each targeted household bought before it."""
    p = _p(spark, data_dir)
    return campaigns.matching_coupons(p.cleaned_lines(), p.feed("coupon"), p.feed("campaign_table"), p.feed("campaign_desc"))


# Planning -----------------------------------------------------------------------

def bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought together in five baskets or more, with their lift over chance."""
    return planning.bundle_candidates(_p(spark, data_dir).cleaned_lines())


def cross_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction of each category's weekly demand to every other category's price."""
    p = _p(spark, data_dir)
    return planning.cross_price_effects(p.cleaned_lines(), p.products())


def size_promotion_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per test group that prove a 10% rise in spending, per category."""
    p = _p(spark, data_dir)
    return planning.promotion_test_sizes(p.cleaned_lines(), p.products())


def forecast_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category for the coming eight weeks, and the same forecast for the latest eight."""
    p = _p(spark, data_dir)
    return planning.weekly_demand_forecast(p.cleaned_lines(), p.products())


# Response to promotions -----------------------------------------------------------

def measure_stockpiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether discounts make households buy more of a category, or only earlier."""
    p = _p(spark, data_dir)
    return response.stockpiling(p.cleaned_lines(), p.products())


def measure_exposure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold with a display or mailer against other stores in the same week, per category."""
    p = _p(spark, data_dir)
    return response.exposure_lift(p.cleaned_lines(), p.products(), p.causal())


def predict_lapsing_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each household stays away for the coming eight weeks, and how the same prediction did before."""
    return response.lapsing_households(_p(spark, data_dir).cleaned_lines())


def track_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households and revenue by segment in the first and in the second year."""
    return response.segment_moves(_p(spark, data_dir).master())


def validate_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the demand regressions in the last 26 weeks when fitted on the weeks before."""
    return elasticity.prediction_errors(demand.regression_panel(_p(spark, data_dir).weekly()))


# Whole runs and result tables ---------------------------------------------------

def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, segment, fit, score, allocate and explain; one row per published table.

    Each job below publishes its tables as it runs; the result lists them.
    """
    for publishing_job in (prepare_master_lines, segment_households, estimate_elasticities, score_promotion_grid,
                           best_promotions, allocate_budget, top_category_drivers):
        publishing_job(spark, data_dir)
    return published_tables(spark, results_dir(spark, data_dir))


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stage, table name, rows and columns of every published table below ``root``; a missing one is an error."""
    frames = []
    for stage, names in result_io.PUBLISHED_TABLES.items():
        for name in names:
            table = result_io.load_result(spark, root, name)
            frames.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "n_rows",
                F.lit(len(table.columns)).alias("n_columns")))
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report tables by name; one row per table with its rows and columns.

    Report tables of this data that are missing are published first; the
    budget plan is left alone and comes back typed and empty when it has not
    been written.
    """
    root = results_dir(spark, data_dir)
    publishers = {"rfm_segmented": segment_households, "elasticity_results": estimate_elasticities,
                  "weekly_demand": estimate_elasticities, "simulation_results": score_promotion_grid,
                  "optimal_promos": best_promotions}
    for name, job in publishers.items():
        if not result_io.table_exists(spark, root, name):
            job(spark, data_dir)
    loaded = result_io.load_results(spark, root)
    frames = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        for name, df in loaded.items()]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def expire_old_results(spark: SparkSession, data_dir: str, keep_hours: float = 24.0) -> DataFrame:
    """Delete copies of the result tables that this application wrote and replaced over ``keep_hours`` ago; one row per copy found."""
    return result_io.expire_copies(spark, results_dir(spark, data_dir), keep_hours)


# Streaming --------------------------------------------------------------------

def _line_stream(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None, str, str]:
    """Folder and file pattern of the purchase-line feed, and the result and progress folders of stream ``name``.

    Progress lies within the result folder: whoever removes the results, or
    chooses another folder for them, starts the stream anew.
    """
    folder = f"{results_dir(spark, data_dir).rstrip('/')}/{name}_stream"
    source, pattern = feed_io.feed_path(data_dir, "transaction_data"), None
    if result_io.is_file(spark, source):
        # A feed stored as one file: stream its folder, limited to that file name.
        source, pattern = os.path.split(source)
    return source, pattern, folder, f"{folder}/_progress"


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the purchase-line feed as a stream and return the cleaned table written so far.

    Calling this again resumes the same stream: files already processed are
    skipped and no line is written twice.
    """
    source, pattern, sink, checkpoint = _line_stream(spark, data_dir, "clean_lines")
    return clean_lines.run_clean_lines(spark, source, sink, checkpoint, file_pattern=pattern)


def monitor_live_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, baskets and revenue per running campaign and day, from the purchase lines that have arrived so far."""
    source, pattern, folder, checkpoint = _line_stream(spark, data_dir, "live_campaigns")
    p = _p(spark, data_dir)
    return live_campaigns.follow_campaigns(spark, source, folder, checkpoint, p.feed("campaign_table"), p.feed("campaign_desc"),
                                           file_pattern=pattern)

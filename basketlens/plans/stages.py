"""The job's stages, wired from the raw feeds to every result table.

``StagePlan`` follows the data flow of the application:

    raw feeds -> master lines -> household measures -> segments
                      `-> weekly demand per category and segment
                              -> elasticities and baselines -> scenarios -> best offers
                              -> allocation inputs -> budget plan
                              -> demand drivers

Each stage is built once per plan and materialized: stages whose output
is a published result table are written there once and read back; the other
stages take a reliable checkpoint in the shared checkpoint folder.  Later
stages start from stored data rather than from a growing plan, and a lost
executor never forces a rerun from the raw feeds.  ``stages_for`` keeps one plan per Spark
application and data folder, so separate report queries over the same data
share the expensive stages (clustering, regression fits).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import budget, demand, drivers, elasticity, households, prepare, promotions, segments
from basketlens.session import cut_lineage, data_folder, ensure_checkpoint_dir, results_dir, ship_package
from basketlens.sources import results as result_io
from basketlens.sources.feeds import FEEDS, ROW_ORDER, feed_path, read_feed


class StagePlan:
    """Stages over one data folder; every stage is computed at most once."""

    def __init__(self, spark: SparkSession, data_dir: str, min_baskets: int = 5, k: int | None = None,
                 starts: int = 10, seed: int = 42):
        """``k`` None picks the cluster count by silhouette."""
        self.spark = spark
        self.data_dir = data_dir
        self.min_baskets = min_baskets
        self.k = k
        self.starts = starts
        self.seed = seed
        self._done: dict[str, object] = {}
        self._published_at: dict[str, str] = {}
        self._lock = threading.RLock()
        ensure_checkpoint_dir(spark)
        ship_package(spark)
        self.results_root = results_dir(spark, data_dir)

    def _published(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as result table ``name`` (replacing any earlier copy) and read it back."""
        stored = result_io.publish(df, self.results_root, name, partition_by)
        self._published_at[name] = result_io.table_location(self.spark, self.results_root, name)
        return stored.select(*df.columns)

    def is_current(self) -> bool:
        """Whether every table this plan has published is still the one that readers find, with its files."""
        return all(result_io.table_location(self.spark, self.results_root, name) == path and result_io.path_exists(self.spark, path)
                   for name, path in self._published_at.items())

    def _once(self, name: str, build):
        with self._lock:
            if name not in self._done:
                self._done[name] = build()
            return self._done[name]

    # Raw feeds ------------------------------------------------------------
    def feed(self, name: str, with_order: bool = False) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name, with_order=with_order)

    def transactions(self) -> DataFrame:
        return self.feed("transaction_data")

    def products(self) -> DataFrame:
        return prepare.clean_products(self.feed("product", with_order=True), ROW_ORDER)

    def demographics(self) -> DataFrame:
        return prepare.clean_demographics(self.feed("hh_demographic", with_order=True), ROW_ORDER)

    def causal(self) -> DataFrame:
        return self.feed("causal_data", with_order=True)

    # Prepare --------------------------------------------------------------
    def cleaned_lines(self) -> DataFrame:
        return self._once("lines", lambda: prepare.clean_transactions(self.transactions()))

    def master(self) -> DataFrame:
        """Cleaned, priced, enriched lines with exposure and week features."""
        return self._once("master", lambda: self._published("master_transactions", prepare.prepare_master_lines(
            self.transactions(), self.feed("product", with_order=True),
            self.feed("hh_demographic", with_order=True), self.causal(), ROW_ORDER), ["QUARTER"]))

    def rfm(self) -> DataFrame:
        return self._once("rfm", lambda: self._published("rfm_table", households.household_rfm(self.master())))

    def clean_demo(self) -> DataFrame:
        return self._once("demo", lambda: self._published("demographics", self.demographics()))

    def redemptions(self) -> DataFrame:
        """The coupon redemption feed, copied unchanged to the results."""
        return self._once("redemptions", lambda: self._published("coupon_redemptions", self.feed("coupon_redempt")))

    def rfm_demo(self) -> DataFrame:
        return self._once("rfm_demo", lambda: households.rfm_demographics(self.rfm(), self.clean_demo()))

    # Segment --------------------------------------------------------------
    def scaled(self) -> DataFrame:
        return self._once("scaled", lambda: cut_lineage(segments.scaled_features(self.rfm())))

    def _segmentation(self):
        def build():
            seg, k_table = segments.segment_households(self.rfm_demo(), k=self.k, starts=self.starts,
                                                       seed=self.seed, scaled=self.scaled())
            return (self._published("rfm_segmented", seg),
                    cut_lineage(k_table) if k_table is not None else None)
        return self._once("segmentation", build)

    def clusters(self, k: int):
        """K-means with a fixed cluster count (labels, centroids and cost), without merging."""
        def build():
            fit = segments.household_clusters(self.scaled(), k=k, starts=self.starts, seed=self.seed)
            fit.labels = cut_lineage(fit.labels)
            return fit
        return self._once(f"kmeans-{k}", build)

    def segmented(self) -> DataFrame:
        return self._segmentation()[0]

    def k_table(self) -> DataFrame | None:
        return self._segmentation()[1]

    # Fit ------------------------------------------------------------------
    def segmented_lines(self) -> DataFrame:
        return demand.attach_segments(self.master(), self.segmented())

    def weekly(self) -> DataFrame:
        return self._once("weekly", lambda: self._published(
            "weekly_demand", demand.weekly_demand(self.segmented_lines(), self.min_baskets)))

    def elasticities(self) -> DataFrame:
        """Elasticities of the 15 busiest categories (pairs with at least 20 weeks)."""
        return self._once("elasticities", lambda: self._published(
            "elasticity_results", elasticity.estimate_elasticities(self.weekly(), 15, 20)))

    def baselines(self) -> DataFrame:
        return self._once("baselines", lambda: cut_lineage(demand.demand_baselines(self.weekly())))

    def eligible(self) -> DataFrame:
        return budget.eligible_pairs(self.elasticities())

    # Score ----------------------------------------------------------------
    def grid(self) -> DataFrame:
        """All offers for the eligible pairs of the ten categories with most baseline volume."""
        return self._once("grid", lambda: self._published(
            "simulation_results", promotions.promotion_grid(self.eligible(), self.baselines(), 10)))

    def best(self) -> DataFrame:
        """Best offer per pair by ROI."""
        return self._once("best", lambda: self._published(
            "optimal_promos", promotions.best_promotions(self.grid(), "promo_roi")))

    # Allocate -------------------------------------------------------------
    def allocation_inputs(self) -> DataFrame:
        return self._once("alloc-in", lambda: cut_lineage(
            budget.allocation_inputs(self.eligible(), self.weekly())))

    def plan(self, total_budget: float | None = None) -> DataFrame:
        return self._once(f"plan-{total_budget}", lambda: cut_lineage(
            budget.allocate_budget(self.allocation_inputs(), total_budget)))

    def budget_value(self, total_budget: float | None = None) -> DataFrame:
        if total_budget is None:
            return budget.default_budget(self.allocation_inputs())
        return self.spark.range(1).select(F.lit(float(total_budget)).alias("budget"))

    # Explain --------------------------------------------------------------
    def drivers(self) -> DataFrame:
        """Driver rows of the eight busiest categories."""
        return self._once("drivers", lambda: self._published(
            "demand_drivers", drivers.top_category_drivers(self.weekly(), 8)))


_PLANS: dict[tuple, tuple[tuple, StagePlan]] = {}
_REGISTRY_LOCK = threading.Lock()


def _feed_state(spark: SparkSession, data_dir: str) -> tuple:
    """Size, number of files and time of change of every feed."""
    return tuple(result_io.path_state(spark, feed_path(data_dir, name)) for name in FEEDS)


def stages_for(spark: SparkSession, data_dir: str, **options) -> StagePlan:
    """The shared stage plan of this Spark application over ``data_dir``.

    A new one is made on first use, and whenever the feeds, the results folder
    or a published table have changed since.
    """
    key = (spark.sparkContext.applicationId, data_folder(data_dir), tuple(sorted(options.items())))
    state = (results_dir(spark, data_dir), _feed_state(spark, data_dir))
    with _REGISTRY_LOCK:
        known = _PLANS.get(key)
        if known is None or known[0] != state or not known[1].is_current():
            _PLANS[key] = (state, StagePlan(spark, data_dir, **options))
        return _PLANS[key][1]

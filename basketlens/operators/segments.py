"""Household segmentation: standardized features, k-means, silhouette, merging and naming.

Clustering runs as distributed k-means passes (see ``kmeans``).  Only
k-sized results (cluster sizes, centroids, medians per cluster) reach the
driver; household rows always stay in DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_even
from basketlens.functions.stats import exact_quantiles
from basketlens.operators.households import HOUSEHOLD_RFM_SQL
from basketlens.operators.kmeans import assign_clusters, assign_many, best_runs, fit_many, settle
from basketlens.operators.silhouette import silhouettes
from basketlens.session import cut_lineage

CLUSTER_FEATURES = ["recency", "frequency", "monetary", "avg_spend_per_visit", "avg_discount_depth",
                    "promo_purchase_rate", "discount_sensitivity", "unique_departments"]
PROFILE_FEATURES = ["frequency", "monetary", "avg_spend_per_visit", "promo_purchase_rate",
                    "discount_sensitivity"]

# Segment names in rule order, and the suffix that marks a repeated name.
PREMIUM = "Premium Loyalists"
DEAL_BIG = "Deal-Seeking Big Spenders"
BUDGET = "Budget Deal Hunters"
AT_RISK = "At-Risk / Lapsing"
FREQUENT = "Frequent Low Spenders"
OCCASIONAL = "Occasional Buyers"
REPEAT_SUFFIX = " (B)"


def scaled_features(rfm: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Null to 0, then z-score each feature with the population deviation (constant gives 0)."""
    features = features or CLUSTER_FEATURES
    filled = rfm.select("household_key",
                        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])
    stats = filled.agg(F.struct(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                                *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)])).scalar()
    z = [F.when(stats[f"s{i}"] > 0, (F.col(f) - stats[f"m{i}"]) / stats[f"s{i}"]).otherwise(F.lit(0.0))
         for i, f in enumerate(features)]
    return filled.select("household_key", F.array(*z).alias("features"))


class ClusterFit:
    """A k-means result: labels per household, centroids and the squared-distance cost."""

    def __init__(self, labels: DataFrame, centroids: list[list[float]], cost: float, k: int):
        self.labels = labels
        self.centroids = centroids
        self.cost = cost
        self.k = k

    def centroid_frame(self, spark) -> DataFrame:
        rows = [(i, [float(v) for v in c]) for i, c in enumerate(self.centroids)]
        return spark.createDataFrame(rows, "CLUSTER int, centroid array<double>")


def household_clusters(scaled: DataFrame, k: int = 4, starts: int = 10, seed: int = 42,
                       max_iter: int = 300, tol: float = 1e-4) -> ClusterFit:
    """K-means on the standardized features; the seeded k-means++ start with the lowest cost wins."""
    runs = fit_many(scaled, [k], starts, seed=seed, max_iter=max_iter, tol=tol)
    best = settle(scaled, [best_runs(runs)[k]])[0]
    centers = [list(map(float, c)) for c in best.centers]
    return ClusterFit(assign_clusters(scaled, centers), centers, float(best.cost), k)


def clustering_cost(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum of squared distances to the mean of each cluster (one row: ``inertia``)."""
    joined = scaled.join(labels, on="household_key")
    exploded = joined.select("CLUSTER", F.posexplode("features").alias("dim", "x"))
    per_dim = exploded.groupBy("CLUSTER", "dim").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss"))
    return per_dim.agg(F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n")).alias("inertia"))


def cluster_silhouette(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean Euclidean silhouette of one labeling (``CLUSTER``); one row: ``silhouette``."""
    return silhouettes(scaled, labels, ["CLUSTER"]).select("silhouette")


def select_k(scaled: DataFrame, k_values: list[int] | None = None, starts: int = 10, seed: int = 42) -> tuple[DataFrame, dict[int, ClusterFit]]:
    """Silhouette and inertia for each k; ``chosen`` marks the first maximum silhouette.

    All k values and starts are fitted together (one scan per pass); the
    lowest-cost start per k is labelled, and the silhouettes of all those
    labelings share the passes over the households.
    """
    spark = scaled.sparkSession
    k_values = k_values or list(range(2, 8))
    best = best_runs(fit_many(scaled, k_values, starts, seed=seed))
    settle(scaled, [best[k] for k in k_values])
    fits = {}
    for k in k_values:
        run = best[k]
        centers = [list(map(float, c)) for c in run.centers]
        fits[k] = ClusterFit(assign_clusters(scaled, centers), centers, float(run.cost), k)
    all_labels = assign_many(scaled, {f"k{k}": fits[k].centroids for k in k_values})
    sil = {r["labeling"]: r["silhouette"] for r in
           silhouettes(scaled, all_labels, [f"k{k}" for k in k_values]).collect()}
    rows = [(k, sil.get(f"k{k}"), fits[k].cost) for k in k_values]
    top = None
    for k, value, _ in rows:
        if value is not None and (top is None or value > top[1]):
            top = (k, value)
    table = spark.createDataFrame(
        [(k, value, inertia, top is not None and k == top[0]) for k, value, inertia in rows],
        "k int, silhouette double, inertia double, chosen boolean")
    return table, fits


def merge_plan(sizes: dict[int, int], centroids: list[list[float]], min_pct: float = 0.03) -> dict[int, int]:
    """Old label to new label after folding small clusters into their nearest large one.

    Works on k-sized inputs: cluster sizes and centroids.  Ties in distance go
    to the bigger cluster, then to the lower label.  Labels are renumbered
    from 0 by ascending old label only when something merged.
    """
    total = sum(sizes.values())
    labels = sorted(sizes)
    small = [c for c in labels if total and sizes[c] / total < min_pct]
    large = [c for c in labels if c not in small]
    if not small or not large:
        return {c: c for c in labels}
    target = {}
    for c in small:
        best = None
        for d in large:
            dist = math.dist(centroids[c], centroids[d])
            cand = (dist, -sizes[d], d)
            if best is None or cand < best:
                best = cand
        target[c] = best[2]
    remaining = sorted(large)
    renum = {old: new for new, old in enumerate(remaining)}
    return {c: renum[target.get(c, c)] for c in labels}


def merge_small_clusters(labels: DataFrame, centroids: list[list[float]], min_pct: float = 0.03) -> DataFrame:
    """Fold clusters under ``min_pct`` of households into the nearest large cluster."""
    spark = labels.sparkSession
    sizes = {r["CLUSTER"]: r["n"] for r in labels.groupBy("CLUSTER").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = merge_plan(sizes, centroids, min_pct)
    mapping = spark.createDataFrame([(int(o), int(n)) for o, n in plan.items()], "CLUSTER int, _new int")
    return (labels.join(F.broadcast(mapping), on="CLUSTER", how="left")
            .select("household_key", F.col("_new").cast("int").alias("CLUSTER")))


PROFILE_MEDIANS = [("recency", "med_recency"), ("frequency", "med_frequency"), ("monetary", "med_monetary"),
                   ("discount_sensitivity", "med_discount_sensitivity"), ("promo_purchase_rate", "med_promo_rate")]


def long_medians(df: DataFrame, keys: list[str], columns: list[tuple[str, str]]) -> DataFrame:
    """Exact medians of several columns per group, in long form (keys, measure, value)."""
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(col).cast("double").alias("value"))
        for col, name in columns])).alias("_m")).select(*keys, "_m.measure", "_m.value")
    return exact_quantiles(stacked, keys + ["measure"], "value", [0.5], ["median"])


def cluster_profiles(households: DataFrame) -> DataFrame:
    """Per cluster: household count and exact medians of five purchase measures."""
    counts = households.groupBy("CLUSTER").agg(F.count(F.lit(1)).alias("count"))
    med = long_medians(households, ["CLUSTER"], PROFILE_MEDIANS)
    wide = med.groupBy("CLUSTER").pivot("measure", [n for _, n in PROFILE_MEDIANS]).agg(F.first("median"))
    return (counts.join(wide, on="CLUSTER", how="left")
            .select(F.col("CLUSTER").cast("int"), F.col("count").cast("bigint"),
                    *[F.col(n).cast("double") for _, n in PROFILE_MEDIANS]))


def name_clusters(profiles: DataFrame) -> DataFrame:
    """Segment name per cluster from its medians relative to the other clusters (k rows)."""
    cuts = profiles.agg(F.struct(*[F.median(n).alias(n) for _, n in PROFILE_MEDIANS])).scalar()
    p = profiles

    def high(n):
        return F.col(n) > cuts[n]

    base = (F.when(high("med_monetary") & ~high("med_promo_rate"), F.lit(PREMIUM))
            .when(high("med_monetary") & high("med_promo_rate"), F.lit(DEAL_BIG))
            .when(high("med_promo_rate"), F.lit(BUDGET))
            .when(high("med_recency"), F.lit(AT_RISK))
            .when(high("med_frequency"), F.lit(FREQUENT))
            .otherwise(F.lit(OCCASIONAL)))
    named = p.withColumn("_base", base)
    order = Window.partitionBy("_base").orderBy(F.col("med_monetary").desc_nulls_last(), F.col("CLUSTER"))
    return named.select("CLUSTER", F.when(F.row_number().over(order) == 1, F.col("_base"))
                        .otherwise(F.concat(F.col("_base"), F.lit(REPEAT_SUFFIX))).alias("SEGMENT_NAME"))


def segment_names(households: DataFrame) -> DataFrame:
    """Attach the rule-based segment name to every household (needs RFM columns and CLUSTER)."""
    names = name_clusters(cluster_profiles(households))
    return (households.select("household_key", "CLUSTER")
            .join(F.broadcast(names), on="CLUSTER", how="left")
            .select("household_key", "CLUSTER", "SEGMENT_NAME"))


SEGMENTED_COLUMNS = ["household_key", "recency", "frequency", "monetary", "avg_spend_per_visit",
                     "avg_discount_depth", "promo_purchase_rate", "discount_sensitivity", "unique_departments",
                     "INCOME_DESC", "HOUSEHOLD_SIZE_DESC", "CLUSTER", "SEGMENT_NAME"]


def segment_households(rfm_demo: DataFrame, k: int | None = None, starts: int = 10, seed: int = 42,
                       min_pct: float = 0.03,
                       scaled: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Cluster, merge tiny clusters and name segments.

    ``k`` None chooses the cluster count by the first maximum silhouette over
    2..7.  Returns the segmented households and the k table (None when k is
    given).  ``scaled`` may pass features already standardized from the same
    households.
    """
    rfm_demo = cut_lineage(rfm_demo)
    scaled = scaled if scaled is not None else cut_lineage(scaled_features(rfm_demo))
    k_table = None
    if k is None:
        k_table, fits = select_k(scaled, starts=starts, seed=seed)
        chosen = k_table.where("chosen").first()
        fit = fits[chosen["k"]] if chosen else fits[min(fits)]
    else:
        fit = household_clusters(scaled, k=k, starts=starts, seed=seed)
    merged = cut_lineage(merge_small_clusters(fit.labels, fit.centroids, min_pct))
    with_cluster = rfm_demo.join(merged, on="household_key", how="inner")
    named = segment_names(with_cluster)
    out = with_cluster.drop("CLUSTER").join(named, on="household_key", how="inner")
    return out.select(*SEGMENTED_COLUMNS), k_table


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: households and means of the profile measures, rounded half to even to 2 places."""
    means = [("recency", "avg_recency"), ("frequency", "avg_frequency"), ("monetary", "avg_monetary"),
             ("avg_spend_per_visit", "avg_basket"), ("avg_discount_depth", "avg_discount_depth"),
             ("promo_purchase_rate", "promo_rate"), ("discount_sensitivity", "discount_sensitivity")]
    return segmented.groupBy("SEGMENT_NAME").agg(
        F.count(F.lit(1)).alias("households"),
        *[round_half_even(F.avg(c), 2).alias(n) for c, n in means])


def segment_shares(segmented: DataFrame) -> DataFrame:
    """Households and revenue per segment, each with its percentage of the total."""
    per = segmented.groupBy("SEGMENT_NAME").agg(F.count(F.lit(1)).alias("households"),
                                                F.sum("monetary").alias("total_revenue"))
    totals = per.agg(F.struct(F.sum("households").alias("h"), F.sum("total_revenue").alias("r"))).scalar()
    return (per.withColumn("_h", totals["h"]).withColumn("_r", totals["r"])
            .select("SEGMENT_NAME", "households", "total_revenue",
                    (F.lit(100.0) * F.col("households") / F.col("_h")).alias("household_pct"),
                    F.when(F.col("_r") != 0, F.lit(100.0) * F.col("total_revenue") / F.col("_r")).alias("revenue_pct")))


def segment_profile_medians(segmented: DataFrame) -> DataFrame:
    """Exact median of each profile feature per segment (SEGMENT_NAME, feature, median_value)."""
    med = long_medians(segmented, ["SEGMENT_NAME"], [(f, f) for f in PROFILE_FEATURES])
    return med.select("SEGMENT_NAME", F.col("measure").alias("feature"), F.col("median").alias("median_value"))


def segment_rank_profile(segmented: DataFrame) -> DataFrame:
    """Segment medians as percentage ranks (average rank of ties / number of segments)."""
    med = segment_profile_medians(segmented)
    by_feature = Window.partitionBy("feature")
    ordered = by_feature.orderBy("median_value")
    ties = Window.partitionBy("feature", "median_value")
    return med.select(
        "SEGMENT_NAME", "feature", "median_value",
        ((F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
         / F.count(F.lit(1)).over(by_feature)).alias("pct_rank"))


def segment_minmax_profile(segmented: DataFrame) -> DataFrame:
    """Segment medians scaled to 0..1 by min and max across segments."""
    med = segment_profile_medians(segmented)
    w = Window.partitionBy("feature")
    lo, hi = F.min("median_value").over(w), F.max("median_value").over(w)
    return med.select("SEGMENT_NAME", "feature", "median_value",
                      ((F.col("median_value") - lo) / (hi - lo + F.lit(1e-9))).alias("scaled"))


def segment_kpis(segmented: DataFrame, segment: str) -> DataFrame:
    """Headline figures of one segment; an unknown segment gives 0 households and null means."""
    one = segmented.where(F.col("SEGMENT_NAME") == F.lit(segment))
    return one.agg(
        F.count(F.lit(1)).alias("households"), F.avg("monetary").alias("avg_spend"),
        F.avg("frequency").alias("avg_frequency"), F.avg("promo_purchase_rate").alias("promo_rate"),
        F.avg("discount_sensitivity").alias("discount_sensitivity"),
    ).select(F.lit(segment).alias("SEGMENT_NAME"), "households", "avg_spend", "avg_frequency",
             "promo_rate", "discount_sensitivity")


def segment_demographics(segmented: DataFrame, segment: str) -> DataFrame:
    """Household counts by income band and by household size within one segment (nulls left out)."""
    one = segmented.where(F.col("SEGMENT_NAME") == F.lit(segment))
    stacked = one.select(F.explode(F.array(
        F.struct(F.lit("INCOME_DESC").alias("attribute"), F.col("INCOME_DESC").alias("value")),
        F.struct(F.lit("HOUSEHOLD_SIZE_DESC").alias("attribute"), F.col("HOUSEHOLD_SIZE_DESC").alias("value")),
    )).alias("a")).select("a.attribute", "a.value").where(F.col("value").isNotNull())
    return stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("households"))


__all__ = [
    "CLUSTER_FEATURES", "PROFILE_FEATURES", "ClusterFit", "scaled_features", "household_clusters",
    "clustering_cost", "cluster_silhouette", "select_k", "merge_plan", "merge_small_clusters",
    "cluster_profiles", "name_clusters", "segment_names", "segment_households", "segment_summary",
    "segment_shares", "segment_rank_profile", "segment_minmax_profile", "segment_kpis",
    "segment_demographics",
]


def _scaled_features_sql() -> str:
    filled = ", ".join(f"coalesce(CAST({f} AS DOUBLE), 0) AS {f}" for f in CLUSTER_FEATURES)
    stats = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in CLUSTER_FEATURES)
    z = ", ".join(f"CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0.0 END" for f in CLUSTER_FEATURES)
    return f"""
WITH r AS ({HOUSEHOLD_RFM_SQL}), f AS (SELECT household_key, {filled} FROM r), s AS (SELECT {stats} FROM f)
SELECT household_key, [{z}] AS features FROM f, s
"""


# Equivalent DuckDB SQL for the standardized features.
SCALED_FEATURES_SQL = _scaled_features_sql()

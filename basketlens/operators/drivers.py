"""Demand drivers: the demand regression's coefficients as labelled, standardized effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.text import title_case
from basketlens.operators.demand import (NON_PRODUCT_DRIVER_CATEGORIES, PAIR, REGRESSION_FEATURES,
                                         drop_non_products, regression_panel, top_weekly_categories)
from basketlens.operators.regression import grouped_ols

# Readable label of each regression feature, in feature order.
DRIVER_LABELS = [
    ("log_price", "Price Level"),
    ("promo_share", "Discount Promotions"),
    ("display_share", "In-Store Displays"),
    ("mailer_share", "Mailer Campaigns"),
    ("is_festive", "Festive / Holiday Period"),
    ("time_trend", "Secular Trend"),
]

DRIVER_COLUMNS = ["feature", "label", "coefficient", "standardized_effect", "p_value", "significant",
                  "direction", "abs_effect"]


def driver_table(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Six driver rows per group: coefficient, coefficient × sample deviation of the feature, p-value."""
    fit = grouped_ols(panel, keys, "log_quantity", REGRESSION_FEATURES)
    spread = panel.groupBy(*keys).agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f"sd_{f}")
                                        for f in REGRESSION_FEATURES])
    joined = fit.join(spread, on=keys, how="inner")
    rows = joined.select(*keys, "r_squared", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f).alias("feature"), F.lit(label).alias("label"),
                 F.col(f"coef_{f}").alias("coefficient"),
                 (F.col(f"coef_{f}") * F.col(f"sd_{f}")).alias("standardized_effect"),
                 F.col(f"pvalue_{f}").alias("p_value"))
        for i, (f, label) in enumerate(DRIVER_LABELS)])).alias("d")).select(*keys, "r_squared", "d.*")
    return rows.select(
        *keys, "r_squared", "pos", "feature", "label", "coefficient", "standardized_effect", "p_value",
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"),
        F.when(F.col("standardized_effect") > 0, "Increases Demand").otherwise("Decreases Demand").alias("direction"),
        F.abs("standardized_effect").alias("abs_effect"),
    )


def demand_drivers(weekly: DataFrame, category: str, segment: str | None = None,
                   min_rows: int = 20) -> DataFrame:
    """Six driver rows for one category (pooled over segments unless one segment is given)."""
    rows = weekly.where(F.col("COMMODITY_DESC") == F.lit(category))
    if segment is not None:
        rows = rows.where(F.col("SEGMENT_NAME") == F.lit(segment))
        panel = regression_panel(rows, PAIR, ["WEEK_NO"], min_rows)
        keys = PAIR
    else:
        panel = regression_panel(rows, ["COMMODITY_DESC"], ["WEEK_NO", "SEGMENT_NAME"], min_rows)
        keys = ["COMMODITY_DESC"]
    table = driver_table(panel, keys)
    return table.orderBy("abs_effect", "pos").select(*DRIVER_COLUMNS)


def top_category_drivers(weekly: DataFrame, n_categories: int = 8, min_rows: int = 20) -> DataFrame:
    """Pooled driver rows for the busiest categories (non-products removed after the cut)."""
    top = drop_non_products(top_weekly_categories(weekly, n_categories), categories=NON_PRODUCT_DRIVER_CATEGORIES)
    rows = weekly.join(F.broadcast(top.select("COMMODITY_DESC")), on="COMMODITY_DESC", how="left_semi")
    panel = regression_panel(rows, ["COMMODITY_DESC"], ["WEEK_NO", "SEGMENT_NAME"], min_rows)
    table = driver_table(panel, ["COMMODITY_DESC"])
    return table.select(F.col("COMMODITY_DESC").alias("category"), *DRIVER_COLUMNS, "r_squared")


def driver_pivot(drivers: DataFrame) -> DataFrame:
    """Significant effects as label × category, with a title-cased header cut to 20 characters."""
    sig = drivers.where(F.col("significant"))
    cells = sig.groupBy("label", "category").agg(F.avg("standardized_effect").alias("effect"))
    return cells.select("label", "category", F.substring(title_case(F.col("category")), 1, 20).alias("header"),
                        "effect")


def _feature_position():
    expr = None
    for i, (f, _) in enumerate(DRIVER_LABELS):
        expr = F.when(F.col("feature") == f, i) if expr is None else expr.when(F.col("feature") == f, i)
    return expr.otherwise(len(DRIVER_LABELS))


def strongest_driver(drivers: DataFrame) -> DataFrame:
    """Per category, the significant driver with the largest positive standardized effect."""
    pos = drivers.where(F.col("significant") & (F.col("standardized_effect") > 0))
    w = Window.partitionBy("category").orderBy(F.col("standardized_effect").desc(), _feature_position())
    return (pos.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("category", "label", "standardized_effect"))


def driver_ranking(drivers: DataFrame) -> DataFrame:
    """Labels ranked by mean absolute significant effect."""
    means = drivers.where(F.col("significant")).groupBy("label").agg(F.avg("abs_effect").alias("mean_abs_effect"))
    w = Window.orderBy(F.col("mean_abs_effect").desc(), "label")
    return means.select(F.row_number().over(w).cast("int").alias("rank"), "label", "mean_abs_effect")

"""Weekly demand panel per category and segment, its baselines and busiest categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.prepare import MASTER_LINES_SQL
from basketlens.session import lookup_table

PAIR = ["COMMODITY_DESC", "SEGMENT_NAME"]
REGRESSION_FEATURES = ["log_price", "promo_share", "display_share", "mailer_share", "is_festive", "time_trend"]

# Categories that describe no product (coupons, miscellaneous lines).
NON_PRODUCT_CATEGORIES = ["COUPON/MISC ITEMS", "MISC ITEMS", "MISCELLANEOUS", "COUPON", "NO COMMODITY DESCRIPTION"]
# The shorter list the demand-driver explanation leaves out.
NON_PRODUCT_DRIVER_CATEGORIES = ["COUPON/MISC ITEMS", "MISC ITEMS", "MISCELLANEOUS"]


def attach_segments(master: DataFrame, segments: DataFrame) -> DataFrame:
    """Left-join each line to its household's distinct (segment, cluster)."""
    seg = segments.select("household_key", "SEGMENT_NAME", F.col("CLUSTER").cast("int")).distinct()
    return master.join(lookup_table(seg), on="household_key", how="left")


def weekly_demand(lines: DataFrame, min_baskets: int = 5, keys: list[str] | None = None) -> DataFrame:
    """One row per (category, segment, week) with at least ``min_baskets`` baskets.

    Sums, unweighted line means, the festive flag, distinct baskets and
    ``ln(1 + x)`` of quantity and the two mean prices.  Lines with a null key
    are left out.  Baskets are counted apart: the sums then shrink before
    their shuffle, which would otherwise carry them once per basket.  For that
    count, a number stands for the texts and the week of a group.
    """
    keys = keys or PAIR
    kept = lines.where(F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        kept = kept.where(F.col(k).isNotNull())
    group = [*keys, "WEEK_NO"]
    groups = lookup_table(kept.select(*[F.col(c).alias(f"_{c}") for c in group]).distinct()
                          .withColumn("_group", F.monotonically_increasing_id()))
    same_group = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    baskets = (kept.select(*group, "BASKET_ID").join(groups, same_group).select("_group", "BASKET_ID").distinct()
               .groupBy("_group").agg(F.count("BASKET_ID").alias("n_transactions"))
               .where(F.col("n_transactions") >= min_baskets).join(groups, "_group").drop("_group"))
    sums = kept.groupBy(*group).agg(
        F.sum("QUANTITY").cast("bigint").alias("total_quantity"),
        F.sum("SALES_VALUE").alias("total_revenue"),
        F.sum("SHELF_PRICE").alias("total_shelf_revenue"),
        F.avg("UNIT_PRICE").alias("avg_unit_price"),
        F.avg("SHELF_UNIT_PRICE").alias("avg_shelf_unit_price"),
        F.avg("DISCOUNT_DEPTH").alias("avg_discount_depth"),
        F.avg("ON_PROMO").alias("promo_share"),
        F.avg("HAD_DISPLAY").alias("display_share"),
        F.avg("HAD_MAILER").alias("mailer_share"),
        F.max("IS_FESTIVE").cast("int").alias("is_festive"),
    )
    panel = sums.join(baskets, same_group).drop(*[f"_{c}" for c in group])
    return panel.withColumns({
        "log_quantity": F.log1p(F.col("total_quantity").cast("double")),
        "log_price": F.log1p("avg_unit_price"),
        "log_shelf_price": F.log1p("avg_shelf_unit_price"),
    })


def demand_baselines(weekly: DataFrame) -> DataFrame:
    """Exact medians per pair of weekly quantity, revenue, prices and baskets.

    A pair's group holds one row per week, so it is bounded by the number of
    weeks and Spark's exact ``median`` is safe here.
    """
    return weekly.groupBy(*PAIR).agg(
        F.median("total_quantity").alias("base_weekly_quantity"),
        F.median("total_revenue").alias("base_weekly_revenue"),
        F.median("avg_unit_price").alias("base_avg_price"),
        F.median("avg_shelf_unit_price").alias("base_shelf_price"),
        F.median("n_transactions").alias("n_households"),
    )


def top_weekly_categories(weekly: DataFrame, n: int) -> DataFrame:
    """The ``n`` categories with the most weekly baskets (ties by name), ranked from 1."""
    totals = weekly.groupBy("COMMODITY_DESC").agg(F.sum("n_transactions").cast("bigint").alias("total_transactions"))
    top = totals.orderBy(F.col("total_transactions").desc(), F.col("COMMODITY_DESC")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("total_transactions").desc(),
                                                         F.col("COMMODITY_DESC"))).cast("int").alias("rank"),
                      "COMMODITY_DESC", "total_transactions")


def top_basket_categories(master: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories found in the most distinct baskets (ties by name), ranked from 1."""
    totals = (master.where(F.col("COMMODITY_DESC").isNotNull())
              .select("COMMODITY_DESC", "BASKET_ID").distinct()
              .groupBy("COMMODITY_DESC").agg(F.count(F.lit(1)).alias("baskets")))
    top = totals.orderBy(F.col("baskets").desc(), F.col("COMMODITY_DESC")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("baskets").desc(),
                                                         F.col("COMMODITY_DESC"))).cast("int").alias("rank"),
                      "COMMODITY_DESC", "baskets")


def regression_panel(weekly: DataFrame, keys: list[str] | None = None, order: list[str] | None = None,
                     min_weeks: int = 20) -> DataFrame:
    """Rows of groups with at least ``min_weeks`` rows, numbered by a 0-based time trend.

    Pair groups order by week; pooled category groups (``keys`` =
    [COMMODITY_DESC]) order by week and then segment.  Groups hold one row per
    week and segment, so each window partition stays small.
    """
    keys = keys or PAIR
    order = order or ["WEEK_NO"] + [c for c in PAIR if c not in keys]
    by_group = Window.partitionBy(*keys)
    ordered = by_group.orderBy(*order)
    counted = weekly.withColumn("_rows", F.count(F.lit(1)).over(by_group)).where(F.col("_rows") >= min_weeks)
    return counted.withColumn("time_trend", (F.row_number().over(ordered) - 1).cast("int")).drop("_rows")


def drop_non_products(df: DataFrame, column: str = "COMMODITY_DESC",
                      categories: list[str] | None = None) -> DataFrame:
    """Remove rows whose category is exactly one of the non-product categories."""
    cats = categories or NON_PRODUCT_CATEGORIES
    return df.where(~F.col(column).isin(cats) | F.col(column).isNull())


TOP_BASKET_CATEGORIES_SQL = f"""
WITH m AS ({MASTER_LINES_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY baskets DESC, COMMODITY_DESC) AS INT) AS rank, COMMODITY_DESC, baskets
  FROM (SELECT COMMODITY_DESC, count(DISTINCT BASKET_ID) AS baskets FROM m WHERE COMMODITY_DESC IS NOT NULL
        GROUP BY COMMODITY_DESC))
WHERE rank <= 10
"""


# Equivalent DuckDB SQL for the demand panel.  Besides the raw feeds it reads
# a view ``segments`` (household_key, SEGMENT_NAME, CLUSTER), the segment
# assignment the panel is built for.
WEEKLY_DEMAND_SQL = f"""
WITH m AS ({MASTER_LINES_SQL}),
s AS (SELECT DISTINCT household_key, SEGMENT_NAME, CLUSTER FROM segments),
l AS (SELECT m.*, s.SEGMENT_NAME FROM m LEFT JOIN s ON m.household_key = s.household_key),
w AS (
  SELECT COMMODITY_DESC, SEGMENT_NAME, WEEK_NO, CAST(sum(QUANTITY) AS BIGINT) AS total_quantity,
    sum(SALES_VALUE) AS total_revenue, sum(SHELF_PRICE) AS total_shelf_revenue,
    avg(UNIT_PRICE) AS avg_unit_price, avg(SHELF_UNIT_PRICE) AS avg_shelf_unit_price,
    avg(DISCOUNT_DEPTH) AS avg_discount_depth, avg(ON_PROMO) AS promo_share, avg(HAD_DISPLAY) AS display_share,
    avg(HAD_MAILER) AS mailer_share, CAST(max(IS_FESTIVE) AS INT) AS is_festive,
    count(DISTINCT BASKET_ID) AS n_transactions
  FROM l WHERE COMMODITY_DESC IS NOT NULL AND SEGMENT_NAME IS NOT NULL
  GROUP BY COMMODITY_DESC, SEGMENT_NAME, WEEK_NO)
SELECT *, ln(1 + total_quantity) AS log_quantity, ln(1 + avg_unit_price) AS log_price,
  ln(1 + avg_shelf_unit_price) AS log_shelf_price
FROM w WHERE n_transactions >= 5
"""

DEMAND_BASELINES_SQL = f"""
WITH w AS ({WEEKLY_DEMAND_SQL})
SELECT COMMODITY_DESC, SEGMENT_NAME, median(total_quantity) AS base_weekly_quantity,
  median(total_revenue) AS base_weekly_revenue, median(avg_unit_price) AS base_avg_price,
  median(avg_shelf_unit_price) AS base_shelf_price, median(n_transactions) AS n_households
FROM w GROUP BY COMMODITY_DESC, SEGMENT_NAME
"""

TOP_WEEKLY_CATEGORIES_SQL = f"""
WITH w AS ({WEEKLY_DEMAND_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_transactions DESC, COMMODITY_DESC) AS INT) AS rank,
    COMMODITY_DESC, total_transactions
  FROM (SELECT COMMODITY_DESC, CAST(sum(n_transactions) AS BIGINT) AS total_transactions FROM w
        GROUP BY COMMODITY_DESC))
WHERE rank <= 15
"""

REGRESSION_PANEL_SQL = f"""
WITH w AS ({WEEKLY_DEMAND_SQL}),
c AS (SELECT *, count(*) OVER (PARTITION BY COMMODITY_DESC, SEGMENT_NAME) AS n_rows FROM w)
SELECT COMMODITY_DESC, SEGMENT_NAME, WEEK_NO, log_quantity, log_price, promo_share, display_share, mailer_share,
  is_festive,
  CAST(row_number() OVER (PARTITION BY COMMODITY_DESC, SEGMENT_NAME ORDER BY WEEK_NO) - 1 AS INT) AS time_trend
FROM c WHERE n_rows >= 20
"""

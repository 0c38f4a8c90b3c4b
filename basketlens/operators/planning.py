"""Planning of promotions from past purchases: bundles, cross-price effects, test sizes and demand forecasts.

All functions take cleaned purchase lines; those by category also take the
cleaned product table and leave out lines of products missing there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.stats import t_two_sided_pvalue
from basketlens.operators.demand import drop_non_products
from basketlens.session import stored

CATEGORY = "COMMODITY_DESC"


def _with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(products.select("PRODUCT_ID", CATEGORY), "PRODUCT_ID")


PAIRS_PER_TASK = 4_000_000


def bundle_candidates(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Pairs of products found together in ``min_baskets`` baskets or more, with their lift over chance.

    A basket sends each of its products once, with the list of those after it,
    and pairs are counted where the lists of a product meet.  Products in more
    than a hundredth of all baskets stand last, the most frequent one at the
    end, so that no product gathers a large share of the lists.
    """
    baskets = stored(lines.groupBy("BASKET_ID").agg(F.collect_set("PRODUCT_ID").alias("products")), "baskets")
    size = F.size("products").cast("long")
    n_baskets, n_pairs = baskets.agg(F.count("BASKET_ID"), F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0))).first()
    counts = stored(baskets.select(F.explode("products").alias("product")).groupBy("product")
                    .agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_baskets), "product-baskets")
    frequent = counts.where(F.col("baskets") > n_baskets / 100).orderBy("baskets", "product").collect()  # 100 times a basket's size at most
    last = F.array(*[F.lit(row["product"]) for row in frequent]).cast("array<bigint>")
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(n_pairs // PAIRS_PER_TASK))
    together = (baskets.where("BASKET_ID is not null")
                .select(F.concat(F.array_sort(F.array_except("products", last)), F.array_intersect(last, "products")).alias("products"))
                .select("products", F.posexplode("products").alias("place", "one"))
                .select("one", F.slice("products", F.col("place") + 2, F.size("products")).alias("others"))
                .where(F.size("others") > 0).repartition(tasks, "one")
                .select("one", F.explode("others").alias("other"))
                .groupBy("one", "other").agg(F.count(F.lit(1)).alias("baskets_together"))
                .where(F.col("baskets_together") >= min_baskets)
                .select(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"), "baskets_together"))
    return (together.join(counts.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
            .join(counts.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_together",
                    (F.col("baskets_together") * F.lit(float(n_baskets)) / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift")))


def promotion_test_sizes(lines: DataFrame, products: DataFrame, weeks: int = 4, effect: float = 0.10,
                         z_significance: float = 1.959964, z_power: float = 0.841621) -> DataFrame:
    """Households each group of an A/B test needs per category to prove that spending rises by the share ``effect``.

    An observation is a household's spend in one period of ``weeks`` weeks, 0
    without a purchase; an unfinished last period is left out.  The default
    quantiles stand for 5% two-sided significance and 80% power.
    """
    size = lines.agg(F.count_distinct("household_key").alias("households"), F.floor(F.max("WEEK_NO") / weeks).alias("periods"))
    period = F.floor((F.col("WEEK_NO") - 1) / weeks) + 1
    spend = (_with_category(lines, products).withColumn("period", period).groupBy(CATEGORY, "household_key", "period")
             .agg(F.sum("SALES_VALUE").alias("spend")))
    bought = (spend.crossJoin(F.broadcast(size)).where("period between 1 and periods")  # one row of sizes
              .groupBy(CATEGORY, (F.col("households") * F.col("periods")).alias("observations"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg("spend").alias("mean"), F.var_pop("spend").alias("variance")))
    mean = F.col("n") * F.col("mean") / F.col("observations")
    # Squared deviations of the buyers, and of the observations without a purchase.
    squares = (F.col("n") * (F.col("variance") + (F.col("mean") - F.col("mean_spend")) ** 2)
               + (F.col("observations") - F.col("n")) * F.col("mean_spend") ** 2)
    return (bought.withColumn("mean_spend", mean)
            .withColumn("sd_spend", F.sqrt(F.try_divide(squares, F.col("observations") - 1)))
            .select(CATEGORY, "observations", "mean_spend", "sd_spend",
                    (2 * (z_significance + z_power) ** 2 * F.col("sd_spend") ** 2 / (effect * F.col("mean_spend")) ** 2)
                    .alias("households_per_group")))


CROSS_PRICE_FACTORS = ["own_price", "other_price", "week"]
CROSS_PRICE_SCHEMA = ("category string, other_category string, own_elasticity double, cross_elasticity double, "
                      "p_value double, n_weeks bigint")


def _fit_cross_prices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve each pair's regression from the covariances of its weeks."""
    names = [*CROSS_PRICE_FACTORS, "demand"]
    for pairs in batches:
        rows = []
        for pair in pairs.to_dict("records"):
            moments = np.array([[pair[f"{min(a, b)}_{max(a, b)}"] for b in range(4)] for a in range(4)])
            spread = np.sqrt(np.diag(moments)[:3])
            if (spread <= 1e-12 * np.array([1 + abs(pair[f"mean_{name}"]) for name in names[:3]])).any():
                continue  # a factor that never changes depends on the intercept
            related = moments[:3, :3] / np.outer(spread, spread)
            if np.linalg.eigvalsh(related)[0] < 1e-12:
                continue
            inverse = np.linalg.inv(related)
            effects = inverse @ (moments[:3, 3] / spread)
            free = pair["n_weeks"] - 4
            left = max(0.0, moments[3, 3] - effects @ (moments[:3, 3] / spread))
            error = math.sqrt(left / free * inverse[1, 1])
            t = effects[1] / error if error else math.inf if effects[1] else 0.0
            rows.append((pair["category"], pair["other_category"], *(effects[:2] / spread[:2]), t_two_sided_pvalue(t, free), pair["n_weeks"]))
        yield pd.DataFrame(rows, columns=["category", "other_category", "own_elasticity", "cross_elasticity", "p_value", "n_weeks"])


def cross_price_effects(lines: DataFrame, products: DataFrame, min_baskets: int = 5, min_weeks: int = 20) -> DataFrame:
    """How each category's weekly demand reacts to its own price and to another category's.

    One regression per ordered pair of categories over the weeks they share,
    of log quantity on both log prices and the week number.  Pairs with fewer
    than ``min_weeks`` such weeks, or with linearly dependent factors, have no
    row.  The purchase lines are summed to one row per category and week
    before any pair is formed.
    """
    weekly = (drop_non_products(_with_category(lines, products)).groupBy(CATEGORY, "WEEK_NO")
              .agg(F.log1p(F.sum("QUANTITY")).alias("demand"), F.log1p(F.avg(F.col("SALES_VALUE") / F.col("QUANTITY"))).alias("price"),
                   F.count_distinct("BASKET_ID").alias("baskets"))
              .where(F.col("baskets") >= min_baskets))
    own = weekly.select("WEEK_NO", F.col(CATEGORY).alias("category"), "demand", F.col("price").alias("own_price"),
                        F.col("WEEK_NO").cast("double").alias("week"))
    other = weekly.select("WEEK_NO", F.col(CATEGORY).alias("other_category"), F.col("price").alias("other_price"))
    names = [*CROSS_PRICE_FACTORS, "demand"]
    moments = [F.covar_pop(names[a], names[b]).alias(f"{a}_{b}") for a in range(4) for b in range(a, 4)]
    pairs = (own.join(other, "WEEK_NO").where("category != other_category").groupBy("category", "other_category")
             .agg(F.count(F.lit(1)).alias("n_weeks"), *moments, *[F.avg(name).alias(f"mean_{name}") for name in CROSS_PRICE_FACTORS])
             .where(F.col("n_weeks") >= min_weeks))
    return pairs.mapInPandas(_fit_cross_prices, CROSS_PRICE_SCHEMA)


def _typical(by_week: Column, last: Column, first_week: Column, window: int) -> Column:
    """Median quantity of the ``window`` weeks up to ``last``; a week without lines has 0."""
    weeks = F.sequence(F.greatest(first_week, last - (window - 1)), last)
    sorted_weeks = F.array_sort(F.transform(weeks, lambda week: F.coalesce(F.try_element_at(by_week, week), F.lit(0)).cast("double")))
    n = F.size(sorted_weeks)
    return (F.get(sorted_weeks, F.floor((n - 1) / 2).cast("int")) + F.get(sorted_weeks, F.floor(n / 2).cast("int"))) / 2


def weekly_demand_forecast(lines: DataFrame, products: DataFrame, horizon: int = 8, window: int = 8) -> DataFrame:
    """Units per category for the next ``horizon`` weeks, and the same forecast for the latest known weeks.

    The forecast is the median of the last ``window`` weeks known when it is
    made, which one unusual week does not move.  For the latest known weeks it
    is made ``horizon`` weeks before the end, so it can be held against what
    was sold.  Categories first bought after that have no rows.
    """
    span = lines.agg(F.max("WEEK_NO").alias("last"), F.min("WEEK_NO").alias("first"))
    weekly = _with_category(lines, products).groupBy(CATEGORY, "WEEK_NO").agg(F.sum("QUANTITY").alias("quantity"))
    by_week = F.map_from_entries(F.collect_list(F.struct("WEEK_NO", "quantity")))  # one entry a week
    known = F.col("last") - horizon
    categories = (weekly.groupBy(CATEGORY).agg(by_week.alias("by_week"), F.min("WEEK_NO").alias("since"))
                  .crossJoin(F.broadcast(span)).where(F.col("since") <= known)  # one row of weeks
                  .withColumn("tested", _typical(F.col("by_week"), known, F.col("first"), window))
                  .withColumn("coming", _typical(F.col("by_week"), F.col("last"), F.col("first"), window))
                  .withColumn("WEEK_NO", F.explode(F.sequence(known + 1, F.col("last") + horizon))))
    past = F.col("WEEK_NO") <= F.col("last")
    return categories.select(
        CATEGORY, F.col("WEEK_NO").cast("int"),
        F.when(past, F.coalesce(F.try_element_at("by_week", F.col("WEEK_NO")), F.lit(0))).cast("bigint").alias("actual_quantity"),
        F.when(past, F.col("tested")).otherwise(F.col("coming")).alias("forecast_quantity"))

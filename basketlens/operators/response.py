"""How households respond to promotions: stockpiling, in-store exposure, lapsing and changes of segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import flag, plain_number
from basketlens.functions.text import strip_all
from basketlens.operators.demand import NON_PRODUCT_CATEGORIES, drop_non_products
from basketlens.operators.households import household_rfm
from basketlens.operators.prepare import (
    CLEAN_PRODUCTS_SQL, CLEAN_TRANSACTIONS_SQL, by_store_and_week, first_exposure, line_pricing,
)
from basketlens.operators.segments import segment_households
from basketlens.session import cut_lineage

CATEGORY = "COMMODITY_DESC"


def stockpiling(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: units bought and days until the next purchase, at a discount and at full price.

    A purchase is what a household buys of a category on one day.  If discounted
    purchases are larger and the wait after them is longer by the same factor,
    households only stock up.  Each household that bought both ways counts once.
    """
    priced = drop_non_products(line_pricing(lines).join(products.select("PRODUCT_ID", CATEGORY), "PRODUCT_ID"))
    purchases = priced.groupBy("household_key", CATEGORY, "DAY").agg(
        F.sum("QUANTITY").alias("units"), F.max("ON_PROMO").alias("discounted"))
    # One row a day at most, so no window partition outgrows the calendar.
    following = F.lead("DAY").over(Window.partitionBy("household_key", CATEGORY).orderBy("DAY"))
    waits = purchases.withColumn("gap", following - F.col("DAY")).where(F.col("gap").isNotNull())

    def mean_if(column: str, discounted: int) -> Column:
        return F.avg(F.when(F.col("discounted") == discounted, F.col(column)))

    means = ["discount_units", "full_units", "discount_gap", "full_gap"]
    habits = waits.groupBy("household_key", CATEGORY).agg(
        *[mean_if(column, kind).alias(name) for name, (column, kind) in
          zip(means, [("units", 1), ("units", 0), ("gap", 1), ("gap", 0)])])
    both = habits.where(F.col("discount_gap").isNotNull() & F.col("full_gap").isNotNull())
    return (both.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("households"), *[F.avg(name).alias(name) for name in means])
            .withColumn("units_ratio", F.col("discount_units") / F.col("full_units"))
            .withColumn("gap_ratio", F.col("discount_gap") / F.col("full_gap")))


def exposure_lift(lines: DataFrame, products: DataFrame, causal: DataFrame) -> DataFrame:
    """Units sold by stores that display or advertise a product against other stores in the same week.

    Only stores with an exposure record take part; one without a sale sold 0.
    A product's week counts for a channel if it has stores of both kinds.
    """
    keys = ["PRODUCT_ID", "STORE_ID", "WEEK_NO"]
    code = strip_all(F.col("mailer"))
    exposure = first_exposure(causal, {"display": flag(plain_number(F.col("display")) > 0),
                                       "mailer": flag((code != "") & (code != "0"))}, store_week=True)
    sold = by_store_and_week(lines).groupBy(*keys).agg(F.sum("QUANTITY").alias("units"))
    stores = exposure.join(sold, keys, "left").withColumn("units", F.coalesce("units", F.lit(0)))
    sides = [(channel, exposed, f"{channel}_{exposed}") for channel in ("display", "mailer") for exposed in (1, 0)]
    means = stores.groupBy("PRODUCT_ID", "WEEK_NO").agg(
        *[F.avg(F.when(F.col(channel) == exposed, F.col("units"))).alias(name) for channel, exposed, name in sides])
    channels = F.explode(F.array(*[
        F.struct(F.lit(channel).alias("channel"), F.col(f"{channel}_1").alias("exposed"), F.col(f"{channel}_0").alias("other"))
        for channel in ("display", "mailer")])).alias("c")
    comparisons = means.select("PRODUCT_ID", channels).select("PRODUCT_ID", "c.*").where("exposed is not null and other is not null")
    return (comparisons.join(products.select("PRODUCT_ID", CATEGORY), "PRODUCT_ID").groupBy("channel", CATEGORY)
            .agg(F.count(F.lit(1)).alias("comparisons"), F.avg("exposed").alias("exposed_units"), F.avg("other").alias("other_units"))
            .withColumn("lift", F.try_divide("exposed_units", "other_units")))


def lapsing_households(lines: DataFrame, horizon: int = 8, memory: int = 16, weight: float = 10.0) -> DataFrame:
    """Probability that a household stays away for the ``horizon`` weeks after a cutoff.

    There are two cutoffs: the last week, and ``horizon`` weeks before it,
    where ``lapsed`` tells what came true.  Households are grouped by the weeks
    since their last purchase and by how many of the latest ``memory`` weeks
    they bought in, both on a doubling scale.  The prediction is the share of
    the same group that lapsed one horizon earlier, drawn towards the share of
    all households as if ``weight`` more of them were in the group.  Nothing
    after a cutoff enters its predictions.
    """
    weeks = lines.select("household_key", "WEEK_NO").distinct()
    last = weeks.agg(F.max("WEEK_NO")).scalar()
    week, cutoff = F.col("WEEK_NO"), F.col("cutoff_week")
    cutoffs = F.explode(F.array(last, last - horizon, last - 2 * horizon)).alias("cutoff_week")
    states = cut_lineage(
        weeks.select("*", cutoffs).groupBy("household_key", "cutoff_week")
        .agg(F.max(F.when(week <= cutoff, week)).alias("latest"),
             F.count_if((week <= cutoff) & (week > cutoff - memory)).alias("active"),
             (F.count_if((week > cutoff) & (week <= cutoff + horizon)) == 0).alias("lapsed"))
        .where("latest is not null")
        .select("household_key", "cutoff_week", "lapsed", F.floor(F.log2(cutoff - F.col("latest") + 1)).alias("away"),
                F.floor(F.log2(F.col("active") + 1)).alias("often")))
    known = states.where(cutoff < last).withColumn("cutoff_week", cutoff + horizon)
    share = F.avg(F.col("lapsed").cast("double"))
    overall = known.groupBy("cutoff_week").agg(share.alias("overall"))
    groups = known.groupBy("cutoff_week", "away", "often").agg(F.count(F.lit(1)).alias("n"), share.alias("share"))
    # Two cutoffs, and some forty groups at most for each: doubling steps of up to a few hundred weeks.
    rated = (states.where(cutoff >= last - horizon).join(F.broadcast(overall), "cutoff_week", "left")
             .join(F.broadcast(groups), ["cutoff_week", "away", "often"], "left"))
    n, prior = F.coalesce("n", F.lit(0)), F.coalesce("overall", F.lit(0.5))
    return rated.select(F.col("cutoff_week").cast("int"), "household_key", F.when(cutoff < last, F.col("lapsed")).alias("lapsed"),
                        ((n * F.coalesce("share", F.lit(0.0)) + weight * prior) / (n + weight)).alias("lapse_probability"))


def segment_moves(master: DataFrame, k: int | None = None, starts: int = 10, seed: int = 42) -> DataFrame:
    """Households and their revenue by segment in the first and in the second year.

    All household-years are clustered and named together, so a segment means
    the same in both.  A household without lines in a year has no segment there.
    """
    years = [household_rfm(master.where(F.col("YEAR_HALF") == year)).withColumn("year", F.lit(year)) for year in (1, 2)]
    numbered = cut_lineage(years[0].unionByName(years[1]).withColumnRenamed("household_key", "member")
                           .withColumn("household_key", F.monotonically_increasing_id())
                           .withColumns({name: F.lit(None).cast("string") for name in ("INCOME_DESC", "HOUSEHOLD_SIZE_DESC")}))
    segmented, _ = segment_households(numbered.drop("member", "year"), k=k, starts=starts, seed=seed)
    named = numbered.select("household_key", "member", "year", "monetary").join(
        segmented.select("household_key", "SEGMENT_NAME"), "household_key")

    def in_year(column: str, year: int) -> Column:
        return F.when(F.col("year") == year, F.col(column))

    moves = named.groupBy("member").agg(
        F.max(in_year("SEGMENT_NAME", 1)).alias("from_segment"), F.max(in_year("SEGMENT_NAME", 2)).alias("to_segment"),
        *[F.coalesce(F.sum(in_year("monetary", year)), F.lit(0.0)).alias(name) for year, name in ((1, "before"), (2, "after"))])
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("households"), F.sum("before").alias("revenue_before"), F.sum("after").alias("revenue_after"))


_NON_PRODUCTS = ", ".join(f"'{name}'" for name in NON_PRODUCT_CATEGORIES)

# Equivalent DuckDB SQL over the raw feeds.
STOCKPILING_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
b AS (SELECT household_key, COMMODITY_DESC, DAY, sum(QUANTITY) AS units,
    max(CASE WHEN abs(RETAIL_DISC) + abs(COUPON_DISC) + abs(COUPON_MATCH_DISC) > 0 THEN 1 ELSE 0 END) AS promo
  FROM c JOIN p USING (PRODUCT_ID) WHERE COMMODITY_DESC NOT IN ({_NON_PRODUCTS}) GROUP BY ALL),
g AS (SELECT *, lead(DAY) OVER (PARTITION BY household_key, COMMODITY_DESC ORDER BY DAY) - DAY AS gap FROM b),
h AS (SELECT household_key, COMMODITY_DESC,
    avg(units) FILTER (promo = 1) AS du, avg(units) FILTER (promo = 0) AS fu,
    avg(gap) FILTER (promo = 1) AS dg, avg(gap) FILTER (promo = 0) AS fg
  FROM g WHERE gap IS NOT NULL GROUP BY ALL HAVING du IS NOT NULL AND fu IS NOT NULL)
SELECT COMMODITY_DESC, count(*) AS households, avg(du) AS discount_units, avg(fu) AS full_units,
  avg(dg) AS discount_gap, avg(fg) AS full_gap, avg(du) / avg(fu) AS units_ratio, avg(dg) / avg(fg) AS gap_ratio
FROM h GROUP BY COMMODITY_DESC
"""

EXPOSURE_LIFT_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
o AS (SELECT *, row_number() OVER () AS rn FROM causal_data),
e AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY PRODUCT_ID, STORE_ID, WEEK_NO ORDER BY rn) = 1),
s AS (SELECT PRODUCT_ID, STORE_ID, WEEK_NO, sum(QUANTITY) AS units FROM c GROUP BY ALL),
x AS (
  SELECT 'display' AS channel, PRODUCT_ID, STORE_ID, WEEK_NO, coalesce(CASE
    WHEN regexp_full_match(display, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(display AS DOUBLE) > 0 END, false) AS exposed FROM e
  UNION ALL
  SELECT 'mailer', PRODUCT_ID, STORE_ID, WEEK_NO,
    coalesce(regexp_replace(mailer, '^\\s+|\\s+$', '', 'g') NOT IN ('', '0'), false) FROM e),
m AS (SELECT channel, PRODUCT_ID, WEEK_NO, avg(coalesce(units, 0)) FILTER (exposed) AS yes, avg(coalesce(units, 0)) FILTER (NOT exposed) AS other
  FROM x LEFT JOIN s USING (PRODUCT_ID, STORE_ID, WEEK_NO) GROUP BY ALL HAVING yes IS NOT NULL AND other IS NOT NULL)
SELECT channel, COMMODITY_DESC, count(*) AS comparisons, avg(yes) AS exposed_units, avg(other) AS other_units,
  CASE WHEN avg(other) <> 0 THEN avg(yes) / avg(other) END AS lift
FROM m JOIN p USING (PRODUCT_ID) GROUP BY ALL
"""

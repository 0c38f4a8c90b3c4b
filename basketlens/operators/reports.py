"""Exploration reports over the prepared lines and household measures.

Each report reduces the line table (or the household table) to a small table
with one aggregation.  One-row figures such as the overall minimum and maximum
enter the row-level expressions as scalar subqueries, which Spark evaluates
once and passes to every task as a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.stats import exact_quantiles
from basketlens.operators.households import HOUSEHOLD_RFM_SQL
from basketlens.operators.prepare import MASTER_LINES_SQL
from basketlens.session import cut_lineage

# Channels of the exposure report: label and the 0/1 flag column it averages.
EXPOSURE_CHANNELS = [("Retail Discount", "HAS_RETAIL_DISC"), ("Coupon", "HAS_COUPON_DISC"),
                     ("In-Store Display", "HAD_DISPLAY"), ("Mailer", "HAD_MAILER")]


def dataset_profile(master: DataFrame, rfm: DataFrame) -> DataFrame:
    """Rows, household rows, week range and distinct households, products and departments."""
    rfm_rows = rfm.agg(F.count(F.lit(1))).scalar()
    return master.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("WEEK_NO").cast("int").alias("min_week"),
        F.max("WEEK_NO").cast("int").alias("max_week"),
        F.count_distinct("household_key").alias("households"),
        F.count_distinct("PRODUCT_ID").alias("products"),
        F.count_distinct("DEPARTMENT").alias("departments"),
    ).select("lines", rfm_rows.cast("bigint").alias("rfm_households"), "min_week", "max_week",
             "households", "products", "departments")


def weekly_revenue(master: DataFrame) -> DataFrame:
    """Revenue, distinct baskets and mean line value per week."""
    return master.groupBy("WEEK_NO").agg(
        F.sum("SALES_VALUE").alias("revenue"),
        F.count_distinct("BASKET_ID").alias("transactions"),
        F.avg("SALES_VALUE").alias("avg_basket"),
    )


def top_by_revenue(master: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` non-null values of ``column`` with the most revenue, ranked from 1 (ties by name)."""
    totals = (master.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.sum("SALES_VALUE").alias("revenue")))
    order = [F.col("revenue").desc(), F.col(column)]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "revenue")


def top_departments(master: DataFrame, n: int = 10) -> DataFrame:
    return top_by_revenue(master, "DEPARTMENT", n)


def top_revenue_categories(master: DataFrame, n: int = 15) -> DataFrame:
    return top_by_revenue(master, "COMMODITY_DESC", n)


def promo_split(master: DataFrame) -> DataFrame:
    """Revenue and line count of discounted and full-price lines."""
    kind = F.when(F.col("ON_PROMO") == 1, F.lit("Discounted")).otherwise(F.lit("Full Price"))
    return master.groupBy(kind.alias("price_type")).agg(
        F.sum("SALES_VALUE").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def _bin_of(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based equal-width bin with lo ≤ x < hi; the maximum lands in the last bin.

    The first guess by division is corrected by one step either way, so the
    bin always agrees with comparisons against the printed edges.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / width) + 1, F.lit(1)), F.lit(bins))
    edge_lo = lo + (guess - 1) * width
    edge_hi = lo + guess * width
    fixed = (F.when((x < edge_lo) & (guess > 1), guess - 1)
             .when((x >= edge_hi) & (guess < bins), guess + 1)
             .otherwise(guess))
    return F.when(width > 0, fixed).otherwise(F.lit(1)).cast("int")


def equal_width_histogram(df: DataFrame, value: str, bins: int, keys: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per group of ``keys`` (or overall), empty bins included.

    Returns keys, ``bin``, ``lo``, ``hi`` and ``n``.  Group minimum and
    maximum come from one pass, whose few rows are kept, and the counts from
    another; every bin row is generated from those two numbers, so no bin is
    lost when it holds no value.
    """
    keys = keys or []
    vals = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    ranges = vals.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    ranges = cut_lineage(ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    if keys:
        counted = vals.join(ranges, on=keys, how="inner")
    else:
        counted = vals.select("_x", ranges.select("_lo").scalar().alias("_lo"),
                              ranges.select("_w").scalar().alias("_w"))
    counts = (counted.select(*keys, _bin_of(F.col("_x"), F.col("_lo"), F.col("_w"), bins).alias("bin"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(*keys, "bin",
                       (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                       (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"))
    return (grid.join(counts, on=keys + ["bin"], how="left")
            .select(*keys, F.col("bin").cast("int"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def discount_histogram(master: DataFrame, bins: int = 50) -> DataFrame:
    """Discount depth of promoted lines in equal-width bins from its minimum to its maximum."""
    promoted = master.where(F.col("ON_PROMO") == 1)
    hist = equal_width_histogram(promoted, "DISCOUNT_DEPTH", bins)
    return hist.select("bin", "lo", "hi", F.col("n").alias("lines"))


def rfm_histograms(rfm: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histograms of recency, frequency and monetary value over households."""
    stacked = rfm.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
        for m in ("recency", "frequency", "monetary")])).alias("_m")).select("_m.measure", "_m.x")
    hist = equal_width_histogram(stacked, "x", bins, ["measure"])
    return hist.select("measure", "bin", "lo", "hi", F.col("n").alias("households"))


def channel_exposure(master: DataFrame) -> DataFrame:
    """Percentage of lines with a retail discount, a coupon, a display and a mailer."""
    shares = master.agg(*[(F.lit(100.0) * F.avg(col)).alias(label) for label, col in EXPOSURE_CHANNELS])
    return shares.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("channel"), F.col(f"`{label}`").alias("pct_lines"))
        for label, _ in EXPOSURE_CHANNELS])))


def price_distribution(master: DataFrame, n: int = 10) -> DataFrame:
    """Box statistics of unit price for the ``n`` categories with the most revenue.

    The prices of these categories are stored once, and all later passes read
    them there.  Quartiles are exact with linear interpolation.  Whiskers are the most
    extreme values inside 1.5 × IQR of the box and outliers the values beyond
    them, all found in one pass that joins each line to its category's fences.
    """
    top = top_revenue_categories(master, n).select("COMMODITY_DESC")
    lines = cut_lineage(master.join(F.broadcast(top), on="COMMODITY_DESC", how="left_semi")
                        .select("COMMODITY_DESC", F.col("UNIT_PRICE").cast("double").alias("x"))
                        .where(F.col("x").isNotNull()))
    quart = exact_quantiles(lines, ["COMMODITY_DESC"], "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = quart.select("*", (F.col("q3") - F.col("q1")).alias("_iqr"))
    fences = fences.select("*", (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lf"),
                           (F.col("q3") + 1.5 * F.col("_iqr")).alias("_uf"))
    joined = lines.join(F.broadcast(fences), on="COMMODITY_DESC", how="inner")
    inside = (F.col("x") >= F.col("_lf")) & (F.col("x") <= F.col("_uf"))
    # A value lies outside the whiskers exactly when it lies outside the fences,
    # since the whiskers are the most extreme values inside them.
    stats = joined.groupBy("COMMODITY_DESC").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(inside, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("x"))).alias("upper_whisker"),
        F.count(F.when(~inside, 1)).alias("outliers"),
    )
    return stats.join(fences, on="COMMODITY_DESC", how="inner").select(
        "COMMODITY_DESC", "lines", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint"))


def _top_name(sales: DataFrame, column: str) -> Column:
    """The non-null value of ``column`` with the most revenue (ties by name), as a scalar subquery."""
    top = top_by_revenue(sales, column, 1)
    return top.select(column).scalar()


def sales_summary(master: DataFrame, rfm: DataFrame) -> DataFrame:
    """One row: revenue, mean basket total, promoted share and depth, median spend and visits, leaders.

    One pass over the lines sums them by department and category, which gives
    the totals and both leaders; another sums the baskets.
    """
    promoted = F.when(F.col("ON_PROMO") == 1, F.col("DISCOUNT_DEPTH"))
    by_category = cut_lineage(master.groupBy("DEPARTMENT", "COMMODITY_DESC").agg(
        F.sum("SALES_VALUE").alias("SALES_VALUE"), F.sum("ON_PROMO").alias("promo_lines"), F.count("ON_PROMO").alias("lines"),
        F.sum(promoted).alias("depth"), F.count(promoted).alias("depths")))
    basket_mean = (master.groupBy("BASKET_ID").agg(F.sum("SALES_VALUE").alias("_b"))
                   .agg(F.avg("_b")).scalar())
    stacked = rfm.select(F.explode(F.array(
        F.struct(F.lit("monetary").alias("measure"), F.col("monetary").cast("double").alias("x")),
        F.struct(F.lit("frequency").alias("measure"), F.col("frequency").cast("double").alias("x")),
    )).alias("_m")).select("_m.measure", "_m.x")
    medians = exact_quantiles(stacked, ["measure"], "x", [0.5], ["median"])

    def median_of(measure: str) -> Column:
        return medians.where(F.col("measure") == measure).select("median").scalar()

    return by_category.agg(
        F.sum("SALES_VALUE").alias("total_revenue"),
        F.try_divide(F.lit(100.0) * F.sum("promo_lines"), F.sum("lines")).alias("promo_line_pct"),
        F.try_divide(F.sum("depth"), F.sum("depths")).alias("avg_promo_depth"),
    ).select(
        "total_revenue", basket_mean.alias("avg_basket_value"), "promo_line_pct", "avg_promo_depth",
        median_of("monetary").alias("median_spend"),
        median_of("frequency").alias("median_frequency"),
        _top_name(by_category, "DEPARTMENT").alias("top_department"),
        _top_name(by_category, "COMMODITY_DESC").alias("top_category"),
    )


def overview_kpis(segmented: DataFrame, elasticities: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Households, segments, modelled categories and scored scenarios."""
    return segmented.agg(
        F.count(F.lit(1)).alias("households"),
        F.count_distinct("SEGMENT_NAME").alias("segments"),
    ).select(
        "households", "segments",
        elasticities.agg(F.count_distinct("COMMODITY_DESC")).scalar().cast("bigint").alias("categories"),
        scenarios.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("scenarios"),
    )


# Equivalent DuckDB SQL over the raw feeds, used to check the reports.
def _over_master(body: str, ctes: str = "") -> str:
    """``body`` with the master lines as ``m``, household measures as ``r`` and further CTEs."""
    more = f",\n{ctes.strip()}" if ctes else ""
    return f"WITH m AS ({MASTER_LINES_SQL}), r AS ({HOUSEHOLD_RFM_SQL}){more}\n{body}"


DATASET_PROFILE_SQL = _over_master("""
SELECT count(*) AS lines, (SELECT count(*) FROM r) AS rfm_households,
  CAST(min(WEEK_NO) AS INT) AS min_week, CAST(max(WEEK_NO) AS INT) AS max_week,
  count(DISTINCT household_key) AS households, count(DISTINCT PRODUCT_ID) AS products,
  count(DISTINCT DEPARTMENT) AS departments
FROM m
""")

WEEKLY_REVENUE_SQL = _over_master("""
SELECT WEEK_NO, sum(SALES_VALUE) AS revenue, count(DISTINCT BASKET_ID) AS transactions,
  avg(SALES_VALUE) AS avg_basket
FROM m GROUP BY WEEK_NO
""")

TOP_DEPARTMENTS_SQL = _over_master("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, DEPARTMENT) AS INT) AS rank, DEPARTMENT, revenue
  FROM (SELECT DEPARTMENT, sum(SALES_VALUE) AS revenue FROM m WHERE DEPARTMENT IS NOT NULL GROUP BY DEPARTMENT))
WHERE rank <= 10
""")

TOP_REVENUE_CATEGORIES_SQL = _over_master("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, COMMODITY_DESC) AS INT) AS rank, COMMODITY_DESC, revenue
  FROM (SELECT COMMODITY_DESC, sum(SALES_VALUE) AS revenue FROM m WHERE COMMODITY_DESC IS NOT NULL
        GROUP BY COMMODITY_DESC))
WHERE rank <= 15
""")

PROMO_SPLIT_SQL = _over_master("""
SELECT CASE WHEN ON_PROMO = 1 THEN 'Discounted' ELSE 'Full Price' END AS price_type,
  sum(SALES_VALUE) AS revenue, count(*) AS lines
FROM m GROUP BY 1
""")

DISCOUNT_HISTOGRAM_SQL = _over_master("""
SELECT b.bin, b.lo, b.hi, count(v.x) AS lines
FROM b LEFT JOIN v ON CASE WHEN b.w = 0 THEN b.bin = 1
                           ELSE v.x >= b.lo AND (v.x < b.hi OR b.bin = 50) END
GROUP BY b.bin, b.lo, b.hi
""", """
v AS (SELECT DISCOUNT_DEPTH AS x FROM m WHERE ON_PROMO = 1 AND DISCOUNT_DEPTH IS NOT NULL),
rg AS (SELECT min(x) AS lo, (max(x) - min(x)) / 50.0 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INT) AS bin, rg.w, rg.lo + (i - 1) * rg.w AS lo, rg.lo + i * rg.w AS hi
      FROM rg, range(1, 51) t(i))
""")

RFM_HISTOGRAMS_SQL = f"""
WITH r AS ({HOUSEHOLD_RFM_SQL}),
v AS (SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS x FROM r
      UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM r
      UNION ALL SELECT 'monetary', monetary FROM r),
rg AS (SELECT measure, min(x) AS lo, (max(x) - min(x)) / 30.0 AS w FROM v WHERE x IS NOT NULL GROUP BY measure),
b AS (SELECT measure, CAST(i AS INT) AS bin, w, lo + (i - 1) * w AS lo, lo + i * w AS hi
      FROM rg, range(1, 31) t(i))
SELECT b.measure, b.bin, b.lo, b.hi, count(v.x) AS households
FROM b LEFT JOIN v ON v.measure = b.measure AND CASE WHEN b.w = 0 THEN b.bin = 1
                           ELSE v.x >= b.lo AND (v.x < b.hi OR b.bin = 30) END
GROUP BY b.measure, b.bin, b.lo, b.hi
"""

CHANNEL_EXPOSURE_SQL = _over_master("""
SELECT 'Retail Discount' AS channel, 100.0 * avg(HAS_RETAIL_DISC) AS pct_lines FROM m
UNION ALL SELECT 'Coupon', 100.0 * avg(HAS_COUPON_DISC) FROM m
UNION ALL SELECT 'In-Store Display', 100.0 * avg(HAD_DISPLAY) FROM m
UNION ALL SELECT 'Mailer', 100.0 * avg(HAD_MAILER) FROM m
""")

PRICE_DISTRIBUTION_SQL = _over_master("""
SELECT f.COMMODITY_DESC, f.lines, f.q1, f.median, f.q3, wk.lw AS lower_whisker, wk.uw AS upper_whisker,
  o.outliers
FROM f JOIN wk ON f.COMMODITY_DESC = wk.COMMODITY_DESC JOIN o ON f.COMMODITY_DESC = o.COMMODITY_DESC
""", """
t AS (SELECT COMMODITY_DESC FROM (SELECT COMMODITY_DESC, sum(SALES_VALUE) AS rev FROM m
      WHERE COMMODITY_DESC IS NOT NULL GROUP BY 1) ORDER BY rev DESC, COMMODITY_DESC LIMIT 10),
l AS (SELECT COMMODITY_DESC, UNIT_PRICE AS x FROM m
      WHERE COMMODITY_DESC IN (SELECT COMMODITY_DESC FROM t) AND UNIT_PRICE IS NOT NULL),
q AS (SELECT COMMODITY_DESC, count(*) AS lines, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
wk AS (SELECT l.COMMODITY_DESC, min(x) FILTER (WHERE x >= lf AND x <= uf) AS lw,
         max(x) FILTER (WHERE x >= lf AND x <= uf) AS uw FROM l JOIN f ON l.COMMODITY_DESC = f.COMMODITY_DESC
       GROUP BY 1),
o AS (SELECT l.COMMODITY_DESC, count(*) FILTER (WHERE x < lw OR x > uw) AS outliers
      FROM l JOIN wk ON l.COMMODITY_DESC = wk.COMMODITY_DESC GROUP BY 1)
""")

SALES_SUMMARY_SQL = _over_master("""
SELECT sum(SALES_VALUE) AS total_revenue,
  (SELECT avg(b) FROM (SELECT sum(SALES_VALUE) AS b FROM m GROUP BY BASKET_ID)) AS avg_basket_value,
  100.0 * avg(ON_PROMO) AS promo_line_pct,
  avg(DISCOUNT_DEPTH) FILTER (WHERE ON_PROMO = 1) AS avg_promo_depth,
  (SELECT CAST(median(monetary) AS DOUBLE) FROM r) AS median_spend,
  (SELECT CAST(median(frequency) AS DOUBLE) FROM r) AS median_frequency,
  (SELECT DEPARTMENT FROM m WHERE DEPARTMENT IS NOT NULL GROUP BY DEPARTMENT
   ORDER BY sum(SALES_VALUE) DESC, DEPARTMENT LIMIT 1) AS top_department,
  (SELECT COMMODITY_DESC FROM m WHERE COMMODITY_DESC IS NOT NULL GROUP BY COMMODITY_DESC
   ORDER BY sum(SALES_VALUE) DESC, COMMODITY_DESC LIMIT 1) AS top_category
FROM m
""")

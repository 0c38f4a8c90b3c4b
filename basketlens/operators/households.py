"""Household purchase measures (recency, frequency, monetary and promotion response)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.prepare import CLEAN_DEMOGRAPHICS_SQL, MASTER_LINES_SQL

RFM_COLUMNS = ["household_key", "recency", "frequency", "monetary", "avg_basket_value", "total_items",
               "unique_products", "unique_departments", "avg_discount_depth", "promo_purchase_rate",
               "total_discount_received", "weeks_active", "avg_spend_per_visit", "discount_sensitivity"]

# Columns whose distinct values are counted per household.
DISTINCT_COUNTS = {"BASKET_ID": "frequency", "PRODUCT_ID": "unique_products", "DEPARTMENT": "unique_departments",
                   "WEEK_NO": "weeks_active"}


def household_rfm(master: DataFrame) -> DataFrame:
    """One row per household with recency, frequency, spend and promotion-response measures.

    The last week overall is a scalar subquery that Spark evaluates once;
    the per-household measures aggregate partially on each executor.  Distinct
    values are counted apart: each count then shuffles only a household and a
    value, instead of a row with room for every measure.
    """
    per_household = master.groupBy("household_key").agg(
        F.max("WEEK_NO").alias("_last_week"),
        F.sum("SALES_VALUE").alias("monetary"),
        F.avg("SALES_VALUE").alias("avg_basket_value"),
        F.sum("QUANTITY").cast("bigint").alias("total_items"),
        F.avg("DISCOUNT_DEPTH").alias("avg_discount_depth"),
        F.avg("ON_PROMO").alias("promo_purchase_rate"),
        F.coalesce(F.sum("TOTAL_DISCOUNT"), F.lit(0.0)).alias("total_discount_received"),
    )
    for value, name in DISTINCT_COUNTS.items():
        counts = (master.select(F.col("household_key").alias("_household"), value).distinct()
                  .groupBy("_household").agg(F.count(value).alias(name)))
        per_household = per_household.join(counts, F.col("household_key").eqNullSafe(F.col("_household"))).drop("_household")
    last_week = master.agg(F.max("WEEK_NO")).scalar()
    return (per_household
            .withColumn("recency", (last_week - F.col("_last_week")).cast("int"))
            .withColumn("avg_spend_per_visit", F.col("monetary") / F.col("frequency"))
            .withColumn("discount_sensitivity", F.col("total_discount_received")
                        / F.when(F.col("monetary") == 0, F.lit(1.0)).otherwise(F.col("monetary")))
            .select(*RFM_COLUMNS))


def rfm_demographics(rfm: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left-join household measures to cleaned demographics (one row per RFM household)."""
    demo = demographics.select("household_key", "INCOME_DESC", "HOUSEHOLD_SIZE_DESC",
                               "INCOME_NUMERIC", "HH_SIZE_NUMERIC")
    return rfm.join(demo, on="household_key", how="left")


HOUSEHOLD_RFM_SQL = f"""
WITH m AS ({MASTER_LINES_SQL}), mx AS (SELECT max(WEEK_NO) AS w FROM m)
SELECT household_key, CAST((SELECT w FROM mx) - max(WEEK_NO) AS INT) AS recency,
  count(DISTINCT BASKET_ID) AS frequency, sum(SALES_VALUE) AS monetary,
  avg(SALES_VALUE) AS avg_basket_value, CAST(sum(QUANTITY) AS BIGINT) AS total_items,
  count(DISTINCT PRODUCT_ID) AS unique_products, count(DISTINCT DEPARTMENT) AS unique_departments,
  avg(DISCOUNT_DEPTH) AS avg_discount_depth, avg(ON_PROMO) AS promo_purchase_rate,
  coalesce(sum(TOTAL_DISCOUNT), 0) AS total_discount_received, count(DISTINCT WEEK_NO) AS weeks_active,
  sum(SALES_VALUE) / count(DISTINCT BASKET_ID) AS avg_spend_per_visit,
  coalesce(sum(TOTAL_DISCOUNT), 0) / CASE WHEN sum(SALES_VALUE) = 0 THEN 1 ELSE sum(SALES_VALUE) END AS discount_sensitivity
FROM m GROUP BY household_key
"""

RFM_DEMOGRAPHICS_SQL = f"""
WITH r AS ({HOUSEHOLD_RFM_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL})
SELECT r.household_key, r.recency, r.frequency, r.monetary, d.INCOME_DESC, d.HOUSEHOLD_SIZE_DESC,
  d.INCOME_NUMERIC, d.HH_SIZE_NUMERIC
FROM r LEFT JOIN d ON r.household_key = d.household_key
"""

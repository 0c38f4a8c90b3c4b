"""Purchase lines are shuffled once at most on their way to the master table, and never for a small lookup."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from basketlens.operators import campaigns, demand, households, prepare
from basketlens.sources.feeds import ROW_ORDER, feed_struct, read_feed


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_exposure_join_shuffles_lines(spark, sf001):
    feeds = [read_feed(spark, sf001, name, with_order=name != "transaction_data")
             for name in ("transaction_data", "product", "hh_demographic", "causal_data")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for lookups beyond the planner's own limit
    try:
        assert plan_of(prepare.prepare_master_lines(*feeds, ROW_ORDER)).count("SortMergeJoin") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_of_a_basket_stay_together_in_the_exposure_join(spark, sf001):
    feeds = [read_feed(spark, sf001, name, with_order=name == "causal_data") for name in ("transaction_data", "causal_data")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt_by = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan_of(prepare.promo_exposure(*feeds)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [re.findall(r"(\w+)#", keys) for keys in dealt_by] == [["STORE_ID", "WEEK_NO"]] * 2


def test_distinct_household_values_are_shuffled_without_the_other_measures(spark, sf001):
    lines = prepare.line_pricing(read_feed(spark, sf001, "transaction_data")).withColumn("DEPARTMENT", F.lit("GROCERY"))
    assert "Expand" not in plan_of(households.household_rfm(lines))


def test_baskets_are_counted_without_texts(spark, sf001):
    lines = prepare.line_pricing(read_feed(spark, sf001, "transaction_data")).withColumns(
        {"COMMODITY_DESC": F.lit("TEA"), "SEGMENT_NAME": F.col("STORE_ID").cast("string"), "HAD_DISPLAY": F.lit(0),
         "HAD_MAILER": F.lit(0), "IS_FESTIVE": F.lit(0)})
    dealt_by = re.findall(r"Exchange hashpartitioning\(([^)]*BASKET_ID[^)]*), \d+\)", plan_of(demand.weekly_demand(lines)))
    assert [re.findall(r"(\w+)#", keys) for keys in dealt_by] == [["_group", "BASKET_ID"]]


def test_sums_of_the_weekly_panel_are_not_kept_per_basket(spark, sf001):
    lines = prepare.line_pricing(read_feed(spark, sf001, "transaction_data")).withColumns(
        {"COMMODITY_DESC": F.lit("TEA"), "SEGMENT_NAME": F.lit("all"), "HAD_DISPLAY": F.lit(0), "HAD_MAILER": F.lit(0), "IS_FESTIVE": F.lit(0)})
    plan = plan_of(demand.weekly_demand(lines))
    assert re.findall(r"keys=\[[^\]]*BASKET_ID[^\]]*\], functions=\[[^\]]", plan) == []


def test_known_rows_are_found_with_nulls_and_signed_zeros(spark):
    def lines(*rows):
        return spark.createDataFrame([(1, basket, 1, 1, 1, 2.0, store, discount, 900, 1, 0.0, 0.0) for basket, store, discount in rows],
                                     feed_struct("transaction_data"))

    known = lines((1, None, 0.0), (2, 5, 0.0))
    fresh = prepare.rows_not_in(lines((1, None, -0.0), (2, 5, -1.0), (3, None, 0.0)), known)
    assert sorted(row.BASKET_ID for row in fresh.collect()) == [2, 3]
    assert prepare.clean_transactions(lines((1, None, 0.0), (1, None, -0.0), (1, 5, 0.0))).count() == 2


def test_purchases_before_a_campaign_are_summed_after_their_shuffle(spark, sf001):
    lines, *others = [read_feed(spark, sf001, name) for name in ("transaction_data", "coupon", "campaign_table", "campaign_desc")]
    dealt_by = re.findall(r"Exchange hashpartitioning\(([^)]*PRODUCT_ID[^)]*), \d+\)", plan_of(campaigns.matching_coupons(lines, *others)))
    assert ["household_key", "PRODUCT_ID"] in [re.findall(r"(\w+)#", keys) for keys in dealt_by]
    assert not any("DAY#" in keys for keys in dealt_by)

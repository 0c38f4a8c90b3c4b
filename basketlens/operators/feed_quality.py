"""Records of the retail feeds that contradict each other or point nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.feeds import FEED_SCHEMAS

# Feeds in which rows with one key should agree, and that key.
KEYS = {"conflicting_product": ("product", ["PRODUCT_ID"]), "conflicting_household": ("hh_demographic", ["household_key"]),
        "conflicting_exposure": ("causal_data", ["PRODUCT_ID", "STORE_ID", "WEEK_NO"])}


def _conflicting(feed: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """All rows whose key also occurs with other values in ``columns``; nulls equal each other."""
    row = F.struct(*columns)
    differ = feed.groupBy(*keys).agg(F.min(row).alias("low"), F.max(row).alias("high")).where(~F.col("low").eqNullSafe(F.col("high")))
    return feed.join(differ.select(*keys), keys, "left_semi")


def broken_rules(feeds: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """For each rule and its feed, the rows that break it.  ``feeds`` holds the feeds by name."""
    lines, products, redeemed = feeds["transaction_data"], feeds["product"].select("PRODUCT_ID").distinct(), feeds["coupon_redempt"]
    targeted = feeds["campaign_table"].select("household_key", "CAMPAIGN").distinct()
    discounts = F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in ("RETAIL_DISC", "COUPON_DISC", "COUPON_MATCH_DISC")])
    return {
        ("unknown_product", "transaction_data"): lines.join(products, "PRODUCT_ID", "left_anti"),
        ("mixed_basket", "transaction_data"): _conflicting(lines, ["BASKET_ID"], ["household_key", "DAY"]),
        ("positive_discount", "transaction_data"): lines.where(discounts > 0),
        **{(rule, feed): _conflicting(feeds[feed], keys, [c for c, _ in FEED_SCHEMAS[feed]]) for rule, (feed, keys) in KEYS.items()},
        ("unknown_coupon_product", "coupon"): feeds["coupon"].join(products, "PRODUCT_ID", "left_anti"),
        ("untargeted_redemption", "coupon_redempt"): redeemed.join(targeted, ["household_key", "CAMPAIGN"], "left_anti"),
        ("reversed_campaign", "campaign_desc"): feeds["campaign_desc"].where("END_DAY < START_DAY"),
    }


def quarantine(broken: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Every bad row as JSON with its rule and feed; a row that breaks several rules appears for each."""
    rows = [df.select(F.lit(rule).alias("rule"), F.lit(feed).alias("feed"), F.to_json(F.struct(*[c for c, _ in FEED_SCHEMAS[feed]]),
                                                                                     {"ignoreNullFields": "false"}).alias("record"))
            for (rule, feed), df in broken.items()]
    return reduce(DataFrame.unionByName, rows)


def feed_quality(feeds: dict[str, DataFrame], quarantined: DataFrame) -> DataFrame:
    """Rows and bad rows per rule, for every rule."""
    bad = quarantined.groupBy("rule").agg(F.count(F.lit(1)).alias("n_bad"))
    totals = {feed: feeds[feed].agg(F.count(F.lit(1)).alias("n_rows")) for _, feed in broken_rules(feeds)}
    rows = [totals[feed].select(F.lit(rule).alias("rule"), F.lit(feed).alias("feed"), "n_rows") for rule, feed in broken_rules(feeds)]
    return reduce(DataFrame.unionByName, rows).join(bad, "rule", "left").select("rule", "feed", "n_rows", F.coalesce("n_bad", F.lit(0)).alias("n_bad"))


def _quality_sql() -> str:
    conditions = {
        ("unknown_product", "transaction_data"): "PRODUCT_ID NOT IN (SELECT PRODUCT_ID FROM product)",
        ("mixed_basket", "transaction_data"): "BASKET_ID IN (SELECT BASKET_ID FROM transaction_data GROUP BY 1 "
                                              "HAVING count(DISTINCT household_key) > 1 OR count(DISTINCT DAY) > 1)",
        ("positive_discount", "transaction_data"): "RETAIL_DISC > 0 OR COUPON_DISC > 0 OR COUPON_MATCH_DISC > 0",
        ("unknown_coupon_product", "coupon"): "PRODUCT_ID NOT IN (SELECT PRODUCT_ID FROM product)",
        ("untargeted_redemption", "coupon_redempt"): "(household_key, CAMPAIGN) NOT IN (SELECT (household_key, CAMPAIGN) FROM campaign_table)",
        ("reversed_campaign", "campaign_desc"): "END_DAY < START_DAY",
    }
    for rule, (feed, keys) in KEYS.items():
        key = ", ".join(keys)
        conditions[rule, feed] = f"({key}) IN (SELECT ({key}) FROM (SELECT DISTINCT * FROM {feed}) GROUP BY {key} HAVING count(*) > 1)"
    return "\nUNION ALL\n".join(f"SELECT '{rule}' AS rule, '{feed}' AS feed, count(*) AS n_rows, count(*) FILTER (WHERE {bad}) AS n_bad FROM {feed}"
                                for (rule, feed), bad in conditions.items())


# Equivalent DuckDB SQL for the counts per rule over the raw feeds.
FEED_QUALITY_SQL = _quality_sql()

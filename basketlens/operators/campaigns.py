"""Coupon campaigns: redemptions by type, effect on spending, and the coupons that suit a household."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import lookup_table


def campaign_redemption_rates(redemptions: DataFrame, targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign type: targeted households, redemptions, their ratio and the share redeemed after the campaign's end.

    ``campaigns`` decides the type of a campaign; campaigns missing there are
    left out.  Repeated rows of the feeds count once.
    """
    types = campaigns.select("CAMPAIGN", "DESCRIPTION", "END_DAY").dropDuplicates(["CAMPAIGN"])
    targeted = (targets.select("CAMPAIGN", "household_key").join(types, "CAMPAIGN")
                .groupBy("DESCRIPTION").agg(F.count_distinct("household_key").alias("targeted_households")))
    redeemed = (redemptions.distinct().join(types, "CAMPAIGN").groupBy("DESCRIPTION")
                .agg(F.count(F.lit(1)).alias("redemptions"), F.avg((F.col("DAY") > F.col("END_DAY")).cast("double")).alias("late_share")))
    return (types.select("DESCRIPTION").distinct().join(targeted, "DESCRIPTION", "left").join(redeemed, "DESCRIPTION", "left")
            .select("DESCRIPTION", F.coalesce("targeted_households", F.lit(0)).alias("targeted_households"),
                    F.coalesce("redemptions", F.lit(0)).alias("redemptions"),
                    F.when(F.col("targeted_households") > 0, F.coalesce("redemptions", F.lit(0)) / F.col("targeted_households"))
                    .alias("redemptions_per_household"), "late_share"))


def campaign_lift(lines: DataFrame, targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: mean spend of targeted and other households during it and as long before it, and the lift.

    The lift is the change of the targeted households less that of the others.
    A campaign still running counts up to the last day with purchases; one
    without any day left has no row.  ``lines`` are cleaned purchase lines.
    """
    totals = lines.agg(F.max("DAY").alias("last_day"), F.count_distinct("household_key").alias("households"))
    spans = (campaigns.dropDuplicates(["CAMPAIGN"]).crossJoin(F.broadcast(totals))  # one row of totals
             .withColumn("last", F.least("END_DAY", "last_day")).withColumn("days", F.col("last") - F.col("START_DAY") + 1)
             .where("days >= 1").select("CAMPAIGN", "DESCRIPTION", "households", "START_DAY", "last", "days"))
    calendar = spans.select("CAMPAIGN", "START_DAY", F.explode(F.sequence(F.col("START_DAY") - F.col("days"), F.col("last"))).alias("DAY"))
    spend = [F.sum(F.when(F.col("DAY") < F.col("START_DAY"), F.col("spend")).otherwise(0.0)),
             F.sum(F.when(F.col("DAY") >= F.col("START_DAY"), F.col("spend")).otherwise(0.0))]
    daily = lines.groupBy("household_key", "DAY").agg(F.sum("SALES_VALUE").alias("spend"))
    everyone = (daily.groupBy("DAY").agg(F.sum("spend").alias("spend")).join(calendar, "DAY").groupBy("CAMPAIGN")
                .agg(*[total.alias(f"all_{part}") for total, part in zip(spend, ("before", "during"))]))
    members = targets.select("CAMPAIGN", "household_key").distinct()
    reached = (members.join(lines.select("household_key").distinct(), "household_key").groupBy("CAMPAIGN")
               .agg(F.count(F.lit(1)).alias("targeted_households")))
    targeted = (daily.join(members, "household_key").join(calendar, ["CAMPAIGN", "DAY"]).groupBy("CAMPAIGN")
                .agg(*[total.alias(f"sum_{part}") for total, part in zip(spend, ("before", "during"))]))
    sums = (spans.join(reached, "CAMPAIGN", "left").join(everyone, "CAMPAIGN", "left").join(targeted, "CAMPAIGN", "left")
            .fillna(0, ["targeted_households", "all_before", "all_during", "sum_before", "sum_during"])
            .withColumn("other_households", F.col("households") - F.col("targeted_households")))
    means = sums.select(
        "CAMPAIGN", "DESCRIPTION", "targeted_households", "other_households",
        *[F.try_divide(F.col(f"sum_{part}"), F.col("targeted_households")).alias(f"targeted_{part}") for part in ("before", "during")],
        *[F.try_divide(F.col(f"all_{part}") - F.col(f"sum_{part}"), F.col("other_households")).alias(f"other_{part}")
          for part in ("before", "during")])
    return means.withColumn("lift", (F.col("targeted_during") - F.col("targeted_before"))
                            - (F.col("other_during") - F.col("other_before")))


def matching_coupons(lines: DataFrame, coupons: DataFrame, targets: DataFrame, campaigns: DataFrame, most: int = 3) -> DataFrame:
    """Per targeted household and campaign, the ``most`` coupons on whose products it spent most before the start.

    Purchases are summed by product before they meet the coupons, so a product
    on many coupons does not multiply the purchase lines.
    """
    starts = campaigns.select("CAMPAIGN", "START_DAY").dropDuplicates(["CAMPAIGN"])
    members = targets.select("CAMPAIGN", "household_key").distinct().join(starts, "CAMPAIGN")
    offers = coupons.select("CAMPAIGN", "COUPON_UPC", "PRODUCT_ID").distinct()
    # Other purchases match no coupon or have no targeted household.
    kept = lines.select("household_key", "PRODUCT_ID", "DAY", "SALES_VALUE")
    for key, table in (("PRODUCT_ID", offers), ("household_key", members)):
        kept = kept.join(lookup_table(table.select(key).distinct()), key, "left_semi")
    # Few lines share household, product and day, so summing them before their shuffle would only fill memory.
    daily = kept.repartition("household_key", "PRODUCT_ID").groupBy("household_key", "PRODUCT_ID", "DAY").agg(F.sum("SALES_VALUE").alias("spend"))
    bought = (daily.join(members, "household_key").where("DAY < START_DAY")
              .groupBy("household_key", "CAMPAIGN", "PRODUCT_ID").agg(F.sum("spend").alias("spend")))
    matched = (bought.join(offers, ["CAMPAIGN", "PRODUCT_ID"]).groupBy("household_key", "CAMPAIGN", "COUPON_UPC")
               .agg(F.round(F.sum("spend"), 2).alias("spend")).where("spend > 0"))
    best_first = Window.partitionBy("household_key", "CAMPAIGN").orderBy(F.desc("spend"), "COUPON_UPC")
    return (matched.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
            .select("household_key", "CAMPAIGN", "COUPON_UPC", "rank", "spend"))

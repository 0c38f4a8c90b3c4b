"""Campaign comparison on hand-worked rows."""

from __future__ import annotations

from basketlens.operators.campaigns import campaign_redemption_rates


def test_rates_by_campaign_type(spark):
    campaigns = spark.createDataFrame([("TypeA", 1, 10, 20), ("TypeA", 2, 30, 25), ("TypeB", 3, 1, 5), ("TypeC", 4, 1, 5)],
                                      "DESCRIPTION string, CAMPAIGN int, START_DAY int, END_DAY int")
    targets = spark.createDataFrame([("TypeA", 7, 1), ("TypeA", 7, 1), ("TypeA", 7, 2), ("TypeA", 8, 2), ("TypeB", 9, 3), ("TypeB", 9, 99)],
                                    "DESCRIPTION string, household_key long, CAMPAIGN int")
    # On the last day, late, a repeated row, late for a campaign that ends before it starts, and an unknown campaign.
    redeemed = [(7, 20, 5, 1), (7, 21, 5, 1), (7, 21, 5, 1), (70, 30, 6, 2), (7, 3, 5, 99), (1, 1, 1, 4)]
    redemptions = spark.createDataFrame(redeemed, "household_key long, DAY int, COUPON_UPC long, CAMPAIGN int")
    got = {r.DESCRIPTION: tuple(r)[1:] for r in campaign_redemption_rates(redemptions, targets, campaigns).collect()}
    assert got == {"TypeA": (2, 3, 1.5, 2 / 3), "TypeB": (1, 0, 0.0, None), "TypeC": (0, 1, None, 0.0)}

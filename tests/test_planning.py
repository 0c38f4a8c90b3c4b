"""Campaign effects, coupon choice and planning reports on hand-worked rows and against NumPy."""

from __future__ import annotations

import math
import re
from itertools import permutations

import numpy as np
import pytest

from basketlens.operators import campaigns, planning

LINES = "household_key long, BASKET_ID long, DAY int, PRODUCT_ID long, QUANTITY long, SALES_VALUE double, WEEK_NO int"


def test_lift_counts_silent_households_and_cuts_a_running_campaign(spark):
    # Household 3 never buys in either period but counts; the campaign's last known day is 12.
    lines = spark.createDataFrame([(1, 1, 9, 1, 1, 4.0, 2), (1, 2, 11, 1, 1, 10.0, 2), (2, 3, 8, 1, 1, 6.0, 2), (2, 4, 12, 1, 1, 2.0, 2),
                                   (3, 5, 1, 1, 1, 99.0, 1)], LINES)
    described = spark.createDataFrame([("TypeA", 1, 10, 20), ("TypeB", 2, 13, 20), ("TypeC", 3, 11, 12)],
                                      "DESCRIPTION string, CAMPAIGN int, START_DAY int, END_DAY int")
    targets = spark.createDataFrame([(1, 1), (1, 1), (50, 1)], "household_key long, CAMPAIGN int")
    got = {r.CAMPAIGN: tuple(r)[1:] for r in campaigns.campaign_lift(lines, targets, described).collect()}
    assert got == {1: ("TypeA", 1, 2, 4.0, 10.0, 3.0, 1.0, 8.0), 3: ("TypeC", 0, 3, None, None, 4 / 3, 4.0, None)}


def test_coupons_match_earlier_purchases(spark):
    lines = spark.createDataFrame([(1, 1, 5, 10, 1, 2.0, 1), (1, 2, 6, 11, 1, 2.0, 1), (1, 3, 7, 12, 1, 1.0, 1), (1, 4, 10, 13, 1, 50.0, 2)], LINES)
    coupons = spark.createDataFrame([(101, 10, 1), (101, 10, 1), (100, 11, 1), (102, 10, 1), (102, 11, 1), (103, 12, 1), (104, 13, 1)],
                                    "COUPON_UPC long, PRODUCT_ID long, CAMPAIGN int")
    targets = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (1, 9)], "household_key long, CAMPAIGN int")
    described = spark.createDataFrame([("TypeA", 1, 10, 20)], "DESCRIPTION string, CAMPAIGN int, START_DAY int, END_DAY int")
    got = sorted(map(tuple, campaigns.matching_coupons(lines, coupons, targets, described).collect()), key=lambda r: r[3])
    assert got == [(1, 1, 102, 1, 4.0), (1, 1, 100, 2, 2.0), (1, 1, 101, 3, 2.0)]


def test_bundles_count_a_product_once_a_basket(spark):
    rows = [(1, b, 1, p, 1, 1.0, 1) for b, products in enumerate([(1, 2), (2, 1, 1), (1, 3), (2,)]) for p in products]
    got = planning.bundle_candidates(spark.createDataFrame(rows, LINES), min_baskets=2).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3, 3, 2, 2 * 4 / 9)]


def test_bundles_send_lists_of_products_instead_of_pairs(spark):
    # Products 0 to 59 in 40 baskets; lines without a basket number count as one basket more, but pair nothing.
    rows = [(1, b, 1, p, 1, 1.0, 1) for b in range(40) for p in range(60)] + [(1, None, 1, p, 1, 1.0, 1) for p in (0, 1)]
    rows += [(1, 100 + n, 1, 100 + n % 7, 1, 1.0, 1) for n in range(6_000)]  # with them, 59 and 100 to 106 are frequent products
    rows += [(1, 100 + n, 1, 59, 1, 1.0, 1) for n in range(100)]
    bundles = planning.bundle_candidates(spark.createDataFrame(rows, LINES))
    dealt_by = [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", bundles._jdf.queryExecution().executedPlan().toString())]
    assert ["one"] in dealt_by and max(map(len, dealt_by)) == 1
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in bundles.collect()}
    baskets = {p: 40 for p in range(60)} | {0: 41, 1: 41, 59: 140} | {100 + n: len(range(n, 6_000, 7)) for n in range(7)}
    together = {(a, b): 40 for a in range(60) for b in range(a + 1, 60)} | {(59, 100 + n): len(range(n, 100, 7)) for n in range(7)}
    assert got == {(a, b): (baskets[a], baskets[b], n, pytest.approx(n * 6040 / (baskets[a] * baskets[b]))) for (a, b), n in together.items()}


def test_test_sizes_count_households_without_purchase(spark):
    # Two households, two full periods; week 9 belongs to an unfinished one.
    lines = spark.createDataFrame([(1, 1, 1, 1, 1, 3.0, 1), (1, 2, 1, 1, 1, 1.0, 4), (2, 3, 1, 1, 1, 2.0, 5), (2, 4, 1, 1, 1, 70.0, 9),
                                   (2, 5, 1, 8, 1, 70.0, 1)], LINES)
    products = spark.createDataFrame([(1, "MILK")], "PRODUCT_ID long, COMMODITY_DESC string")
    (row,) = planning.promotion_test_sizes(lines, products).collect()
    deviation = np.std([4.0, 0, 0, 2.0], ddof=1)
    needed = 2 * (1.959964 + 0.841621) ** 2 * deviation ** 2 / 0.15 ** 2
    assert tuple(row) == ("MILK", 4, 1.5, pytest.approx(deviation), pytest.approx(needed))


def test_cross_prices_match_least_squares(spark):
    random = np.random.default_rng(1)
    names, weeks, rows = ["MILK", "TEA", "SALT"], range(1, 31), []
    for product, week in ((p, w) for p in range(3) for w in weeks):
        price = 2.5 if product == 2 else float(random.uniform(1, 5))  # the price of salt never changes
        for basket in range(4 if (product, week) == (0, 3) else 5):  # one week has too few baskets
            quantity = int(random.integers(1, 9))
            rows.append((1, basket + 10 * week, week, product, quantity, price * quantity, week))
    products = spark.createDataFrame(list(enumerate(names)), "PRODUCT_ID long, COMMODITY_DESC string")
    got = {(r.category, r.other_category): r for r in planning.cross_price_effects(spark.createDataFrame(rows, LINES), products).collect()}
    assert set(got) == {("MILK", "TEA"), ("TEA", "MILK")}
    for one, two in permutations((0, 1)):
        shared = [w for w in weeks if w != 3]
        sold = [math.log1p(sum(r[4] for r in rows if r[3] == one and r[6] == w)) for w in shared]
        prices = [[math.log1p(np.mean([r[5] / r[4] for r in rows if r[3] == p and r[6] == w])) for w in shared] for p in (one, two)]
        effects = np.linalg.lstsq(np.column_stack([np.ones(29), *prices, shared]), np.array(sold), rcond=None)[0]
        row = got[names[one], names[two]]
        assert (row.own_elasticity, row.cross_elasticity, row.n_weeks) == (pytest.approx(effects[1]), pytest.approx(effects[2]), 29)
        assert 0 < row.p_value < 1


def test_forecast_of_known_weeks_ignores_later_lines(spark):
    def forecast(late):
        sold = {w: w for w in range(1, 13)} | {w: late for w in range(13, 21)}
        rows = [(1, w, w, 1, q, 1.0, w) for w, q in sold.items()] + [(1, 99, 99, 2, 5, 1.0, 15)]
        products = spark.createDataFrame([(1, "MILK"), (2, "NEW")], "PRODUCT_ID long, COMMODITY_DESC string")
        return {r.WEEK_NO: (r.actual_quantity, r.forecast_quantity)
                for r in planning.weekly_demand_forecast(spark.createDataFrame(rows, LINES), products).collect()}

    assert forecast(30) == {w: (30, 8.5) for w in range(13, 21)} | {w: (None, 30.0) for w in range(21, 29)}
    assert forecast(7)[20] == (7, 8.5)


def test_forecast_beats_the_last_known_week(spark, sf01):
    from basketlens.plans import jobs

    rows = jobs.forecast_weekly_demand(spark, sf01).where("actual_quantity is not null").toPandas()
    lines = jobs.enrich_lines(spark, sf01).join(jobs.clean_transactions(spark, sf01).select("BASKET_ID", "PRODUCT_ID", "QUANTITY", "WEEK_NO"),
                                                ["BASKET_ID", "PRODUCT_ID"])
    last = rows.WEEK_NO.min() - 1
    naive = {r[0]: r[1] for r in lines.where(f"WEEK_NO = {last}").groupBy("COMMODITY_DESC").sum("QUANTITY").collect()}
    actual = np.log1p(rows.actual_quantity.astype(float))
    repeated = np.log1p(rows.COMMODITY_DESC.map(naive).fillna(0).astype(float))
    assert abs(np.log1p(rows.forecast_quantity) - actual).sum() < abs(repeated - actual).sum()

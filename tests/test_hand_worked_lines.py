"""Household measures and reports over five made-up purchase lines, with every expected figure worked out by hand."""

from __future__ import annotations

import pytest

from basketlens.operators import demand, households, reports

COLUMNS = ("household_key bigint, BASKET_ID bigint, PRODUCT_ID bigint, DEPARTMENT string, COMMODITY_DESC string, WEEK_NO int, "
           "QUANTITY bigint, SALES_VALUE double, UNIT_PRICE double, TOTAL_DISCOUNT double, DISCOUNT_DEPTH double, ON_PROMO int, "
           "HAS_RETAIL_DISC int, HAS_COUPON_DISC int, HAD_DISPLAY int, HAD_MAILER int")


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([
        (1, 1, 1, "DAIRY", "MILK", 1, 2, 4.0, 2.0, 1.0, 0.2, 1, 1, 0, 0, 0),
        (1, 1, 2, "DAIRY", "CHEESE", 1, 1, 6.0, 6.0, 0.0, 0.0, 0, 0, 0, 1, 0),
        (1, 2, 1, "DAIRY", "MILK", 3, 1, 2.0, 2.0, None, 0.0, 0, 0, 0, 0, 0),
        (2, 3, 3, "BAKERY", "BREAD", 5, 4, 8.0, 2.0, 2.0, 0.6, 1, 1, 1, 0, 0),
        (2, 3, 1, "DAIRY", "MILK", 5, 1, 10.0, 10.0, 0.0, 0.0, 0, 0, 0, 0, 0)], COLUMNS)


@pytest.fixture(scope="module")
def rfm(master):
    return households.household_rfm(master)


def test_household_measures(rfm):
    got = {r.household_key: tuple(r)[1:] for r in rfm.collect()}
    assert got[1] == pytest.approx((2, 2, 12.0, 4.0, 4, 2, 1, 0.2 / 3, 1 / 3, 1.0, 2, 6.0, 1 / 12))
    assert got[2] == pytest.approx((0, 1, 18.0, 9.0, 5, 2, 2, 0.3, 0.5, 2.0, 1, 18.0, 1 / 9))


def test_measures_keep_households_without_demographics(spark, rfm):
    known = spark.createDataFrame([(1, "Under 15K", "5+", 10000, 5.0), (7, "250K+", "1", 275000, 1.0)],
                                  "household_key bigint, INCOME_DESC string, HOUSEHOLD_SIZE_DESC string, INCOME_NUMERIC bigint, HH_SIZE_NUMERIC double")
    got = households.rfm_demographics(rfm, known).select("household_key", "monetary", "INCOME_DESC", "INCOME_NUMERIC", "HH_SIZE_NUMERIC")
    assert sorted(map(tuple, got.collect())) == [(1, 12.0, "Under 15K", 10000, 5.0), (2, 18.0, None, None, None)]


def test_categories_by_baskets(master):
    assert [tuple(r) for r in demand.top_basket_categories(master, 2).collect()] == [(1, "MILK", 3), (2, "BREAD", 1)]


def test_profile_and_summary(master, rfm):
    assert tuple(reports.dataset_profile(master, rfm).first()) == (5, 2, 1, 5, 2, 3, 2)
    assert tuple(reports.sales_summary(master, rfm).first()) == (30.0, 10.0, 40.0, pytest.approx(0.4), 15.0, 1.5, "DAIRY", "MILK")


def test_histograms_keep_empty_bins(master, rfm):
    depths = sorted(map(tuple, reports.discount_histogram(master, 4).collect()))
    assert [(row[0], row[3]) for row in depths] == [(1, 1), (2, 0), (3, 0), (4, 1)]
    assert [row[1] for row in depths] == pytest.approx([0.2, 0.3, 0.4, 0.5]) and depths[3][2] == pytest.approx(0.6)
    assert sorted(map(tuple, reports.rfm_histograms(rfm, 2).collect())) == [
        ("frequency", 1, 1.0, 1.5, 1), ("frequency", 2, 1.5, 2.0, 1), ("monetary", 1, 12.0, 15.0, 1), ("monetary", 2, 15.0, 18.0, 1),
        ("recency", 1, 0.0, 1.0, 1), ("recency", 2, 1.0, 2.0, 1)]


def test_share_of_lines_by_channel(master):
    assert [tuple(r) for r in reports.channel_exposure(master).collect()] == [
        ("Retail Discount", 40.0), ("Coupon", 20.0), ("In-Store Display", 20.0), ("Mailer", 0.0)]


def test_price_boxes(spark):
    prices = [("TEA", float(x), 9.0) for x in (1, 2, 3, 4, 100)] + [("SALT", 5.0, 1.0), ("TEA", None, 1.0), ("RARE", 1.0, 0.1)]
    lines = spark.createDataFrame(prices, "COMMODITY_DESC string, UNIT_PRICE double, SALES_VALUE double")
    assert sorted(map(tuple, reports.price_distribution(lines, 2).collect())) == [
        ("SALT", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0), ("TEA", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]

"""Reports over a few made-up rows, with every expected figure worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.operators import budget, elasticity, reports
from basketlens.operators.kmeans import fit_many


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [(1, 10, "DAIRY", 4.0, 1), (1, 10, "DAIRY", 2.0, 0), (1, 11, "BAKERY", 6.0, 0), (2, 12, None, 9.0, 1),
         (2, 12, "MEAT", 1.5, None)],
        "WEEK_NO int, BASKET_ID bigint, DEPARTMENT string, SALES_VALUE double, ON_PROMO int")


@pytest.fixture(scope="module")
def fitted(spark):
    return spark.createDataFrame(
        [("MILK", "A", -2.0, 0.2, 1.0, None, 40, True), ("BREAD", "A", -0.1, 0.4, 2.0, 0.5, 20, True),
         ("EGGS", "A", -1.0, 9.0, 9.0, 9.0, 19, True), ("SOUP", "A", -0.5, 9.0, 9.0, 9.0, 40, False),
         ("COUPON/MISC ITEMS", "B", -3.0, 0.1, 0.1, 0.1, 40, True), ("TEA", "B", None, 0.3, 0.3, 0.3, 40, True)],
        "COMMODITY_DESC string, SEGMENT_NAME string, elasticity double, promo_effect double, display_effect double, "
        "mailer_effect double, n_observations bigint, is_significant boolean")


def test_weekly_revenue(lines):
    got = {tuple(r) for r in reports.weekly_revenue(lines).collect()}
    assert got == {(1, 12.0, 2, 4.0), (2, 10.5, 1, 5.25)}


def test_top_departments_break_ties_by_name_and_skip_nulls(lines):
    assert [tuple(r) for r in reports.top_departments(lines, 2).collect()] == [(1, "BAKERY", 6.0), (2, "DAIRY", 6.0)]


def test_promo_split_counts_unknown_as_full_price(lines):
    assert {tuple(r) for r in reports.promo_split(lines).collect()} == {("Discounted", 13.0, 2), ("Full Price", 9.5, 3)}


def test_channel_mean_effect_uses_significant_long_fits(fitted):
    got = {(r["SEGMENT_NAME"], r["channel"]): r["effect"] for r in elasticity.channel_mean_effect(fitted).collect()}
    assert got == pytest.approx({("A", "Discount"): 0.3, ("A", "Display"): 1.5, ("A", "Mailer"): 0.5,
                                 ("B", "Discount"): 0.2, ("B", "Display"): 0.2, ("B", "Mailer"): 0.2})


def test_eligible_pairs_are_products_below_the_threshold(fitted):
    assert {r["COMMODITY_DESC"] for r in budget.eligible_pairs(fitted).collect()} == {"MILK", "EGGS", "SOUP"}


def test_overview_kpis(spark, fitted):
    households = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "household_key bigint, SEGMENT_NAME string")
    assert tuple(reports.overview_kpis(households, fitted, spark.range(14)).first()) == (3, 2, 6, 14)


def test_unfinished_clustering_is_an_error(spark):
    x = np.random.default_rng(3).normal(size=(200, 2))
    points = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)],
                                   "household_key bigint, features array<double>")
    with pytest.raises(RuntimeError, match="converge"):
        fit_many(points, [5], starts=1, max_iter=1)

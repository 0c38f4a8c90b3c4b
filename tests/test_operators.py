"""Hand-made cases for the operators: small tables built here, with odd rows.

Every row in this file (lines, products, households, exposure codes, elasticities)
is made up for the tests.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlens.functions.text import title_case
from basketlens.operators import demand, drivers, elasticity, prepare, promotions, segments
from basketlens.sources.feeds import FEED_SCHEMAS, ROW_ORDER, read_feed

LINE_SCHEMA = ", ".join(f"{c} {t}" for c, t in FEED_SCHEMAS["transaction_data"])


def _line(hh=1, basket=10, day=1, product=100, qty=2, sales=6.0, store=1, retail=-1.0, time=1200, week=1,
          coupon=-0.5, match=-0.5):
    return (hh, basket, day, product, qty, sales, store, retail, time, week, coupon, match)


def test_clean_transactions_drops_repeats_and_non_positive_lines(spark):
    rows = [_line(), _line(), _line(sales=0.0), _line(qty=-1), _line(sales=None), _line(store=None),
            _line(store=None)]
    out = prepare.clean_transactions(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert len(out) == 2
    assert sorted(r["STORE_ID"] is None for r in out) == [False, True]


def test_line_pricing_example_and_missing_discount(spark):
    rows = [_line(), _line(basket=11, coupon=None)]
    out = {r["BASKET_ID"]: r for r in prepare.line_pricing(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    full = out[10]
    assert (full["UNIT_PRICE"], full["TOTAL_DISCOUNT"], full["SHELF_PRICE"], full["SHELF_UNIT_PRICE"]) == (3, 2, 8, 4)
    assert full["DISCOUNT_DEPTH"] == 0.25
    assert (full["ON_PROMO"], full["HAS_RETAIL_DISC"], full["HAS_COUPON_DISC"]) == (1, 1, 1)
    gap = out[11]
    assert gap["TOTAL_DISCOUNT"] is None and gap["SHELF_PRICE"] is None
    assert gap["DISCOUNT_DEPTH"] == 0.0 and gap["ON_PROMO"] == 0
    assert gap["HAS_RETAIL_DISC"] == 1 and gap["HAS_COUPON_DISC"] == 0


def _with_order(df):
    return df.withColumn(ROW_ORDER, F.struct(F.lit("f").alias("file"), F.col("pos").alias("row"))).drop("pos")


def test_clean_products_keeps_first_row_and_normalizes_text(spark):
    schema = ("pos long, PRODUCT_ID bigint, MANUFACTURER bigint, DEPARTMENT string, BRAND string, "
              "COMMODITY_DESC string, SUB_COMMODITY_DESC string, CURR_SIZE_OF_PRODUCT string")
    rows = [(0, 1, 7, "\tmilk ", None, " ", "café au lait", "1 L"),
            (1, 1, 7, "later", "later", "later", "later", "1 L"),
            (2, 2, 8, "  Deli", "private", "COUPON/MISC ITEMS", "x", "2")]
    out = {r["PRODUCT_ID"]: r for r in prepare.clean_products(_with_order(spark.createDataFrame(rows, schema)))
           .collect()}
    assert (out[1]["DEPARTMENT"], out[1]["BRAND"], out[1]["COMMODITY_DESC"]) == ("MILK", "UNKNOWN", "")
    assert out[1]["SUB_COMMODITY_DESC"] == "CAFÉ AU LAIT"
    assert out[2]["DEPARTMENT"] == "DELI"


def test_clean_demographics_numbers(spark):
    schema = ("pos long, household_key bigint, AGE_DESC string, MARITAL_STATUS_CODE string, INCOME_DESC string, "
              "HOMEOWNER_DESC string, HH_COMP_DESC string, HOUSEHOLD_SIZE_DESC string, KID_CATEGORY_DESC string")
    rows = [(0, 1, "a", "A", "250K+", "h", "c", "5+", "k"), (1, 1, "a", "A", "Under 15K", "h", "c", "1", "k"),
            (2, 2, "a", "A", "Undisclosed", "h", "c", "Unknown", "k"),
            (3, 3, "a", "A", " 50-74K", "h", "c", "2", "k")]
    out = {r["household_key"]: r for r in prepare.clean_demographics(_with_order(spark.createDataFrame(rows, schema)))
           .collect()}
    assert (out[1]["INCOME_NUMERIC"], out[1]["HH_SIZE_NUMERIC"]) == (275000, 5.0)
    assert (out[2]["INCOME_NUMERIC"], out[2]["HH_SIZE_NUMERIC"]) == (None, None)
    assert out[3]["INCOME_NUMERIC"] is None


def test_time_features_at_edges(spark):
    df = spark.createDataFrame([(w,) for w in [39, 40, 52, 53, 102, 103]] + [(None,)], "WEEK_NO int")
    out = prepare.time_features(df).collect()
    assert [r["IS_FESTIVE"] for r in out] == [0, 1, 1, 0, 1, 0, None]
    assert [r["QUARTER"] for r in out] == [3, 4, 4, 5, 8, 8, None]
    assert [r["YEAR_HALF"] for r in out] == [1, 1, 1, 2, 2, 2, None]


def test_exposure_codes(spark):
    lines = spark.createDataFrame([(p, 1, 5) for p in range(1, 6)], "PRODUCT_ID bigint, STORE_ID bigint, WEEK_NO int")
    causal = spark.createDataFrame(
        [(0, 1, 1, 5, "7", "0"), (1, 2, 1, 5, "0", "A"), (2, 3, 1, 5, "A", "1"), (3, 4, 1, 5, "1D", " 1"),
         (4, 1, 1, 5, "0", "0")],
        "pos long, PRODUCT_ID bigint, STORE_ID bigint, WEEK_NO int, display string, mailer string")
    out = {r["PRODUCT_ID"]: r for r in prepare.promo_exposure(lines, _with_order(causal), ROW_ORDER).collect()}
    assert [out[p]["HAD_DISPLAY"] for p in range(1, 6)] == [1, 0, 0, 0, 0]
    assert [out[p]["HAD_MAILER"] for p in range(1, 6)] == [0, 0, 1, 0, 0]


def test_weekly_minimum_baskets_and_panel_minimum_weeks(spark):
    rows = []
    for basket in range(4):
        rows.append(("A", "S", 1, 1000 + basket))
    for basket in range(5):
        rows.append(("A", "S", 2, 2000 + basket))
    lines = spark.createDataFrame(rows, "COMMODITY_DESC string, SEGMENT_NAME string, WEEK_NO int, BASKET_ID bigint")
    lines = lines.select("*", *[F.lit(1.0).alias(c) for c in ["SALES_VALUE", "SHELF_PRICE", "UNIT_PRICE",
                                                               "SHELF_UNIT_PRICE", "DISCOUNT_DEPTH"]],
                         F.lit(1).cast("bigint").alias("QUANTITY"),
                         *[F.lit(0).alias(c) for c in ["ON_PROMO", "HAD_DISPLAY", "HAD_MAILER", "IS_FESTIVE"]])
    weekly = demand.weekly_demand(lines).collect()
    assert [r["WEEK_NO"] for r in weekly] == [2]
    assert weekly[0]["log_quantity"] == pytest.approx(math.log1p(5))
    panel = spark.createDataFrame([("A", "S", w) for w in range(19)] + [("B", "S", w) for w in range(20)],
                                  "COMMODITY_DESC string, SEGMENT_NAME string, WEEK_NO int")
    kept = demand.regression_panel(panel).collect()
    assert {r["COMMODITY_DESC"] for r in kept} == {"B"}
    assert sorted(r["time_trend"] for r in kept) == list(range(20))


def test_stored_order_follows_part_numbers(spark, tmp_path):
    folder = tmp_path / "causal_data"
    folder.mkdir()
    for part, code in ((100000, "0"), (99999, "7")):
        pq.write_table(pa.table({"PRODUCT_ID": [1], "STORE_ID": [1], "WEEK_NO": [5], "display": [code], "mailer": ["0"]}),
                       folder / f"part-{part}-0a1b.c000.parquet")
    causal = read_feed(spark, str(tmp_path), "causal_data", with_order=True)
    lookup = prepare.exposure_lookup(causal)
    assert [(r["_display"], r["_mailer"]) for r in lookup.collect()] == [(7.0, 0.0)]
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(PRODUCT_ID" in plan and "hashpartitioning(_file" not in plan


def test_silhouette_example(spark):
    pts = spark.createDataFrame([(i, [float(x)]) for i, x in enumerate([0, 1, 2, 6, 8, 11])],
                                "household_key bigint, features array<double>")
    labels = spark.createDataFrame([(i, 0 if i < 3 else 1) for i in range(6)], "household_key bigint, CLUSTER int")
    sil = segments.cluster_silhouette(pts, labels).first()["silhouette"]
    assert sil == pytest.approx(0.664942, abs=1e-6)


def test_silhouette_single_member_cluster_counts_zero(spark):
    pts = spark.createDataFrame([(0, [0.0]), (1, [1.0]), (2, [10.0])], "household_key bigint, features array<double>")
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, 1)], "household_key bigint, CLUSTER int")
    sil = segments.cluster_silhouette(pts, labels).first()["silhouette"]
    s0 = (10.0 - 1.0) / 10.0
    s1 = (9.0 - 1.0) / 9.0
    assert sil == pytest.approx((s0 + s1 + 0.0) / 3)


def test_merge_plan_folds_only_tiny_clusters():
    plan = segments.merge_plan({0: 60, 1: 35, 2: 3, 3: 2}, [[0.0], [10.0], [9.0], [1.0]])
    assert plan == {0: 0, 1: 1, 2: 2, 3: 0}
    plan = segments.merge_plan({0: 60, 1: 2, 2: 38}, [[0.0], [5.0], [10.0]])
    assert plan == {0: 0, 1: 0, 2: 1}
    assert segments.merge_plan({0: 1, 1: 1}, [[0.0], [1.0]], min_pct=0.9) == {0: 0, 1: 1}


def test_equal_medians_share_one_repeated_name(spark):
    rows = [(c * 10 + i, c, 5, 3, 100.0, 0.1, 0.2) for c in range(3) for i in range(4)]
    hh = spark.createDataFrame(rows, "household_key bigint, CLUSTER int, recency int, frequency bigint, "
                                     "monetary double, discount_sensitivity double, promo_purchase_rate double")
    names = {r["CLUSTER"]: r["SEGMENT_NAME"] for r in segments.name_clusters(segments.cluster_profiles(hh)).collect()}
    assert names == {0: "Occasional Buyers", 1: "Occasional Buyers (B)", 2: "Occasional Buyers (B)"}


def test_naming_rules(spark):
    profiles = spark.createDataFrame(
        [(0, 10, 1.0, 5.0, 900.0, 0.0, 0.1), (1, 10, 1.0, 5.0, 800.0, 0.0, 0.9),
         (2, 10, 1.0, 5.0, 100.0, 0.0, 0.8), (3, 10, 9.0, 5.0, 100.0, 0.0, 0.1),
         (4, 10, 1.0, 9.0, 100.0, 0.0, 0.1)],
        "CLUSTER int, count bigint, med_recency double, med_frequency double, med_monetary double, "
        "med_discount_sensitivity double, med_promo_rate double")
    names = {r["CLUSTER"]: r["SEGMENT_NAME"] for r in segments.name_clusters(profiles).collect()}
    assert names == {0: "Premium Loyalists", 1: "Deal-Seeking Big Spenders", 2: "Budget Deal Hunters",
                     3: "At-Risk / Lapsing", 4: "Frequent Low Spenders"}


def test_rank_profile_average_ranks(spark):
    rows = []
    for seg, value in [("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 5.0)]:
        rows.append((seg, 1, value, value, 0.0, 0.0))
    df = spark.createDataFrame(rows, "SEGMENT_NAME string, frequency bigint, monetary double, "
                                     "avg_spend_per_visit double, promo_purchase_rate double, "
                                     "discount_sensitivity double")
    out = {r["SEGMENT_NAME"]: r["pct_rank"] for r in segments.segment_rank_profile(df)
           .where("feature = 'monetary'").collect()}
    assert out == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0}


def test_scaled_features_population_deviation_and_constant(spark):
    rows = [(1, 0, 1, 10.0, 1.0, 0.1, 0.5, None, 3), (2, 2, 3, 30.0, 1.0, 0.1, 0.5, 0.2, 3)]
    rfm = spark.createDataFrame(rows, "household_key bigint, recency int, frequency bigint, monetary double, "
                                      "avg_spend_per_visit double, avg_discount_depth double, "
                                      "promo_purchase_rate double, discount_sensitivity double, "
                                      "unique_departments bigint")
    out = {r["household_key"]: r["features"] for r in segments.scaled_features(rfm).collect()}
    assert out[1] == pytest.approx([-1.0, -1.0, -1.0, 0.0, 0.0, 0.0, -1.0, 0.0])
    assert out[2] == pytest.approx([1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0])


def _el(spark, rows):
    return spark.createDataFrame(rows, "COMMODITY_DESC string, SEGMENT_NAME string, elasticity double")


def _base(spark, rows):
    return spark.createDataFrame(rows, "COMMODITY_DESC string, SEGMENT_NAME string, base_weekly_quantity double, "
                                       "base_avg_price double, base_weekly_revenue double")


def test_score_example(spark):
    req = spark.createDataFrame([("MILK", "S", "flat_10"), ("MILK", "S", "bogo"), ("NONE", "S", "flat_10")],
                                "category string, segment string, promo_key string")
    el = _el(spark, [("MILK", "S", -2.0)])
    base = _base(spark, [("MILK", "S", 100.0, 2.0, 200.0)])
    out = {r["promo_key"]: r for r in promotions.score_promotions(req, el, base).collect()}
    assert set(out) == {"flat_10", "bogo"}
    r = out["flat_10"]
    assert (r["volume_lift_pct"], r["incremental_revenue"], r["margin_impact"]) == (20.0, 64.0, -40.0)
    assert (r["total_promo_cost"], r["promo_roi"], r["net_incremental_revenue"]) == (96.0, 0.67, 51.2)
    assert r["cannibalization_loss"] == 12.8 and r["incremental_units"] == 80.0


def test_bogo_published_milk_figures(spark):
    req = spark.createDataFrame([("MILK", "S", "bogo")], "category string, segment string, promo_key string")
    out = promotions.score_promotions(req, _el(spark, [("MILK", "S", -5.87)]),
                                      _base(spark, [("MILK", "S", 100.0, 2.0, 200.0)])).first()
    assert out["volume_lift_pct"] == 293.5
    assert out["margin_impact_pct"] == -268.6


def _grid(spark, pairs):
    el = _el(spark, [(c, s, e) for c, s, e, *_ in pairs])
    base = _base(spark, [(c, s, q, p, r) for c, s, _, q, p, r in pairs])
    return promotions.promotion_grid(el, base)


def test_best_offer_keeps_positive_roi_or_everything(spark):
    grid = _grid(spark, [("A", "S", -2.0, 100.0, 2.0, 200.0), ("B", "S", -0.01, 100.0, 2.0, 1000.0)])
    best = {r["category"]: r["promo_key"] for r in promotions.best_promotions(grid).collect()}
    assert set(best) == {"A"}
    grid = _grid(spark, [("B", "S", -0.01, 100.0, 2.0, 1000.0)])
    best = promotions.best_promotions(grid).collect()
    assert len(best) == 1


def test_strategy_shift_and_discount_waste(spark):
    grid = _grid(spark, [("A", "S", -2.0, 100.0, 2.0, 210.0)])
    best = promotions.best_promotions(grid)
    recs = promotions.promotion_recommendations(best, grid).collect()
    shift = [r for r in recs if r["type"] == "STRATEGY SHIFT"]
    assert len(shift) == 1
    rows = {r["promo_key"]: r["promo_roi"] for r in grid.collect()}
    assert (rows["bundle"], rows["flat_10"]) == (0.35, 0.25)
    assert shift[0]["value"] == pytest.approx(100 * (0.35 / 0.25 - 1))
    grid = _grid(spark, [("A", "S", -0.2, 100.0, 2.0, 200.0), ("B", "S", -0.2, 100.0, 2.0, 200.0)])
    recs = promotions.promotion_recommendations(promotions.best_promotions(grid), grid).collect()
    waste = [r for r in recs if r["type"] == "DISCOUNT WASTE"]
    assert len(waste) == 1 and waste[0]["value"] == 2.0
    assert [r["rank"] for r in recs] == list(range(1, len(recs) + 1))


def test_compare_pair_marks_one_best(spark):
    el = _el(spark, [("A", "S", -2.0)])
    base = _base(spark, [("A", "S", 100.0, 2.0, 200.0)])
    rows = promotions.compare_pair_offers(el, base, "A", "S").collect()
    assert len(rows) == 7 and sum(r["is_best"] for r in rows) == 1
    assert promotions.compare_pair_offers(el, base, "A", "T").count() == 0


def test_driver_rows_for_zero_mailer(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    rows = []
    for w in range(30):
        price = float(rng.uniform(0.5, 1.5))
        promo = float(rng.uniform(0, 1))
        rows.append(("A", "S", w, 5 - 1.2 * price + 0.4 * promo + float(rng.normal(0, 0.05)), price, promo,
                     float(rng.uniform(0, 1)), 0.0, int(w % 7 == 0)))
    weekly = spark.createDataFrame(rows, "COMMODITY_DESC string, SEGMENT_NAME string, WEEK_NO int, "
                                         "log_quantity double, log_price double, promo_share double, "
                                         "display_share double, mailer_share double, is_festive int")
    out = {r["feature"]: r for r in drivers.demand_drivers(weekly, "A").collect()}
    assert len(out) == 6
    mailer = out["mailer_share"]
    assert mailer["coefficient"] == 0.0 and mailer["p_value"] is None and mailer["significant"] is False
    price = out["log_price"]
    sd = float(np.std([r[4] for r in rows], ddof=1))
    assert price["standardized_effect"] == pytest.approx(price["coefficient"] * sd)
    assert price["direction"] == "Decreases Demand" and price["significant"]
    assert drivers.demand_drivers(weekly.limit(19), "A").count() == 0


def test_elasticity_views_fallbacks(spark):
    el = spark.createDataFrame(
        [("A", "S", -2.0, 0.5, 0.1, 0.2, 0.3, False, 30), ("B", "S", 0.0, 0.9, 0.4, 0.1, 0.2, False, 30),
         ("A", "T", -1.0, 0.01, None, None, None, True, 10)],
        "COMMODITY_DESC string, SEGMENT_NAME string, elasticity double, elasticity_pvalue double, "
        "promo_effect double, display_effect double, mailer_effect double, is_significant boolean, "
        "n_observations bigint")
    pivot = {(r["COMMODITY_DESC"], r["SEGMENT_NAME"]) for r in elasticity.elasticity_pivot(el).collect()}
    assert pivot == {("A", "T")}
    assert elasticity.filtered_elasticity(el).count() == 0
    best = {r["SEGMENT_NAME"]: (r["channel"], r["mean_effect"]) for r in elasticity.best_channel(el).collect()}
    assert best["S"] == ("Mailers", pytest.approx(0.25))
    assert best["T"] == ("In-Store Displays", -999.0)
    ext = elasticity.sensitivity_extremes(el).collect()
    most = [r for r in ext if r["kind"] == "most"]
    assert [r["COMMODITY_DESC"] for r in most] == ["A", "A", "B"]
    assert most[0]["lift_pct_10"] == 20.0


def test_title_case_runs_of_letters(spark):
    df = spark.createDataFrame([("COUPON/MISC ITEMS",), ("BAG SNACKS",), ("frozen pizza-2go",)], "c string")
    out = [r[0] for r in df.select(title_case(F.col("c"))).collect()]
    assert out == ["Coupon/Misc Items", "Bag Snacks", "Frozen Pizza-2Go"]


def test_top_opportunities_margin_filter_and_pivot(spark):
    grid = _grid(spark, [("A", "S", -2.0, 100.0, 2.0, 200.0), ("B", "S", -6.0, 100.0, 2.0, 200.0),
                         ("C", "T", -3.0, 50.0, 1.0, 40.0)])
    best = promotions.best_promotions(grid)
    plain = promotions.top_opportunities(best).collect()
    assert [r["rank"] for r in plain] == list(range(1, len(plain) + 1))
    rois = [r["promo_roi"] for r in plain]
    assert rois == sorted(rois, reverse=True)
    kept = promotions.top_opportunities(best, positive_margin=True).collect()
    if any(r["margin_impact"] > 0 for r in best.collect()):
        assert all(r["margin_impact"] > 0 for r in kept)
    else:
        assert len(kept) == len(plain)
    pivot = promotions.promotion_pivot(grid, n=2).collect()
    assert {r["category"] for r in pivot} == {"A", "B"}
    assert all(r["mean_roi"] is not None for r in pivot)


def test_driver_rows_for_one_segment(spark):
    import numpy as np
    rng = np.random.default_rng(6)
    rows = []
    for seg, slope in (("S", -1.0), ("T", -2.5)):
        for w in range(25):
            price = float(rng.uniform(0.5, 1.5))
            rows.append(("A", seg, w, 5 + slope * price + float(rng.normal(0, 0.02)), price,
                         float(rng.uniform(0, 1)), float(rng.uniform(0, 1)), 0.0, int(w % 5 == 0)))
    weekly = spark.createDataFrame(rows, "COMMODITY_DESC string, SEGMENT_NAME string, WEEK_NO int, "
                                         "log_quantity double, log_price double, promo_share double, "
                                         "display_share double, mailer_share double, is_festive int")
    only_t = {r["feature"]: r for r in drivers.demand_drivers(weekly, "A", "T").collect()}
    assert only_t["log_price"]["coefficient"] == pytest.approx(-2.5, abs=0.05)
    pooled = {r["feature"]: r for r in drivers.demand_drivers(weekly, "A").collect()}
    assert -2.5 < pooled["log_price"]["coefficient"] < -1.0

"""Jobs that SQL can state, checked against DuckDB over the same raw feeds.

Each job runs on Spark over the sample folder and over the folder of odd rows
(nulls, repeated rows, repeated keys); DuckDB runs the equivalent SQL kept
beside the job's code on the same Parquet files.
"""

from __future__ import annotations

import pytest

from basketlens.operators import demand, households, prepare, reports, response, segments
from basketlens.plans import jobs
from basketlens.sources import feeds
from comparing import compare_with_sql, duck

CASES = [
    ("clean_transactions", jobs.clean_transactions, prepare.CLEAN_TRANSACTIONS_SQL),
    ("line_pricing", jobs.line_pricing, prepare.LINE_PRICING_SQL),
    ("clean_products", jobs.clean_products, prepare.CLEAN_PRODUCTS_SQL),
    ("clean_demographics", jobs.clean_demographics, prepare.CLEAN_DEMOGRAPHICS_SQL),
    ("time_features", jobs.time_features, prepare.TIME_FEATURES_SQL),
    ("promo_exposure", jobs.promo_exposure, prepare.PROMO_EXPOSURE_SQL),
    ("enrich_lines", jobs.enrich_lines, prepare.ENRICH_LINES_SQL),
    ("prepare_master_lines", jobs.prepare_master_lines, prepare.MASTER_LINES_SQL),
    ("household_rfm", jobs.household_rfm, households.HOUSEHOLD_RFM_SQL),
    ("rfm_demographics", jobs.rfm_demographics, households.RFM_DEMOGRAPHICS_SQL),
    ("ingest_raw_feeds", jobs.ingest_raw_feeds, feeds.INGEST_AUDIT_SQL),
    ("top_basket_categories", jobs.top_basket_categories, demand.TOP_BASKET_CATEGORIES_SQL),
    ("dataset_profile", jobs.dataset_profile, reports.DATASET_PROFILE_SQL),
    ("weekly_revenue", jobs.weekly_revenue, reports.WEEKLY_REVENUE_SQL),
    ("top_departments", jobs.top_departments, reports.TOP_DEPARTMENTS_SQL),
    ("top_revenue_categories", jobs.top_revenue_categories, reports.TOP_REVENUE_CATEGORIES_SQL),
    ("promo_split", jobs.promo_split, reports.PROMO_SPLIT_SQL),
    ("discount_histogram", jobs.discount_histogram, reports.DISCOUNT_HISTOGRAM_SQL),
    ("rfm_histograms", jobs.rfm_histograms, reports.RFM_HISTOGRAMS_SQL),
    ("channel_exposure", jobs.channel_exposure, reports.CHANNEL_EXPOSURE_SQL),
    ("price_distribution", jobs.price_distribution, reports.PRICE_DISTRIBUTION_SQL),
    ("measure_stockpiling", jobs.measure_stockpiling, response.STOCKPILING_SQL),
    ("measure_exposure_lift", jobs.measure_exposure_lift, response.EXPOSURE_LIFT_SQL),
    ("sales_summary", jobs.sales_summary, reports.SALES_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    compare_with_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scaled_features_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r["household_key"]: r["features"] for r in jobs.scaled_features(spark, root).collect()}
    con = duck(root)
    want = {k: v for k, v in con.execute(segments.SCALED_FEATURES_SQL).fetchall()}
    assert set(got) == set(want)
    for key, vec in want.items():
        assert got[key] == pytest.approx(vec, rel=1e-9, abs=1e-9)

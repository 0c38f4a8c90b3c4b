"""Physical plans of the line- and household-level jobs stay JVM-side, pruned and pair-free."""

from __future__ import annotations

import re

import pytest

from basketlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

LINE_JOBS = ["clean_transactions", "line_pricing", "time_features", "promo_exposure", "enrich_lines",
             "prepare_master_lines", "household_rfm", "rfm_demographics", "attach_segments", "weekly_demand",
             "top_basket_categories", "dataset_profile", "weekly_revenue", "top_departments", "promo_split",
             "discount_histogram", "channel_exposure", "sales_summary"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LINE_JOBS)
def test_line_jobs_have_no_python_or_pairs(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, (name, node)


def test_cleaning_pushes_filters_to_the_scan(spark, sf01):
    plan = _plan(jobs.clean_transactions(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(SALES_VALUE,0\.0\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(QUANTITY,0\)", plan)


def test_household_measures_read_only_needed_columns(spark, sf01):
    from basketlens.operators.households import household_rfm
    from basketlens.plans.stages import stages_for

    plan = _plan(household_rfm(stages_for(spark, sf01).master()))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    read = {field.split(":")[0] for field in schema.split(",")}
    assert read <= {"household_key", "BASKET_ID", "PRODUCT_ID", "QUANTITY", "SALES_VALUE", "WEEK_NO",
                    "DEPARTMENT", "TOTAL_DISCOUNT", "DISCOUNT_DEPTH", "ON_PROMO"}


@pytest.mark.parametrize("name", ["discount_histogram", "price_distribution", "sales_summary"])
def test_reports_keep_their_first_pass(spark, sf01, name):
    """What a first pass over the lines found is stored, so the rest of the plan scans them once more at most."""
    from basketlens.plans.stages import stages_for

    stages_for(spark, sf01).master()
    plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^\]]*SALES_VALUE", plan)) <= 1


def test_weekly_panel_reads_pruned_master(spark, sf01):
    from basketlens.operators import demand
    from basketlens.plans.stages import stages_for

    p = stages_for(spark, sf01)
    plan = _plan(demand.weekly_demand(p.segmented_lines()))
    assert "SUB_COMMODITY_DESC" not in re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)

"""Laws that hold whatever the data: row counts kept by left joins, results independent of partitioning."""

from __future__ import annotations

import pytest

from basketlens.operators import demand, households, prepare, reports
from basketlens.plans import jobs
from basketlens.plans.stages import stages_for
from comparing import assert_same_rows


def _same(a, b):
    """Equal as multisets of rows, floats to a relative 1e-9 (sums may add in another order)."""
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_left_joins_keep_every_line(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    lines = jobs.clean_transactions(spark, root).count()
    assert jobs.enrich_lines(spark, root).count() == lines
    assert jobs.promo_exposure(spark, root).count() == lines
    assert jobs.prepare_master_lines(spark, root).count() == lines
    assert jobs.attach_segments(spark, root).count() == lines
    assert jobs.rfm_demographics(spark, root).count() == jobs.household_rfm(spark, root).count()


def test_results_do_not_depend_on_partitioning(spark, sf01):
    p = stages_for(spark, sf01)
    master = p.master()
    shuffled = master.repartition(13, "BASKET_ID")
    single = master.coalesce(1)
    for op in (households.household_rfm, reports.weekly_revenue, reports.promo_split,
               lambda m: demand.top_basket_categories(m, 10)):
        _same(op(master), op(shuffled))
        _same(op(master), op(single))
    raw = p.transactions()
    _same(prepare.clean_transactions(raw), prepare.clean_transactions(raw.repartition(5)))
    seg_lines = p.segmented_lines()
    _same(demand.weekly_demand(seg_lines), demand.weekly_demand(seg_lines.repartition(9)))


def test_every_job_runs_on_a_tiny_sample(spark, sf001):
    import inspect
    import os
    import tempfile

    from basketlens.sources.feeds import FEEDS

    folder = tempfile.mkdtemp(prefix="tiny-feeds-")
    for name in FEEDS:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "transaction_data":
            df = df.orderBy("BASKET_ID", "PRODUCT_ID").limit(40)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    runnable = [fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "published_tables"]
    assert len(runnable) >= 70
    for fn in runnable:
        fn(spark, folder).collect()

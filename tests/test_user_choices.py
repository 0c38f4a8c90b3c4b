"""Choices a user can pass to the jobs change their results; a cluster needs a shared folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from basketlens.plans import jobs
from basketlens.session import ensure_checkpoint_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_elasticity_filters(spark, sf01):
    fitted = jobs.estimate_elasticities(spark, sf01).toPandas()
    assert jobs.filtered_elasticity(spark, sf01, min_obs=60, sig_only=False).count() == (fitted.n_observations >= 60).sum()
    assert rows(jobs.channel_mean_effect(spark, sf01, sig_only=False)) != rows(jobs.channel_mean_effect(spark, sf01))


def test_offers_for_chosen_pairs(spark, sf01):
    pair = jobs.score_promotion_grid(spark, sf01).first()
    chosen = jobs.scenario_grid(spark, sf01, [pair.category], [pair.segment])
    assert {(r.category, r.segment) for r in chosen.collect()} == {(pair.category, pair.segment)} and chosen.count() == 7
    assert rows(jobs.scenario_grid(spark, sf01, [pair.category], [pair.segment], gross_margin=0.5)) != rows(chosen)
    request = spark.createDataFrame([(pair.category, pair.segment, "bogo")], "category string, segment string, promo_key string")
    short, long = (jobs.score_promotions(spark, sf01, request, duration_weeks=w).collect() for w in (2, 4))
    assert len(short) == 1 and 2 * short[0].incremental_revenue == pytest.approx(long[0].incremental_revenue, abs=0.05)


def test_best_offers_by_another_target(spark, sf01):
    best = {(r.category, r.segment): r.net_incremental_revenue
            for r in jobs.best_promotions(spark, sf01, "net_incremental_revenue").collect()}
    grid = jobs.score_promotion_grid(spark, sf01).where("promo_roi > 0").groupBy("category", "segment")
    assert best == {(r[0], r[1]): r[2] for r in grid.agg(F.max("net_incremental_revenue")).collect()}


def test_own_plan_and_margin_risks(spark, sf01):
    none = spark.createDataFrame([], "COMMODITY_DESC string, SEGMENT_NAME string, discount double")
    assert rows(jobs.evaluate_plan(spark, sf01, none)) != rows(jobs.evaluate_plan(spark, sf01))
    losses = jobs.score_promotion_grid(spark, sf01).where("margin_impact < 0").count()
    found = jobs.promotion_recommendations(spark, sf01, n_risks=5, risk_lift=None).where("finding like 'MARGIN RISK%'").count()
    assert found == min(5, losses)


def test_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)

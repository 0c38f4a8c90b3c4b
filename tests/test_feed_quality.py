"""The quarantine holds each bad record with its rule, and a rerun replaces it."""

from __future__ import annotations

import json

import pytest

from basketlens.operators.feed_quality import FEED_QUALITY_SQL, broken_rules, quarantine
from basketlens.plans import jobs
from basketlens.session import results_dir
from basketlens.sources.feeds import feed_struct, FEEDS
from basketlens.sources.results import load_result
from comparing import compare_with_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_agree_with_sql_and_quarantine(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    report = jobs.check_feed_quality(spark, root)
    compare_with_sql(report, root, FEED_QUALITY_SQL)
    jobs.check_feed_quality(spark, root)
    bad = load_result(spark, results_dir(spark, root), "quarantined_records")
    assert {r["rule"]: r["count"] for r in bad.groupBy("rule").count().collect()} == {r.rule: r.n_bad for r in report.collect() if r.n_bad}


def test_rules_on_made_up_records(spark):
    rows = {name: [] for name in FEEDS}
    rows["product"] = [(1, 1, "A", "B", "C", "D", None), (1, 1, "A", "B", "C", "D", None), (2, 1, "A", "B", "C", "D", None), (2, 1, "a", "B", "C", "D", None)]
    rows["causal_data"] = [(1, 1, 1, None, "0"), (1, 1, 1, None, "0"), (1, 1, 2, None, "0"), (1, 1, 2, "0", "0")]
    rows["campaign_desc"] = [("TypeA", 1, 5, 5), ("TypeA", 2, 5, 4)]
    feeds = {name: spark.createDataFrame(found, feed_struct(name)) for name, found in rows.items()}
    bad = [(r.rule, json.loads(r.record)) for r in quarantine(broken_rules(feeds)).collect()]
    assert sorted(rule for rule, _ in bad) == ["conflicting_exposure"] * 2 + ["conflicting_product"] * 2 + ["reversed_campaign"]
    assert {r["DEPARTMENT"] for rule, r in bad if rule == "conflicting_product"} == {"A", "a"}

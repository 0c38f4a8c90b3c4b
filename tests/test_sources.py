"""Feed readers: CSV with a header binds by name; the audit counts repeats; result tables load typed.

The small coupon rows below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from basketlens.sources import feeds, results


def _key(row):
    # CSV cannot tell an empty text from a missing one; both read as null.
    vals = [None if v == "" else v for v in row]
    return tuple((v is None, v if v is not None else 0) for v in vals)


def test_csv_feeds_read_like_parquet(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="csv-feeds-")
    for name in feeds.FEEDS:
        df = feeds.read_feed(spark, sf001, name)
        # Columns written in reverse order: binding goes by name, not position.
        df.select(*reversed(df.columns)).coalesce(1).write.option("header", True)\
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
            os.path.join(scratch, f"{name}.csv"))
    from_csv = feeds.read_all_feeds(spark, scratch, fmt="csv")
    from_parquet = feeds.read_all_feeds(spark, sf001)
    for name in feeds.FEEDS:
        assert from_csv[name].columns == from_parquet[name].columns
        assert from_csv[name].schema == from_parquet[name].schema
        assert sorted(map(_key, from_csv[name].collect())) == sorted(map(_key, from_parquet[name].collect()))


def test_missing_declared_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "COUPON_UPC bigint, PRODUCT_ID bigint")
    with pytest.raises(ValueError):
        feeds.bind_schema(df, "coupon")


def test_extra_columns_pass_through(spark):
    df = spark.createDataFrame([(3, "x", 1, 2)], "CAMPAIGN int, note string, PRODUCT_ID bigint, COUPON_UPC bigint")
    bound = feeds.bind_schema(df, "coupon")
    assert bound.columns == ["COUPON_UPC", "PRODUCT_ID", "CAMPAIGN", "note"]


def test_audit_counts_repeats_with_nulls(spark):
    df = spark.createDataFrame([(1, None, 3), (1, None, 3), (2, 2, 2)], "COUPON_UPC bigint, PRODUCT_ID bigint, CAMPAIGN int")
    row = feeds.feed_audit("coupon", df).first()
    assert (row["n_rows"], row["n_columns"], row["duplicate_rows"]) == (3, 3, 1)


def test_budget_plan_loads_typed_and_empty(spark):
    root = tempfile.mkdtemp(prefix="results-")
    plan = results.load_result(spark, root, "optimization_results")
    assert plan.count() == 0 and "optimal_discount" in plan.columns
    with pytest.raises(FileNotFoundError):
        results.load_result(spark, root, "elasticity_results")


def test_unreadable_values_are_set_aside_whole(spark, sf001, tmp_path):
    # Made-up coupons: a text, a fraction and a number too large for the declared types, and a repeat of one of them.
    for name in feeds.FEEDS:
        feeds.read_feed(spark, sf001, name).limit(3).write.parquet(f"{tmp_path}/in/{name}.parquet")
    coupons = spark.createDataFrame([("1", 1.0, 1), ("x", 1.0, 1), ("2", 1.5, 1), ("2", 1.5, 1), ("3", 2.0, 1 << 40), (None, None, None)],
                                    "COUPON_UPC string, PRODUCT_ID double, CAMPAIGN bigint")
    coupons.write.mode("overwrite").parquet(f"{tmp_path}/in/coupon.parquet")
    for _ in range(2):  # a rerun replaces
        audit = {r.feed: tuple(r)[1:] for r in feeds.ingest_raw_feeds(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
        assert audit["coupon"] == (6, 3, 1) and audit["product"][:2] == (3, 7) and len(audit) == 8
        stored = results.load_result(spark, f"{tmp_path}/out", "coupon")
        assert set(map(tuple, stored.collect())) == {(1, 1, 1), (None, None, None)}
        rejected = [r.record for r in results.load_result(spark, f"{tmp_path}/out", "rejected_records").where("feed = 'coupon'").collect()]
        assert len(rejected) == 4 and '{"COUPON_UPC":"x","PRODUCT_ID":1.0,"CAMPAIGN":1}' in rejected

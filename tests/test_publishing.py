"""Published tables follow the feeds, the results folder and each other."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from basketlens.plans import jobs
from basketlens.session import results_dir
from basketlens.sources import results as result_io
from basketlens.sources.results import expire_copies, publish
from basketlens.sources.feeds import FEEDS, feed_path


@pytest.fixture
def shop(spark, sf001, tmp_path):
    """A copy of the sample that a test may add to."""
    for name in FEEDS:
        spark.read.parquet(feed_path(sf001, name)).coalesce(1).write.parquet(f"{tmp_path}/shop/{name}.parquet")
    return f"{tmp_path}/shop"


def test_new_lines_and_a_changed_results_folder_are_seen(spark, shop, tmp_path):
    jobs.prepare_master_lines(spark, shop)
    root = results_dir(spark, shop)
    old = result_io.load_result(spark, root, "master_transactions")
    n_old = old.count()
    extra = spark.read.parquet(f"{shop}/transaction_data.parquet").limit(50).withColumn("BASKET_ID", -F.col("BASKET_ID") - 1)
    extra.write.mode("append").parquet(f"{shop}/transaction_data.parquet")
    jobs.prepare_master_lines(spark, shop)
    assert result_io.load_result(spark, root, "master_transactions").count() > n_old
    assert old.count() == n_old  # a table in use stays readable
    spark.conf.set("spark.basketlens.results.dir", str(tmp_path / "elsewhere"))
    try:
        jobs.prepare_master_lines(spark, shop)
        moved = results_dir(spark, shop)
        assert moved != root and result_io.table_exists(spark, moved, "master_transactions")
        assert results_dir(spark, shop + "/") == moved != results_dir(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.basketlens.results.dir")


def test_a_deleted_table_is_published_again(spark, shop):
    jobs.prepare_master_lines(spark, shop)
    root = results_dir(spark, shop)
    shutil.rmtree(result_io.table_location(spark, root, "rfm_table").removeprefix("file:"))
    jobs.prepare_master_lines(spark, shop)
    assert result_io.table_exists(spark, root, "rfm_table")


def test_missing_tables_are_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.published_tables(spark, str(tmp_path))


def test_an_empty_table_keeps_its_columns(spark, tmp_path):
    empty = spark.createDataFrame([], "a int, q string")
    assert result_io.publish(empty, str(tmp_path), "t", ["q"]).columns == ["a", "q"]
    assert result_io.load_result(spark, str(tmp_path), "t").count() == 0


def test_replaced_copies_expire_and_others_stay(spark, tmp_path):
    root = str(tmp_path)
    first, second = (publish(spark.range(n), root, "numbers") for n in (1, 2))
    (tmp_path / "numbers" / "copy-of-another-run").mkdir()
    assert sorted(r.state for r in expire_copies(spark, root, keep_hours=1).collect()) == ["current", "foreign", "replaced"]
    assert first.count() == 1
    assert sorted(r.state for r in expire_copies(spark, root, keep_hours=0).collect()) == ["current", "deleted", "foreign"]
    assert second.count() == 2 and len(list((tmp_path / "numbers").glob("copy-*"))) == 2
    assert expire_copies(spark, f"{root}/none", keep_hours=0).collect() == []

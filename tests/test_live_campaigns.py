"""The campaign stream: restarts, repeats and late lines leave the same counts as one batch."""

from __future__ import annotations

from basketlens.sources.feeds import feed_struct
from basketlens.streaming.live_campaigns import campaign_days, campaign_lines, follow_campaigns, stored_days


def line(household, basket, day, sales=2.0, quantity=1):
    return household, basket, day, 5, quantity, sales, 1, 0.0, 100, 1, 0.0, 0.0


def test_counts_follow_arriving_lines(spark, tmp_path):
    targets = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (1, 2), (1, 3)], "household_key long, CAMPAIGN int")
    described = spark.createDataFrame([(1, 10, 20), (2, 20, 30), (3, 15, 5)], "CAMPAIGN int, START_DAY int, END_DAY int")
    arrivals = [[line(1, 1, 10), line(1, 1, 10), line(2, 2, 20), line(3, 3, 10), line(1, 4, 11, sales=0.0)],
                [line(1, 1, 10), line(1, 5, 20), line(1, 6, 9)],  # a repeat of the first files, and new lines
                [line(2, 7, 10, sales=3.0)]]  # late
    results = []
    for lines in arrivals:
        spark.createDataFrame(lines, feed_struct("transaction_data")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        days = follow_campaigns(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress", targets, described)
        results.append(sorted(map(tuple, days.collect())))
    assert results[0] == [(1, 10, 1, 1, 2.0), (1, 20, 1, 1, 2.0)]
    assert results[1] == [(1, 10, 1, 1, 2.0), (1, 20, 2, 2, 4.0), (2, 20, 1, 1, 2.0)]
    assert results[2] == [(1, 10, 2, 2, 5.0), (1, 20, 2, 2, 4.0), (2, 20, 1, 1, 2.0)]
    everything = spark.read.parquet(f"{tmp_path}/in").distinct().where("SALES_VALUE > 0")
    assert sorted(map(tuple, campaign_days(campaign_lines(everything, targets, described)).collect())) == results[2]


def test_only_touched_days_are_read(spark, tmp_path):
    targets = spark.createDataFrame([(1, 1)], "household_key long, CAMPAIGN int")
    described = spark.createDataFrame([(1, 10, 20)], "CAMPAIGN int, START_DAY int, END_DAY int")
    spark.createDataFrame([line(1, d, d) for d in range(10, 21)], feed_struct("transaction_data")).write.parquet(f"{tmp_path}/in")
    follow_campaigns(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress", targets, described)
    read = stored_days(spark, f"{tmp_path}/out", [12, 15])
    files = {r[0] for r in read.select("_metadata.file_path").distinct().collect()}
    assert {f.split("DAY=")[1].split("/")[0] for f in files} == {"12", "15"}
    assert "IN (12,15)" in read._jdf.queryExecution().toString().split("PartitionFilters")[1]


def test_lines_of_a_day_are_stored_together(spark, tmp_path):
    targets = spark.createDataFrame([(1, 1)], "household_key long, CAMPAIGN int")
    described = spark.createDataFrame([(1, 10, 20)], "CAMPAIGN int, START_DAY int, END_DAY int")
    lines = [line(1, basket, day) for day in (10, 11) for basket in range(40)]
    spark.createDataFrame(lines, feed_struct("transaction_data")).write.parquet(f"{tmp_path}/in")
    follow_campaigns(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress", targets, described)
    assert stored_days(spark, f"{tmp_path}/out", [10, 11]).count() == 80
    assert [len(list(tmp_path.glob(f"out/lines/batch=0/DAY={day}/*.parquet"))) for day in (10, 11)] == [1, 1]

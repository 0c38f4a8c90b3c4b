"""The line-cleaning stream equals the batch cleaning, across batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pytest

from basketlens.operators.prepare import clean_transactions
from basketlens.plans import jobs
from basketlens.sources.feeds import feed_path, feed_struct
from basketlens.streaming.clean_lines import LINE_COLUMNS, run_clean_lines


def _rows(df):
    return Counter(tuple(r[c] for c in LINE_COLUMNS) for r in df.collect())


def test_stream_restarts_without_loss_or_repeats(spark, sf001):
    lines = spark.read.parquet(feed_path(sf001, "transaction_data"))
    parts = lines.randomSplit([0.4, 0.3, 0.3], seed=3)
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    # Lines of the first part arrive again in the second and third drops, as late repeats.
    repeats = parts[0].limit(200)
    drops = [parts[0], parts[1].unionByName(repeats), parts[2].unionByName(repeats)]
    for i, part in enumerate(drops[:2]):
        part.repartition(2).write.mode("append").parquet(os.path.join(source, f"drop={i}"))
    run_clean_lines(spark, source, sink, ckpt, max_files_per_trigger=1)
    first = _rows(spark.read.schema(feed_struct("transaction_data")).parquet(sink))
    drops[2].repartition(2).write.mode("append").parquet(os.path.join(source, "drop=2"))
    # A restart with nothing new writes nothing; then the late drop is picked up.
    run_clean_lines(spark, source, sink, ckpt)
    out = run_clean_lines(spark, source, sink, ckpt)
    got = _rows(out)
    want = _rows(clean_transactions(lines))
    assert got == want
    assert max(got.values()) == 1
    assert sum(first.values()) < sum(got.values())


def test_stream_treats_null_fields_as_equal(spark):
    schema = feed_struct("transaction_data")
    # A made-up purchase line with null store and discounts, written twice in two files.
    row = (1, 2, 3, 4, 5, 1.5, None, None, 1200, 1, None, None)
    scratch = tempfile.mkdtemp(prefix="stream-null-")
    source = os.path.join(scratch, "in")
    for i in range(2):
        spark.createDataFrame([row, row], schema).write.mode("append").parquet(os.path.join(source, f"d={i}"))
    out = run_clean_lines(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                          max_files_per_trigger=1)
    assert out.count() == 1


@pytest.mark.parametrize("job", [jobs.stream_clean_lines, jobs.monitor_live_campaigns])
def test_results_stay_complete_when_their_folder_changes(spark, sf001, job, tmp_path):
    setting = "spark.basketlens.results.dir"

    def run():  # cents, since sums may add up in another order
        return Counter(tuple(round(v, 2) if isinstance(v, float) else v for v in row) for row in job(spark, sf001).collect())

    try:
        spark.conf.set(setting, f"{tmp_path}/one")
        expected = run()
        assert expected
        assert run() == expected  # goes on where it stopped
        spark.conf.set(setting, f"{tmp_path}/two")
        assert run() == expected
        shutil.rmtree(f"{tmp_path}/two")
        assert run() == expected
    finally:
        spark.conf.unset(setting)

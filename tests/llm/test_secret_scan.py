"""Secrets in documents without ids, and in texts with very many."""

from __future__ import annotations

import re
from hashlib import md5

from basketlens.llm import secret_scan


def test_copied_examples_are_known_without_ids(spark):
    # The credentials are made up for the test.
    copied, own = "aB3dE6gH9jK2mN5pQ8sT1vW5", "zY3dE6gH9jK2mN5pQ8sT1vW4"
    rows = [(None, copied, "a"), (None, copied, "b"), (None, own, "a")]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.spans, r.n_live, r.n_examples) for r in got) == [("", 0, 1), ("", 0, 1), ("mixed:0:24", 1, 0)]


def test_many_matches_in_one_text(spark):
    for n in (255, 256, 257, 20_000):
        text = "é ".join(md5(str(i).encode()).hexdigest()[:15 + i % 4] for i in range(n))  # made-up values, some too short
        row = secret_scan.scan_secrets(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
        assert row.spans == ",".join(f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{16,}", text))
        assert row.n_hex == row.n_live == row.spans.count("hex")

"""Language identification with more languages than a few common ones."""

from __future__ import annotations

import numpy as np

from basketlens.llm import language_id


def test_every_labelled_language_is_learned(spark):
    # The languages and their texts are made up for the test: each has ten letters of its own.
    rng = np.random.default_rng(6)
    rows = []
    for n in range(120):
        letters = [chr(0x4E00 + 10 * n + k) for k in range(10)]
        rows += [(len(rows) + k, "".join(rng.choice(letters, 60)), f"l{n:03d}") for k in range(30 if n < 100 else 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs).collect()}
    assert set(got.values()) == {lang for _, _, lang in rows}
    assert np.mean([got[n] == lang for n, _, lang in rows]) > 0.97

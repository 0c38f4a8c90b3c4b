"""Importance resampling against a plain computation over small tables."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from random import Random
from zlib import crc32

import numpy as np
import pytest

from basketlens.llm import importance_sampling as sampling


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def by_hand(docs: list[tuple], target: list[str]) -> list[tuple]:
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        gains = [floor(1000 * log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in found]
        weight = floor(sum(gains) / len(gains)) if gains else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n_words, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2 ** 32))), None])
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[:len(fit) * 25 // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("bracket", [0.01, 0.0])  # the second has to be widened
def test_same_sample_as_by_hand(spark, monkeypatch, bracket):
    monkeypatch.setattr(sampling, "BRACKET", bracket or 1e-9)
    draw = Random(5)
    words = ["Alpha", "beta", "gam_ma", "delta9", "été", "ÉTÉ", "漢字", "x", "I'm", "co-op", " "]
    docs = [(n, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for n in range(400)] + [(1000, None), (1001, ""), (1002, "?!")]
    target = [" ".join(draw.choices(words[:4], k=30)) for _ in range(10)]
    found = sampling.resample(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(4),
                              spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect())) == by_hand(docs, target)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b " * 20)] * 7 + [(None, "a b " * 20)] * 9, "doc_id long, text string")
    rows = sampling.resample(docs, docs.limit(0)).collect()
    assert len(rows) == 16 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3, 4]
    assert sampling.resample(docs.limit(0), docs).collect() == []


def test_long_texts_in_parts(monkeypatch):
    text = b"one two three  four five six seven " * 9 + b"end"
    whole = list(sampling._features(text, 100))
    monkeypatch.setattr(sampling, "PIECE", 64)
    parts = list(sampling._features(text, 100))
    assert len(parts) == 16 and sum(n for n, _ in parts) == whole[0][0]
    assert sorted(np.concatenate([f for _, f in parts])) == sorted(whole[0][1])

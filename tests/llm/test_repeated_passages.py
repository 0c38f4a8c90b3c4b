"""Repeated passages against a comparison of every position with every other."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from basketlens.llm.repeated_passages import COVER, PERIOD, find_repeats


def by_hand(texts: list[str | None], length: int) -> list[tuple]:
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    result = []
    for body in bodies:
        gone = [False] * len(body)
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = [(i, next((j for j in range(i, len(body)) if not gone[j]), len(body)))
                 for i in range(len(body)) if gone[i] and (i == 0 or not gone[i - 1])]
        result.append((len(body), spans, bytes(b for b, g in zip(body, gone) if not g)))
    return sorted(result)


def by_operator(spark, texts: list[str | None], length: int, **options) -> list[tuple]:
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, n_bytes int").repartition(5)
    return sorted((r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in find_repeats(docs, length, **options).collect())


def test_cover_meets_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length", [64, 128, 400])
def test_same_spans_as_comparing_all_positions(spark, length):
    draw = Random(length)
    letters = "abcdefghij é漢"
    passages = ["".join(draw.choices(letters, k=draw.randint(length // 2, 3 * length))) for _ in range(12)]
    texts: list[str | None] = [None, "", "", "short", "x" * (length - 1), "x" * (length + 5), "ab" * length, passages[0], passages[0]]
    for _ in range(60):
        parts = [draw.choice(passages)[draw.randint(0, 40):] if draw.random() < 0.5 else "".join(draw.choices(letters, k=draw.randint(0, 300)))
                 for _ in range(draw.randint(1, 5))]
        texts.append("".join(parts))
    expected = by_hand(texts, length)
    assert any(spans and len(kept) for _, spans, kept in expected)
    assert by_operator(spark, texts, length) == expected
    assert by_operator(spark, texts, length, block_bytes=2000) == expected


def test_text_longer_than_one_piece(spark):
    draw = Random(1)
    long = "".join(draw.choices("abcdefgh", k=600_000))
    result = by_operator(spark, [long + "#", "!" + long[300_000:300_400] + "!", long[-399:]], 400)
    assert [(n, spans) for n, spans, _ in result] == [(399, []), (402, [(1, 401)]), (600_001, [(300_000, 300_400)])]


def test_empty_table_and_unfit_length(spark):
    assert by_operator(spark, [], 400) == []
    with pytest.raises(ValueError):
        find_repeats(spark.createDataFrame([], "doc_id long, text string"), 100)

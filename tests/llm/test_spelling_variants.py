"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

from basketlens.llm import spelling_variants as spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_hand(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if v != w and edits(v, w) == 1] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def test_same_forms_as_comparing_all_words(spark, monkeypatch):
    draw, counts = Random(3), {}
    for _ in range(25):
        word = "".join(draw.choices("abcdeéÿ", k=draw.randint(1, 9)))
        for _ in range(12):
            counts[word] = draw.choice([1, 2, 3, 5, 8, 40, 1000])
            at, letter = draw.randint(0, len(word)), draw.choice("abcdeéÿ")
            word = draw.choice([word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word[:at] + word[at + 1:] or word])
    for n in (61, 62, 63, 64, 65, 5000):  # more letters of one kind than a cell tells apart
        counts["e" * n] = n
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    for cell_words in (spelling.CELL_WORDS, 1):  # one cell depth, then ten
        monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
        assert sorted(map(tuple, spelling.group_variants(vocabulary).collect())) == by_hand(counts)


def test_search_in_small_steps(monkeypatch):
    words = ["".join(Random(n).choices("abcde", k=5)) for n in range(200)]
    counts = spelling.group_counts(words)
    whole = {(int(a), int(b)) for x, y in spelling.CountTrie(counts).search(counts) for a, b in zip(x, y)}
    monkeypatch.setattr(spelling, "CHUNK", 7)
    assert whole == {(int(a), int(b)) for x, y in spelling.CountTrie(counts).search(counts) for a, b in zip(x, y)}


def test_words_of_odd_texts(spark):
    rows = [(1, "Éclair éclair ÉCLAIR été"), (1, "word Word x" * 3), (None, "nobody's word"), (3, None), (4, ""), (5, "漢字 123 ×÷")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    expected: Counter = Counter()
    for doc_id, text in rows:
        for word in spelling.WORDS.findall(text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            draw = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            expected[word[:draw % len(word)] + word[draw % len(word) + 1:] if draw % 3 == 0 else word] += 1
    assert dict(map(tuple, spelling.count_words(docs, drop_one_in=3).collect())) == expected
    assert spelling.spelling_variants(docs.limit(0)).collect() == []

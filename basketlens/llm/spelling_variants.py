"""Spelling variants grouped under their commonest form.

Two words one edit apart hold nearly the same letters: counted by group of
letters, one has at most one letter more in one group and one less in another.
Words are therefore arranged in a trie of successive group counts.  A search
for a word walks the trie depth first and may spend one surplus and one deficit;
the words at the leaves it reaches are compared letter by letter.

The counts of the first groups also deal the trie to tasks.  A word is sent to
the cell of its own counts and to those cells that its two allowances reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table, shuffle_partitions, store
from basketlens.session import ship_package

GROUPS = 16  # of letters, by code point
MOST_COUNT = 62  # letters of one group that a cell tells apart
CELL_WORDS = 1_000
CHUNK = 1 << 18  # searches under way at a time
HELD_WORDS = 200_000  # counted by a task before it passes them on

WORDS = re.compile(r"[A-Za-zÀ-ÿ]+")


def lower_ascii(text: str) -> str:
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _count_words(drop_one_in: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                prefix = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(WORDS.findall(lower_ascii(text.as_py() or ""))).items():
                    if drop_one_in:
                        draw = crc32(word.encode(), prefix)
                        if draw % drop_one_in == 0:
                            at = draw % len(word)
                            word = word[:at] + word[at + 1:]
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()
    return run


def count_words(docs: DataFrame, drop_one_in: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each word of the corpus (runs of Latin letters, A-Z lower-cased) with the number of its occurrences.

    With ``drop_one_in``, one in so many pairs of document and word loses a
    letter, chosen by checksum.  This makes misspellings to try the grouping on.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    return rows.mapInArrow(_count_words(drop_one_in), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters in a row, where each word begins, and its length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes, sizes


def group_counts(words: list[str]) -> np.ndarray:
    """One row per word: its letters in each group."""
    letters, _, sizes = _letters(words)
    owner = np.repeat(np.arange(len(words)), sizes)
    return np.bincount(owner * GROUPS + letters % GROUPS, minlength=GROUPS * len(words)).reshape(-1, GROUPS)


def cells(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``counts``, repeated, and beside each a cell it belongs to: first its own, then the later ones within reach."""
    at = np.minimum(counts, MOST_COUNT)
    place = 1 << 6 * np.arange(counts.shape[1], dtype=np.int64)
    own = at @ place
    rows, found = [np.arange(len(counts))], [own]
    steps = [s for s in product((0, 1, -1), repeat=counts.shape[1]) if any(s) and s.count(1) < 2 and s.count(-1) < 2]
    for step in np.array(steps, np.int64).reshape(-1, counts.shape[1]):
        moved = counts + step
        reached = np.flatnonzero((((step == 0) | (moved >= 0) & (np.maximum(moved, counts) <= MOST_COUNT)).all(axis=1)) & (step @ place > 0))
        rows.append(reached)
        found.append(own[reached] + step @ place)
    return np.concatenate(rows), np.concatenate(found)


def _deal(order: list[int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cell = cells(group_counts(batch.column(0).to_pylist())[:, order])
            lives = np.arange(len(rows)) < batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(lives), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows))],
                                             names=["cell", "lives_here", "word", "n"])
    return run


class CountTrie:
    """Words by successive group counts; each level lists its nodes as (parent, count), sorted."""

    def __init__(self, counts: np.ndarray):
        self.base = int(counts.max(initial=0)) + 3
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for count in counts.T:
            keys, node = np.unique(node * self.base + count + 1, return_inverse=True)
            self.levels.append(keys)
        self.words = np.argsort(node, kind="stable")
        self.begins = np.searchsorted(node[self.words], np.arange(len(self.levels[-1]) + 1))

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searched row and a word whose counts exceed its own by one at most and fall short by one at most."""
        waiting = [(0, np.arange(begin, min(begin + CHUNK, len(counts))), None, None) for begin in range(0, len(counts), CHUNK)]
        while waiting:
            level, rows, node, spent = waiting.pop()
            node, spent = (np.zeros(len(rows), np.int64) if a is None else a for a in (node, spent))
            if level == len(self.levels):
                sizes = self.begins[node + 1] - self.begins[node]
                nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield np.repeat(rows, sizes), self.words[np.repeat(self.begins[node], sizes) + nth]
                continue
            keys, found = self.levels[level], []
            for step, cost in ((0, 0), (1, 1), (-1, 2)):  # a surplus is bit 1 of what is spent, a deficit bit 2
                free = np.flatnonzero(spent & cost == 0)
                wanted = node[free] * self.base + np.minimum(counts[rows[free], level] + step, self.base - 2) + 1
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[at] == wanted
                found.append((rows[free[hit]], at[hit], spent[free[hit]] | cost))
            rows, node, spent = map(np.concatenate, zip(*found))
            waiting += [(level + 1, rows[b:b + CHUNK], node[b:b + CHUNK], spent[b:b + CHUNK]) for b in range(0, len(rows), CHUNK)]


def one_edit_apart(words: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words at ``a`` and ``b`` differ by exactly one inserted, deleted or replaced letter."""
    letters, begins, sizes = _letters(words)
    result = np.zeros(len(a), bool)
    if not len(letters):
        return result
    longer, shorter = np.maximum(sizes[a], sizes[b]), np.minimum(sizes[a], sizes[b])
    head, tail = (letters.take(at, mode="clip") + (letters.take(at + 1, mode="clip").astype(np.uint64) << np.uint64(32)) for at in (begins, begins + sizes - 2))
    possible = (head[a] == head[b]) | (tail[a] == tail[b]) | (shorter < 4)  # one edit leaves two letters at one end as they are
    order = np.flatnonzero(possible & (longer - shorter <= 1) & (a != b))
    order, start = order[np.argsort(longer[order], kind="stable")], 0
    while start < len(order):
        width = int(longer[order[start]])
        stop = min(len(order), start + max(1, (1 << 22) // width))
        stop = max(start + 1, min(stop, int(np.searchsorted(longer[order], 2 * width, "right"))))
        pairs, width = order[start:stop], int(longer[order[stop - 1]])
        equal = 0
        for first, way in ((0, 1), (-1, -1)):  # letters equal from the front, then from the back
            step = way * np.arange(width)
            one, two = (letters.take(begins[w][:, None] + (sizes[w] * (first < 0) + first)[:, None] + step, mode="clip") for w in (a[pairs], b[pairs]))
            differs = (one != two) | (np.arange(width) >= shorter[pairs][:, None])
            equal = equal + np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        result[pairs] = equal >= longer[pairs] - 1
        start = stop
    return result


def _search_cells(order: list[int]) -> Callable:
    def links(lives: list[bool], words: list[str], numbers: list[int]) -> Iterator[pa.RecordBatch]:
        counts, n = group_counts(words)[:, order], np.array(numbers)
        here = np.flatnonzero(lives)
        if not len(here):
            return
        texts = pa.array(words, pa.string())
        for a, b in CountTrie(counts[here]).search(counts):
            b = here[b]
            near = one_edit_apart(words, a, b)
            a, b = a[near], b[near]
            visits = ~np.array(lives)[a]  # those who live here find each other from both sides
            a, b = np.concatenate((a, b[visits])), np.concatenate((b, a[visits]))
            yield pa.RecordBatch.from_arrays([texts.take(pa.array(a)), texts.take(pa.array(b)), pa.array(n[b], pa.int64())], names=["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, []
        for batch in batches:
            for at, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if at != cell and rows:
                    yield from links(*map(list, zip(*rows)))
                    rows = []
                cell = at
                rows.append(row)
        if rows:
            yield from links(*map(list, zip(*rows)))
    return run


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = group_counts(batch.column(0).to_pylist()).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GROUPS)), pa.array(totals), pa.array([batch.num_rows] * GROUPS, pa.int64())],
                                         names=["letters", "n", "words"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two words of ``vocabulary`` (distinct words, n) that are one edit apart, both ways round."""
    spark = vocabulary.sparkSession
    ship_package(spark)
    groups = (vocabulary.select("word").mapInArrow(_count_letters, "letters long, n long, words long")
              .groupBy("letters").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).orderBy(F.desc("n"), "letters").collect())
    order = [g.letters for g in groups] or list(range(GROUPS))  # the commonest groups tell most words apart
    size = groups[0].words if groups else 0
    depth = next(d for d in range(1, 11) if d == 10 or size <= CELL_WORDS * 3 ** d)
    dealt = vocabulary.select("word", "n").mapInArrow(_deal(order[:depth]), "cell long, lives_here boolean, word string, n long")
    return (dealt.repartition(shuffle_partitions(spark), "cell").sortWithinPartitions("cell")
            .mapInArrow(_search_cells(order), "word string, near string, near_n long"))


def group_variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """One row per word of ``vocabulary`` (distinct words, n): its commoner form, and the last form of that chain.

    A word's form is the commonest word one edit away, the first in code-point
    order of several; it must occur ``times`` times as often as the word or
    more (2 at least, so that chains are short and end).  A word without one
    is its own root.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    commoner = -F.col("best.less") >= times * F.col("n")
    words = store(vocabulary.join(near, "word", "left").select(
        "word", F.when(commoner, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(commoner, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # every round doubles the steps taken, and a chain has no more steps than the largest count has bits
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = store(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.filter("further IS NOT NULL").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2, drop_one_in: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of a corpus with their commoner forms, as ``group_variants`` and ``count_words`` describe them.

    Only words of ``least_letters`` letters and ``least_count`` occurrences
    count.  A null text has no words, and a very long one is read whole.  Rows
    that repeat an id, or have none, each count.  Other columns are ignored.
    An empty table gives an empty result.
    """
    words = count_words(docs, drop_one_in, id_col, text_col)
    return group_variants(store(words.filter((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary"), times)


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants in all documents, where one in 97 words of a document has lost a letter."""
    return spelling_variants(read_table(spark, data_dir, "documents"), drop_one_in=97)

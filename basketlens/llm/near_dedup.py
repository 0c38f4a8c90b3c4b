"""Near duplicates by SimHash fingerprints compared around the anchors of a covering code.

The anchors are the pairs of words of the perfect 23-bit Golay code, laid over
the first and second 23 bits of a fingerprint.  Every 23-bit word lies within
3 bits of exactly one code word.  A fingerprint is copied to each anchor whose
two halves lie within that radius plus, together, the allowed distance.  Of two
linked fingerprints, each one's own nearest anchor therefore also holds the
other, and comparing the fingerprints of each anchor finds every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm.components import connected_components
from basketlens.llm.tables import ROW_KEY, keyed_documents, read_table, shuffle_partitions, store, with_row_key
from basketlens.session import ship_package

CODE_BITS, RADIUS = 23, 3
LARGE = 50_000  # fingerprints at one anchor
GENERATOR = 0b101011100011  # of the Golay code, as a polynomial over two elements


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half the hashes of the word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words]))
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed)
                          for a, b in zip(starts.tolist(), (ends[shingle_words - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounds the memory for very long texts
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8),
                              axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(text or b"", shingle_words, seed) for text in batch.column(2).to_pylist()),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                                             names=[ROW_KEY, "doc_id", "fingerprint"])
    return run


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of each 23-bit word divided by the generator; 0 for code words."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@cache
def _offsets(excess: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from a word to the code words exactly ``excess`` bits beyond the radius (0: within it).

    The offsets are ordered by the remainder of the words they apply to; the
    second array says where each remainder begins.
    """
    weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
    found = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(CODE_BITS), w)], np.int64)
    rest = _remainder(found)
    order = np.argsort(rest, kind="stable")
    return found[order], np.searchsorted(rest[order], np.arange((1 << 11) + 1))


def _near_words(words: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words``, repeated, and beside each the code words that far away."""
    found, begins = _offsets(excess)
    rest = _remainder(words)
    counts = begins[rest + 1] - begins[rest]
    rows = np.repeat(np.arange(len(words)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, words[rows] ^ found[begins[rest[rows]] + nth]


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fingerprints`` (int64), repeated, and beside each an anchor it belongs to."""
    mask = (1 << CODE_BITS) - 1
    first, second = fingerprints & mask, fingerprints >> CODE_BITS & mask
    all_rows, all_anchors = [], []
    for one in range(max_bits + 1):
        rows, left = _near_words(first, one)
        for two in range(max_bits + 1 - one):
            again, right = _near_words(second[rows], two)
            all_rows.append(rows[again])
            all_anchors.append(left[again] << CODE_BITS | right)
    return np.concatenate(all_rows), np.concatenate(all_anchors)


def _to_anchors(max_bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                values = batch.column(0)[part:part + 1000].to_numpy(zero_copy_only=False)
                rows, names = anchors(values, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(values[rows])], names=["anchor", "fingerprint"])
    return run


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining positions ``a`` with ``b``; a label is the lowest position of its group."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def _probe(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Labels of one large group, looking up every value that differs in few bits instead of comparing pairs."""
    order = np.argsort(values, kind="stable")
    ranked, label = values[order], np.arange(len(values))
    for weight in range(max_bits + 1):
        for bits in combinations(range(64), weight):
            wanted = ranked ^ np.uint64(sum(1 << b for b in bits)).view(np.int64)
            at = np.minimum(np.searchsorted(ranked, wanted), len(values) - 1)
            hit = np.flatnonzero(ranked[at] == wanted)
            label = _merge(label, order[hit], order[at[hit]])
    return label


def links_within(anchor: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` of each other at one anchor; one a row at most.

    ``anchor`` is sorted.  Each row is compared with the 1st, 2nd, ... row
    after it while any pair still shares an anchor; the time this takes grows
    with the square of a group, so groups above ``LARGE`` are looked up instead.
    """
    label, rows, step = np.arange(len(values)), np.arange(len(values)), 1
    begins = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
    sizes = np.diff(begins, append=len(values))
    for begin, size in zip(begins[sizes > LARGE], sizes[sizes > LARGE]):
        label[begin:begin + size] = begin + _probe(values[begin:begin + size], max_bits)
    rows = rows[np.repeat(sizes <= LARGE, sizes)]
    while True:
        rows = rows[rows < len(values) - step]
        rows = rows[anchor[rows] == anchor[rows + step]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(values[rows].view(np.uint64) ^ values[rows + step].view(np.uint64)) <= max_bits]
        if len(near):
            label = _merge(label, near, near + step)
        step += 1
    joined = np.flatnonzero(label != np.arange(len(values)))
    return values[joined], values[label[joined]]


def _compare(max_bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            names = np.concatenate((names, batch.column(0).to_numpy()))
            values = np.concatenate((values, batch.column(1).to_numpy()))
            whole = np.searchsorted(names, names[-1]) if len(names) else 0  # the last anchor may go on
            if whole:
                yield _links(names[:whole], values[:whole])
                names, values = names[whole:], values[whole:]
        yield _links(names, values)

    def _links(names: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = links_within(names, values, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _groups(keyed: DataFrame, shingle_words: int, max_bits: int, seed: int = 42,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The result of ``near_duplicates`` with the key of each row, and whether it is the one of its group that stays."""
    spark = keyed.sparkSession
    ship_package(spark)
    rows = keyed.select(ROW_KEY, F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))
    prints = store(rows.mapInArrow(_fingerprints(shingle_words, seed), f"{ROW_KEY} long, doc_id long, fingerprint long"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY)
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    at_anchors = distinct.select("fingerprint").mapInArrow(_to_anchors(max_bits), "anchor long, fingerprint long")
    links = (at_anchors.repartition(shuffle_partitions(spark), "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(max_bits), "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first").alias("first"))
    members = named.select("fingerprint", "component").join(first, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col(f"first.{ROW_KEY}").alias("keep_row"))
    return prints.join(members, "fingerprint").select(
        ROW_KEY, "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col(ROW_KEY) == F.col("keep_row")).alias("kept"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its SimHash fingerprint and the group it can reach over near-equal fingerprints.

    Words are split at ASCII white space and A-Z is lower-cased.  Fingerprints
    link at ``max_bits`` or fewer differing bits; a group is named by its
    smallest id.  A text without words, or null, has fingerprint 0 and links
    like any other; a very long text is hashed in parts.  Rows that repeat an id each give a row.  Other columns
    are ignored; an empty table gives an empty result.
    """
    return _groups(with_row_key(docs), shingle_words, max_bits, seed, id_col, text_col).drop(ROW_KEY, "kept")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: that with the smallest id, or any if none has one."""
    keyed = store(keyed_documents(docs), "keyed-documents")
    dropped = _groups(keyed, shingle_words, max_bits, id_col=f"doc.{id_col}", text_col=f"doc.{text_col}").filter(~F.col("kept")).select(ROW_KEY)
    return keyed.join(dropped, ROW_KEY, "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)

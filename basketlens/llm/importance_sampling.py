"""Draw documents so that the sample resembles a target text collection.

Words and pairs of words are hashed into a fixed number of buckets.  A bucket's
gain says how much commoner it is in the target than in the corpus, and a
document's weight is the mean gain of its features, read from one array.  Each
document adds random noise of a fixed distribution to its weight, and the
highest sums are drawn; so every document has its chance, by weight.

The lowest sum still drawn is found without sorting the corpus: a quantile
sketch brackets it, exact counts outside the bracket confirm it or widen it, and
only the rows inside are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import islice, repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import ROW_KEY, read_table, shuffle_partitions, store, with_row_key
from basketlens.session import ship_package

BUCKETS = 10_000
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")  # A-Z are lower-cased first
PIECE = 1 << 24  # bytes of text above which words are read in parts
BRACKET = 0.01  # of all rows on either side of the cutoff, at first


def _features(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all words and pairs of words, some words at a time to bound the memory."""
    last, found = None, WORDS.finditer(text.lower()) if len(text) > PIECE else None
    while found:
        words = [match.group() for match in islice(found, PIECE >> 4)]
        if not words:
            return
        yield _hash_words(last, words, buckets)
        last = words[-1]
    yield _hash_words(None, WORDS.findall(text.lower()), buckets)


def _hash_words(last: bytes | None, words: list[bytes], buckets: int) -> tuple[int, np.ndarray]:
    singles = list(map(crc32, words))
    firsts = singles[:-1] if last is None else [crc32(last), *singles[:-1]]
    pairs = map(crc32, words[1:] if last is None else words, map(crc32, repeat(b" "), firsts))
    return len(words), np.fromiter((*singles, *pairs), np.int64) % buckets


def _count_features(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in _features(text.as_py() or b"", buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
    return run


def count_features(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket."""
    ship_package(docs.sparkSession)
    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(_count_features(buckets), "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        totals[bucket] = n
    return totals


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much commoner it is in the target, each bucket counted once more."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum()) + buckets, float(target.sum()) + buckets
    return np.array([floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def _noise(doc_id: int | None, seed: int) -> int:
    draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((draw + 0.5) / 4294967296)))


def _score(gains: np.ndarray, seed: int) -> Callable:
    names = [ROW_KEY, "doc_id", "n_words", "n_features", "weight", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                n_words = n_features = total = 0
                for words, found in _features(text.as_py() or b"", len(gains)):
                    n_words, n_features, total = n_words + words, n_features + len(found), total + int(gains[found].sum())
                weight = total // n_features if n_features else 0
                rows.append((key, doc_id, n_words, n_features, weight, weight + _noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)
    return run


def _order() -> Column:
    """Highest score first, then the smallest id, rows without one last."""
    return F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("no_id"),
                    F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col(ROW_KEY).alias("row"))


def numbered(rows: DataFrame, order: str, number: str) -> DataFrame:
    """``rows`` numbered from 1 by the column ``order``: sorted in ranges, which follow one another."""
    spark = rows.sparkSession
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # its lower 33 bits number the rows of a partition
    ranges = store(rows.repartitionByRange(shuffle_partitions(spark), order).sortWithinPartitions(order)
                   .select("*", F.spark_partition_id().alias("_range"), within.alias("_row")), "sorted-ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("rows")).select("_range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    return ranges.join(starts, "_range").withColumn(number, F.col("_start") + F.col("_row") + 1).drop("_range", "_row", "_start")


def highest(rows: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` first of ``rows`` (score, order, ...) in that order, and no others.

    ``rows`` should be a stored table, since it is read a few times.
    """
    share, width = wanted / max(1, rows.count()), BRACKET
    while True:
        edges = rows.agg(F.percentile_approx("score", [max(0.0, 1 - share - width), min(1.0, 1 - share + width)], F.lit(1000))).first()[0]
        if not edges or not wanted:
            return rows.limit(0)
        low, high = edges
        inside = F.col("score").between(low, high)
        above, held = rows.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < wanted <= above + held:
            break
        width *= 4
    last = numbered(rows.filter(inside).select("order"), "order", "number").filter(F.col("number") == wanted - above).select("order").first()[0]
    cutoff = F.struct(*[F.lit(value).alias(name) for name, value in last.asDict().items()])
    return rows.filter(F.col("order") <= cutoff)


def resample(docs: DataFrame, target: DataFrame, share: float = 0.25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """One row per document: its features, weight and score, and its rank if it is drawn.

    Of the documents with ``least_words`` words, the given share is drawn (rounded
    down).  A null text counts as empty; a document without words weighs 0.
    Equal scores go by the smaller id.  Rows that repeat an id, or have none, are
    drawn one by one, with the same noise.  Very long texts are read in pieces.
    Other columns are ignored.  An empty table gives an empty result, and an
    empty target favours rare words.
    """
    gains = feature_gains(count_features(docs, text_col, buckets), count_features(target, target_text_col, buckets))
    rows = with_row_key(docs).select(ROW_KEY, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("body"))
    names = f"{ROW_KEY} long, doc_id long, n_words long, n_features long, weight long, score long"
    scored = store(rows.mapInArrow(_score(gains, seed), names), "scores")
    fit = scored.filter(F.col("n_words") >= least_words).select(ROW_KEY, "score", _order().alias("order"))
    drawn = numbered(highest(fit, floor(share * fit.count())).select(ROW_KEY, "order"), "order", "rank").select(ROW_KEY, "rank")
    return scored.join(drawn, ROW_KEY, "left").select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), share=0.25).select(
        "doc_id", "n_features", "weight", "score", "rank")

"""Passages that occur more than once in a corpus, found by sorting suffixes bucket by bucket.

Two equal passages of ``length`` bytes need not be compared at every position.
A difference cover is a set of remainders such that any two positions, moved on
by the same few bytes, both fall on it.  So only suffixes that start on the
cover are sorted at first:

1. They are dealt to buckets by their beginning, a little shorter than a
   passage, and each bucket is sorted on its own.  Suffixes whose beginning is
   unique are done with.
2. The others are ranked by a longer beginning and the bytes before it.  A tie
   there settles all passages around the position at once.
3. Where ranks differ although the beginnings agree, a repeat starts or ends
   nearby.  The passages there are sorted themselves.

Texts are stored once, in blocks, and never move again: only fingerprints of
beginnings are shuffled, each at most once per block, however often it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table, shuffle_partitions, store
from basketlens.session import ship_package, work_dir

PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)  # every difference modulo 57 occurs between two of these
REACH = PERIOD - 1
BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 1 << 26
PIECE = 1 << 18  # positions fingerprinted at a time
SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

BLOCKS = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("body", pa.binary())])
KEYS = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("places", pa.binary()), ("ranks", pa.binary())])
KEYS_DDL = "block long, bucket int, keys binary, places binary, ranks binary"
STATE = -1  # the bucket number of rows that keep a block's own findings


def _row(schema: pa.Schema, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def fingerprints(body: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit fingerprints of the ``length`` bytes (a multiple of 8) from each position in ``at``, which is sorted.

    A passage is read as 8-byte words, each scrambled and weighed by a power.
    Running sums over every eighth position then give any passage by one
    subtraction.
    """
    rows = (min(PIECE, len(body)) + length) // 8 + 2
    up, down = _powers(seed, rows), _powers(pow(seed, -1, 1 << 64), rows)
    found = np.empty(len(at), np.uint64)
    for begin in range(0, len(body), PIECE):
        first, last = np.searchsorted(at, (begin, begin + PIECE))
        if first == last:
            continue
        piece = body[begin:begin + PIECE + length]
        n = len(piece) // 8 + 1
        padded = np.zeros(8 * n + 8, np.uint8)
        padded[:len(piece)] = piece
        words = np.empty((n, 8), np.uint64)
        for shift in range(8):
            words[:, shift] = np.frombuffer(padded, np.uint64, n, shift)
        sums = np.zeros((n + 1, 8), np.uint64)
        np.cumsum(_scramble(words ^ np.uint64(seed)) * up[:n, None], axis=0, out=sums[1:])
        sums, place = sums.reshape(-1), at[first:last] - begin
        found[first:last] = _scramble((sums[place + length] - sums[place]) * down[place >> 3])
    return found


def _fits(at: np.ndarray, ends: np.ndarray, length: int, before: int = 0) -> np.ndarray:
    """Whether the ``length`` bytes from each position, and those ``before`` it, lie in one text."""
    text = np.searchsorted(ends, at, "right")
    begins = np.concatenate(([0], ends))
    return (at - before >= begins[text]) & (at + length <= begins[text + 1])


def _to_buckets(block: int, prints: np.ndarray, extra: np.ndarray | None, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the keys of ``prints`` (sorted, distinct) that belong to it."""
    bucket = ((prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    keys = prints.astype(np.uint32) if extra is None else np.stack((prints, extra), axis=1)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for begin, end in zip(cuts, np.append(cuts[1:], len(prints))):
        yield _row(KEYS, block, int(bucket[begin]), keys[begin:end].tobytes(), None, None)


def _sort_bucket(width: int) -> Callable:
    """Per row of keys, one bit for each key that another row has too, and one for each that is to speak for its group.

    A group is made of keys with equal first halves.  If it has several
    different keys, the first row with each of them speaks for it.
    """
    def answer(rows: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        sizes = [len(keys) // width for _, _, keys in rows]
        columns = np.frombuffer(b"".join(keys for _, _, keys in rows), np.uint32 if width == 4 else np.uint64)
        columns = columns.reshape(sum(sizes), -1)
        order = np.lexsort(columns.T[::-1])
        alike = columns[order[1:]] == columns[order[:-1]]
        new_group, new_key = np.ones(len(order), bool), np.ones(len(order), bool)
        new_group[1:], new_key[1:] = ~alike[:, 0], ~alike.all(axis=1)
        group, key = np.cumsum(new_group) - 1, np.cumsum(new_key) - 1
        shared, chosen = np.empty(len(order), bool), np.empty(len(order), bool)
        shared[order] = np.bincount(key)[key] > 1
        chosen[order] = new_key & (np.bincount(group[new_key])[group] > 1)
        ends = np.cumsum(sizes)
        bits = [[np.packbits(flags[end - n:end]).tobytes() for n, end in zip(sizes, ends)] for flags in (shared, chosen)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()), pa.array(sizes, pa.int32()),
             pa.array(bits[0], pa.binary()), pa.array(bits[1], pa.binary())], names=["block", "bucket", "n", "shared", "chosen"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and rows[0][1] != row[1]:
                    yield from answer(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield from answer(rows)
    return run


def _shared_keys(keys: DataFrame, width: int) -> DataFrame:
    """Per block, the answers of all buckets in order."""
    tasks = shuffle_partitions(keys.sparkSession)
    dealt = (keys.filter(F.col("bucket") != STATE).select("block", "bucket", "keys")
             .repartitionById(tasks, F.col("bucket") % tasks).sortWithinPartitions("bucket"))
    return (dealt.mapInArrow(_sort_bucket(width), "block long, bucket int, n int, shared binary, chosen binary")
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "shared", "chosen"))).alias("answers")))


def _bits(answers: list[dict] | None, name: str) -> np.ndarray:
    parts = [np.unpackbits(np.frombuffer(a[name], np.uint8), count=a["n"]) for a in answers or []]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def _shared(answers: list[dict] | None, ranks: np.ndarray) -> np.ndarray:
    """Whether each position shares its key with another, in its own block or elsewhere."""
    elsewhere = _bits(answers, "shared")
    return (elsewhere | (np.bincount(ranks, minlength=len(elsewhere)) > 1))[ranks]


def _make_blocks(block_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= block_bytes:
                    yield _row(BLOCKS, number, ids, list(map(len, texts)), b"".join(texts))
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _row(BLOCKS, number, ids, list(map(len, texts)), b"".join(texts))
    return run


def _store_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """The texts in blocks, in a table bucketed by block, so that joining findings to them moves no text."""
    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex[:12]}"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))
    (rows.mapInArrow(_make_blocks(block_bytes), "block long, ids array<long>, sizes array<long>, body binary")
     .write.format("parquet").option("path", work_dir(spark, "text-blocks")).option("compression", "zstd")
     .bucketBy(shuffle_partitions(spark), "block").saveAsTable(name))
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # takes the name away; the files stay
    return blocks


def _blocks_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for n in range(batch.num_rows):
            block, sizes, body, *rest = (batch.column(c)[n] for c in range(batch.num_columns))
            yield (block.as_py(), np.cumsum(sizes.values.to_numpy()), np.frombuffer(body.as_buffer(), np.uint8), *(r.as_py() for r in rest))


def _cover_positions(body: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    rounds = np.arange(0, len(body), PERIOD, dtype=np.int64)
    at = (rounds[:, None] + np.array(COVER)).reshape(-1)
    at = at[:np.searchsorted(at, len(body))]
    return at[_fits(at, ends, length)]


def _cover_keys(length: int, buckets: int) -> Callable:
    short = length - REACH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ends, body in _blocks_in(batches):
            prints = fingerprints(body, _cover_positions(body, ends, short), short, SEEDS[0])
            yield from _to_buckets(block, np.unique(prints), None, buckets)
    return run


def _rank(block: int, one: np.ndarray, two: np.ndarray, buckets: int) -> tuple[np.ndarray, Iterator[pa.RecordBatch]]:
    """The rank within the block of each key (``one``, ``two``), and the rows that send each key to its bucket."""
    order = np.lexsort((two, one))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(fresh) - 1
    first = order[fresh]
    return ranks, _to_buckets(block, one[first], two[first], buckets)


def _long_keys(length: int, buckets: int) -> Callable:
    short = length - REACH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ends, body, answers in _blocks_in(batches):
            at = _cover_positions(body, ends, short)
            prints, ranks = np.unique(fingerprints(body, at, short, SEEDS[0]), return_inverse=True)
            again = _shared(answers, ranks)
            at, prints = at[again], prints[ranks[again]]
            if len(at):
                around = np.zeros(len(at), np.uint64)  # stays 0 where the text begins or ends too close
                inside = _fits(at, ends, length, before=REACH)
                around[inside] = fingerprints(body, at[inside] - REACH, length + REACH, SEEDS[1])
                ranks, rows = _rank(block, prints, around, buckets)
                yield _row(KEYS, block, STATE, None, at.tobytes(), ranks.tobytes())
                yield from rows
    return run


def _lie_in(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.maximum(begins, 0), 1)
    np.add.at(change, np.minimum(ends, size), -1)
    return np.cumsum(change[:-1]) > 0


def _passage_keys(length: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ends, body, places, ranks, answers in _blocks_in(batches):
            at, ranks = np.frombuffer(places, np.int64), np.frombuffer(ranks, np.int64)
            inside = _fits(at, ends, length, before=REACH)
            tied = at[inside & _shared(answers, ranks)]
            speaks = ~inside
            first = np.unique(ranks, return_index=True)[1]
            speaks[first] |= _bits(answers, "chosen")
            open_ = np.flatnonzero(_lie_in(len(body), at[speaks] - REACH, at[speaks] + 1))
            open_ = open_[_fits(open_, ends, length)]
            ranks, rows = _rank(block, *(fingerprints(body, open_, length, seed) for seed in SEEDS), buckets)
            yield _row(KEYS, block, STATE, None, np.concatenate((tied, open_)).tobytes(),
                       np.concatenate((np.full(len(tied), -1), ranks)).tobytes())
            yield from rows
    return run


def _cut(length: int) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, ends, body, places, ranks, answers in _blocks_in(batches):
            covered = np.zeros(len(body), bool)
            if places:
                at, ranks = np.frombuffer(places, np.int64), np.frombuffer(ranks, np.int64)
                tied, again = at[ranks < 0], at[ranks >= 0][_shared(answers, ranks[ranks >= 0])]
                covered = _lie_in(len(body), np.concatenate((tied - REACH, again)), np.concatenate((tied, again)) + length)
            rows, begin = [], 0
            for doc_id, end in zip(ids, ends.tolist()):
                gone, text = covered[begin:end], body[begin:end]
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)) if gone.any() else np.empty(0, np.int64)
                rows.append((doc_id, end - begin, [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()],
                             (text[~gone] if len(edges) else text).tobytes()))
                begin = end
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def find_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: the bytes that occur elsewhere as part of ``length`` equal bytes, and what is left without them.

    ``spans`` lists the repeated stretches as byte offsets into the UTF-8 text,
    end exclusive, and ``kept`` holds the other bytes.  A passage may repeat in
    the same document and overlap itself, but never runs from one document into
    the next.  ``length`` is a multiple of 8 and at least 64.  A null text
    counts as empty.  Rows that repeat an id, or have none, each give a row, and
    equal texts repeat each other.  A very long text is read in pieces, but its
    block must fit into memory some ten times over.  Other columns are ignored.
    An empty table gives an empty result.
    """
    if length % 8 or length < 64:
        raise ValueError("length must be a multiple of 8 and at least 64")
    spark = docs.sparkSession
    ship_package(spark)
    blocks = _store_blocks(docs, id_col, text_col, block_bytes)
    total = blocks.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = max(shuffle_partitions(spark), total // BUCKET_BYTES)
    texts = blocks.select("block", "sizes", "body")

    covered = texts.mapInArrow(_cover_keys(length, buckets), KEYS_DDL)
    ranked = store(_shared_keys(covered, 4), "cover-ranks")
    long = store(texts.join(ranked, "block").mapInArrow(_long_keys(length, buckets), KEYS_DDL), "long-ties")

    def findings(keys: DataFrame) -> DataFrame:
        return keys.filter(F.col("bucket") == STATE).select("block", "places", "ranks").join(_shared_keys(keys, 16), "block", "left")

    passages = store(texts.join(findings(long), "block").mapInArrow(_passage_keys(length, buckets), KEYS_DDL), "open-passages")
    return (blocks.join(findings(passages), "block", "left").select("ids", "sizes", "body", "places", "ranks", "answers")
            .mapInArrow(_cut(length), "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of all documents that lie in 400 bytes found elsewhere, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_repeats(read_table(spark, data_dir, "documents"), length=400).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Exact duplicates by an extendible-hash index on shared files.

A directory leads from the first bits of a text's hash to a bucket of entries, one
for each distinct text.  A bucket that overflows is split by one more bit, and the
directory doubles when it has no bit left to tell the halves apart.  Each task owns
one range of hashes and inserts its texts into its part of the directory; different
texts with the same hash form a chain, and texts count as equal only if their bytes
are.  Directory and buckets are stored, and documents find their entry through them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import ROW_KEY, keyed_documents, read_table, shuffle_partitions, store, with_row_key
from basketlens.session import ship_package

HASH_BITS = 63

ENTRIES = pa.schema([("hash", pa.int64()), ("digest", pa.binary()), ("body", pa.binary()),
                     ("keep_id", pa.int64()), ("copies", pa.int64())])
INDEX = pa.schema([("bucket", pa.string()), ("hash", pa.int64()), ("digest", pa.binary()),
                   ("keep_id", pa.int64()), ("copies", pa.int64())])


def _later(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _hash(digest: bytes, bits: int) -> int:
    """The first ``bits`` bits of a digest, followed by zeros."""
    return int.from_bytes(digest[:8], "big") >> 1 >> (HASH_BITS - bits) << (HASH_BITS - bits)


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def fold_copies(hash_bits: int) -> Callable:
    """Collapse equal texts of one batch, so that a huge group reaches its owner as few rows."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[bytes, list] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                group = groups.setdefault((text or b"").lower(), [None, 0])
                group[0], group[1] = _later(group[0], doc_id), group[1] + 1
            rows = []
            for body, (keep_id, copies) in groups.items():
                digest = hashlib.sha256(body).digest()
                rows.append((_hash(digest, hash_bits), digest, body, keep_id, copies))
            yield _batch(ENTRIES, rows)
    return fold


class Bucket:
    """Entries whose hashes begin with the ``depth`` bits of ``prefix``, chained by hash."""

    def __init__(self, prefix: int, depth: int):
        self.prefix, self.depth = prefix, depth
        self.chains: dict[int, list[list]] = {}
        self.size = 0

    def rows(self) -> list[tuple]:
        """The entries without their texts, each with the bits that name the bucket."""
        name = format(self.prefix, f"0{self.depth}b") if self.depth else ""
        return [(name, value, digest, keep_id, copies)
                for value, chain in self.chains.items() for digest, _, keep_id, copies in chain]


class Directory:
    """Buckets of all hashes that begin with the ``depth`` bits of ``prefix``.

    Slots are numbered by the bits after those; several may lead to one bucket.
    """

    def __init__(self, prefix: int, depth: int, capacity: int):
        self.depth, self.capacity = depth, capacity
        self.slots = [Bucket(prefix, depth)]
        self.taken = 0  # slots whose buckets have been handed out

    def bucket(self, value: int) -> Bucket:
        return self.slots[value >> (HASH_BITS - self.depth) & (len(self.slots) - 1)]

    def first_slot(self, bucket: Bucket) -> int:
        return bucket.prefix << (self.depth - bucket.depth) & (len(self.slots) - 1)

    def insert(self, value: int, digest: bytes, body: bytes, keep_id: int | None, copies: int) -> list[list]:
        """Count ``copies`` of a text; returns the chain of entries with its hash."""
        bucket = self.bucket(value)
        chain = bucket.chains.setdefault(value, [])
        same = next((entry for entry in chain if entry[1] == body), None)
        if same:
            same[2], same[3] = _later(same[2], keep_id), same[3] + copies
            return chain
        chain.append([digest, body, keep_id, copies])
        bucket.size += 1
        while bucket.size > self.capacity and len(bucket.chains) > 1:  # a chain stays together
            self.split(bucket)
            bucket = self.bucket(value)
        return chain

    def split(self, full: Bucket) -> None:
        if full.depth == self.depth:
            self.slots = [bucket for bucket in self.slots for _ in range(2)]
            self.depth, self.taken = self.depth + 1, 2 * self.taken
        halves = [Bucket(2 * full.prefix + bit, full.depth + 1) for bit in (0, 1)]
        for value, chain in full.chains.items():
            half = halves[value >> (HASH_BITS - full.depth - 1) & 1]
            half.chains[value] = chain
            half.size += len(chain)
        first, each = self.first_slot(full), 1 << (self.depth - full.depth - 1)
        self.slots[first:first + 2 * each] = [halves[0]] * each + [halves[1]] * each

    def take(self, before: int | None = None) -> list[tuple]:
        """Hand out the entries of the buckets that lie before the one of hash ``before``, or of all."""
        end = len(self.slots) if before is None else self.first_slot(self.bucket(before))
        rows = []
        for bucket in self.slots[self.taken:end]:
            rows += bucket.rows()
            bucket.chains = {}
        self.taken = end
        return rows


def fill_buckets(owner_bits: int, capacity: int) -> Callable:
    """Insert the texts of one hash range into its directory and return the entries of its buckets.

    Texts arrive in hash order, so that memory holds only the texts of the hash
    at hand and the entries of the buckets that may still grow.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory, current, chain = None, None, []
        for batch in batches:
            done = []
            for value, digest, body, keep_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if directory is None:
                    directory = Directory(value >> (HASH_BITS - owner_bits), owner_bits, capacity)
                if value != current:
                    for entry in chain:
                        entry[1] = None  # this text cannot come again
                    current = value
                    done += directory.take(before=value)
                chain = directory.insert(value, digest, body, keep_id, copies)
            yield _batch(INDEX, done)
        if directory:
            yield _batch(INDEX, directory.take())
    return fill


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = 4096, hash_bits: int = HASH_BITS) -> DataFrame:
    """Index the distinct texts of ``docs`` on shared files.

    Returns one row per distinct text (A-Z lower-cased, null as empty): its
    bucket (the hash bits that name it), hash, SHA-256 digest, the largest id
    among its copies, and their number.  ``hash_bits`` can be lowered to make
    hashes collide.
    """
    spark = docs.sparkSession
    ship_package(spark)
    owner_bits = min(hash_bits, max(0, (shuffle_partitions(spark) - 1).bit_length()))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))
    entries = rows.mapInArrow(fold_copies(hash_bits), "hash long, digest binary, body binary, keep_id long, copies long")
    owned = entries.repartitionById(1 << owner_bits, F.shiftright("hash", HASH_BITS - owner_bits).cast("int"))
    buckets = owned.sortWithinPartitions("hash").mapInArrow(
        fill_buckets(owner_bits, capacity), "bucket string, hash long, digest binary, keep_id long, copies long")
    return store(buckets, "text-index")


def directory_slots(index: DataFrame) -> tuple[DataFrame, int]:
    """The directory over all ranges: a bucket for each value of the leading hash bits, and the number of those bits.

    Slots without a bucket are left out: no text has their hashes.
    """
    depth = index.agg(F.max(F.length("bucket"))).first()[0] or 0
    first, last = (F.conv(F.rpad(F.concat(F.lit("0"), "bucket"), depth + 1, bit), 2, 10).cast("long") for bit in "01")
    return index.select("bucket").distinct().select("bucket", F.explode(F.sequence(first, last)).alias("slot")), depth


def _hashes(hash_bits: int) -> Callable:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256((text or b"").lower()).digest() for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([_hash(d, hash_bits) for d in digests], pa.int64()), pa.array(digests, pa.binary())],
                names=[ROW_KEY, "doc_id", "hash", "digest"])
    return hashes


def _verdicts(keyed: DataFrame, id_col: str, text_col: str, capacity: int = 4096, hash_bits: int = HASH_BITS) -> DataFrame:
    """The result of ``exact_duplicates`` with the key of each row."""
    index = build_index(keyed, id_col, text_col, capacity, hash_bits)
    slots, depth = directory_slots(index)
    rows = keyed.select(ROW_KEY, F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))
    hashed = store(rows.mapInArrow(_hashes(hash_bits), f"{ROW_KEY} long, doc_id long, hash long, digest binary"), "text-hashes")
    # One look into the directory for each distinct text, however many copies it has.
    texts = hashed.groupBy("hash", "digest").agg(F.max(F.struct("doc_id", ROW_KEY))[ROW_KEY].alias("keep_row"))
    found = texts.withColumn("slot", F.shiftright("hash", HASH_BITS - depth)).join(slots, "slot")
    entries = store(found.join(index, ["bucket", "hash", "digest"]).drop("slot", "hash"), "text-entries")
    return hashed.join(entries, "digest").select(
        ROW_KEY, "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col(ROW_KEY) == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "bucket")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **index_options) -> DataFrame:
    """One row per document: the document that stays for its text, and the size of its group.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Of equal texts one row stays, with the largest id; a row
    without an id stays only if no copy has one.  Rows that repeat an id are
    judged one by one, and very long texts as a whole.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    return _verdicts(with_row_key(docs), id_col, text_col, **index_options).drop(ROW_KEY)


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns."""
    keyed = store(keyed_documents(docs), "keyed-documents")
    dropped = _verdicts(keyed, f"doc.{id_col}", f"doc.{text_col}").filter(~F.col("kept")).select(ROW_KEY)
    return keyed.join(dropped, ROW_KEY, "left_anti").select("doc.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))

"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Equal texts stay together, so groups of documents are placed, not single ones.
Each task balances its own groups over the shards, a block of them at a time and
the largest first, so that later blocks even out what earlier ones left.  The
result, one sum per shard, is in turn a partial partition.  Those of all tasks
are combined the same way, together with the few groups that are large even
beside a shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import ranked, read_table, shuffle_partitions, store
from basketlens.session import ship_package


BLOCK_GROUPS = 100_000
LARGE = 200  # a group above this fraction of an even share is placed by itself


def difference(partitions: list[list[int]], shards: int) -> list[list[int]]:
    """Combine partial partitions into one; per partition, the shard that each of its sums goes to.

    The two with the largest spread are combined first, the largest sums of
    one with the smallest of the other.  A single group is a partition with
    one sum.
    """
    placed = [[0] * len(sums) for sums in partitions]
    heap = []
    for n, sums in enumerate(partitions):
        bins = sorted(((total, [(n, k)]) for k, total in enumerate(sums)), key=lambda b: -b[0])
        bins += [(0, None)] * (shards - len(bins))
        heap.append((bins[-1][0] - bins[0][0], n, bins))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, n, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        bins = []
        for (one, members), (two, others) in zip(first, reversed(second)):
            if members and others and len(others) > len(members):
                members, others = others, members
            if members and others:
                members.extend(others)
            bins.append((one + two, members or others))
        bins.sort(key=lambda b: -b[0])
        heapq.heappush(heap, (bins[-1][0] - bins[0][0], n, bins))
    for shard, (_, members) in enumerate(heap[0][2] if heap else []):
        for n, k in members or []:
            placed[n][k] = shard
    return placed


def _balance(shards: int, block_groups: int) -> Callable:
    """Give each group a bin; the last rows, without a group, say what became of each block's bins."""
    schema = pa.schema([("digest", pa.binary()), ("bytes", pa.int64()), ("task", pa.int32()), ("block", pa.int32()), ("bin", pa.int32()), ("task_bin", pa.int32())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, n = [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, block_groups):
                waiting.append(batch.slice(begin, block_groups))
                n += waiting[-1].num_rows
                if n >= block_groups:
                    yield pa.Table.from_batches(waiting)
                    waiting, n = [], 0
        if n:
            yield pa.Table.from_batches(waiting)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sums, moves = TaskContext.get().partitionId(), [0] * shards, []
        for block, table in enumerate(blocks(batches)):
            sizes = table.column(1).to_pylist()
            moved, *bins = difference([sums, *([size] for size in sizes)], shards)
            before, sums = sums, [0] * shards
            for size, place in zip(before + sizes, moved + [place for place, in bins]):
                sums[place] += size
            moves.append(moved)
            n = len(table)
            yield from pa.Table.from_arrays([table.column(0), table.column(1), *(pa.array(v, pa.int32()) for v in (
                [task] * n, [block] * n, [place for place, in bins], [None] * n))], schema=schema).combine_chunks().to_batches()
        now = list(range(shards))
        for block in reversed(range(len(moves))):
            last = block == len(moves) - 1
            yield pa.RecordBatch.from_pylist([{"bytes": sums[now[k]] if last else None, "task": task, "block": block, "bin": k, "task_bin": now[k]}
                                              for k in range(shards)], schema)
            now = [now[place] for place in moves[block]]
    return run


def place_groups(groups: DataFrame, shards: int, block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """``(digest, shard)`` for each row of ``groups`` (digest, bytes)."""
    spark = groups.sparkSession
    ship_package(spark)
    groups = store(groups.select("digest", "bytes"), "text-groups")
    large = F.col("bytes") > (groups.agg(F.sum("bytes")).first()[0] or 0) // (shards * LARGE)
    alone = groups.filter(large).collect()  # shards times LARGE at most
    balanced = (groups.filter(~large).repartition(shuffle_partitions(spark), "digest").sortWithinPartitions(F.desc("bytes"))
                .mapInArrow(_balance(shards, block_groups), "digest binary, bytes long, task int, block int, bin int, task_bin int"))
    balanced = store(balanced, "balanced-groups")
    ends = balanced.filter("digest IS NULL").drop("digest")
    sums: dict[int, list[int]] = {}
    for row in ends.filter("bytes IS NOT NULL").collect():  # shards times tasks at most
        sums.setdefault(row.task, [0] * shards)[row.task_bin] = row.bytes
    placed = difference([*sums.values(), *([group.bytes] for group in alone)], shards)
    places = [(task, number, shard) for task, of_task in zip(sums, placed) for number, shard in enumerate(of_task)]
    where = ends.drop("bytes").join(spark.createDataFrame(places, "task int, task_bin int, shard int"), ["task", "task_bin"])
    found = balanced.filter("digest IS NOT NULL").select("digest", "task", "block", "bin").join(where, ["task", "block", "bin"]).select("digest", "shard")
    singles = [(group.digest, shard) for group, (shard,) in zip(alone, placed[len(sums):])]
    return found.unionByName(spark.createDataFrame(singles, "digest binary, shard int"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its size, shard and place within the shard.

    A document's size is its UTF-8 bytes and 8 more.  Equal texts share a
    shard; null and empty texts are equal.  One group larger than an even
    share makes its shard larger.  Rows that repeat an id are placed one by
    one.  Other columns are ignored.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = store(docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")), "sized-texts")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    placed = store(rows.join(place_groups(groups, shards), "digest").select("doc_id", "size", "text_crc32", "shard"), "placed-texts")
    return ranked(placed, ["shard"], ["doc_id", "text_crc32"], "doc_id", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

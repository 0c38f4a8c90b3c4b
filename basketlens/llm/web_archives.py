"""WARC archives written from and read into a table of payload chunks.

Every page has a record of its own, whether or not its id is unique.  A payload
travels as rows of record number and chunk number, read back with the SHA-1 of
the payload so far, so no task ever holds a whole record.  Of records with equal
payloads one is a response and the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import ROW_KEY, open_folder, read_table, shuffle_partitions, store, with_row_key
from basketlens.session import ship_package, work_dir

CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = pa.schema([("record", pa.int64()), ("chunk", pa.int32()), ("data", pa.binary())])
RECORDS = pa.schema([("record", pa.int64()), ("refers_to_record", pa.int64()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
                     ("data", pa.binary()), ("digest_so_far", pa.string()), ("last", pa.bool_())])


def _text(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _pieces(payload: pa.Scalar) -> Iterator[memoryview]:
    """The payload in chunks, without a copy; one empty chunk if there is none."""
    whole = memoryview(payload.as_buffer() or b"")
    for at in range(0, max(1, len(whole)), CHUNK_BYTES):
        yield whole[at:at + CHUNK_BYTES]


def _payload_digest(payload: pa.Scalar) -> str:
    digest = hashlib.sha1()
    for piece in _pieces(payload):
        digest.update(piece)
    return _text(digest)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(payload.as_buffer() or b"") for payload in batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(map(_payload_digest, batch.column(3)), pa.string())],
            names=["record", "page_id", "url", "payload_bytes", "payload_digest"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNKS)], schema=CHUNKS)

    for batch in batches:
        rows, held = [], 0
        for record, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
            for number, piece in enumerate(_pieces(payload)):
                rows.append((record, number, bytes(piece)))
                held += len(piece)
                if held > 8 * CHUNK_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)


def record_heads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """One row per record: what is known before its payload is written.

    Of equal payloads of at least ``least_bytes``, one with the largest page
    id is the response.
    """
    digests = store(pages.mapInArrow(_digests, "record long, page_id long, url string, payload_bytes long, payload_digest string"), "payload-digests")
    first = digests.groupBy("payload_digest").agg(F.max(F.struct("page_id", "record")).alias("response"))
    revisit = (F.col("payload_bytes") >= least_bytes) & (F.col("record") != F.col("response.record"))
    return digests.join(first, "payload_digest").select(
        "record", "page_id", "payload_digest", "url", "payload_bytes", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("response.page_id")).alias("refers_to"), F.when(revisit, F.col("response.record")).alias("refers_to_record"))


def _name(page_id: int | None, digest: str, record: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}:{record}>"


def _header(record, page_id, digest, url, payload_bytes, record_type, refers_to, refers_to_record, date: str) -> bytes:
    """The head of a record up to where its payload begins."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    fields = {"WARC-Type": record_type, "WARC-Record-ID": _name(page_id, digest, record), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if refers_to_record is not None:
        fields |= {"WARC-Refers-To": _name(refers_to, digest, refers_to_record), "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response",
               "Content-Length": len(http) + (payload_bytes if record_type == "response" else 0)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n", http]).encode()


def _write(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        # A task that runs again writes another file; the table of files names the one that counts.
        uri = f"{folder}/{task:06d}-{uuid.uuid4().hex}.warc.gz"
        fs, path = open_folder(uri)
        n_records, member, stored = 0, None, False
        with fs.open_output_stream(path, compression=None) as out:
            def end() -> None:
                if member:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())

            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    chunk, data, *head = row
                    if chunk < 0:
                        end()
                        stored = head[5] == "response"
                        member = zlib.compressobj(6, zlib.DEFLATED, 31)  # each record is a gzip member of its own
                        out.write(member.compress(_header(*head, date)))
                        n_records += 1
                    elif stored:
                        out.write(member.compress(data))
            end()
        yield pa.RecordBatch.from_pydict({"file": [uri], "task": pa.array([task], pa.int32()), "n_records": [n_records]})
    return run


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a WARC record for each page and return one row per archive file.

    A null payload is empty; a null address is left out.  Rows that repeat an
    id, or have none, each have a record too.  An empty table gives archives
    without records.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "archives")
    open_folder(folder)[0].create_dir(open_folder(folder)[1])
    keyed = with_row_key(pages).select(F.col(ROW_KEY).alias("record"), F.col(id_col).cast("long").alias("page_id"),
                                       F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("binary").alias("html"))
    rows = store(keyed, "keyed-pages", compression="zstd")
    heads = record_heads(rows, least_bytes).withColumn("chunk", F.lit(-1))
    chunks = rows.select("record", "html").mapInArrow(_chunks, "record long, chunk int, data binary")
    both = chunks.unionByName(heads, allowMissingColumns=True)  # a record's head comes before its chunks
    parts = both.repartition(shuffle_partitions(spark), "record").sortWithinPartitions("record", "chunk")
    ordered = parts.select("chunk", "data", "record", "page_id", "payload_digest", "url", "payload_bytes", "record_type",
                           "refers_to", "refers_to_record")
    return store(ordered.mapInArrow(_write(folder, date), "file string, task int, n_records long"), "archive-list")


def _numbers(name: str | None) -> tuple[int | None, int | None]:
    """The record number and page id in the name of a record."""
    if not name:
        return None, None
    _, _, page_id, _, record = name.strip("<>").split(":")
    return int(record), int(page_id) if page_id else None


def _read(keep_data: bool) -> Callable:
    def chunks_of(file) -> Iterator[tuple]:
        while file.readline():  # the version
            head = {}
            while line := file.readline().strip():
                key, _, value = line.decode().partition(": ")
                head[key] = value
            left, payload_bytes = int(head["Content-Length"]), 0
            while line := file.readline():
                left -= len(line)
                if line.startswith(b"Content-Length: "):
                    payload_bytes = int(line.split()[1])
                if not line.strip():
                    break
            record, page_id = _numbers(head["WARC-Record-ID"])
            refers_to_record, refers_to = _numbers(head.get("WARC-Refers-To"))
            page = (record, refers_to_record, page_id, payload_bytes, head["WARC-Payload-Digest"].removeprefix("sha1:"),
                    head["WARC-Type"], refers_to)
            number, digest = 0, hashlib.sha1()
            while number == 0 or left:
                data = file.read(min(CHUNK_BYTES, left))
                if left and not data:
                    raise EOFError(f"record of page {page_id} is cut short")
                digest.update(data)
                left -= len(data)
                yield *page, number, data if keep_data else None, _text(digest), not left
                number += 1
            if page[5] == "response" and _text(digest) != page[4]:
                raise ValueError(f"payload of page {page_id} does not have its digest")
            file.readline(), file.readline()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)

        for batch in batches:
            for uri in batch.column(0).to_pylist():
                fs, path = open_folder(uri)
                rows, held = [], 0
                with fs.open_input_stream(path, compression=None, buffer_size=1 << 16) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for row in chunks_of(file):
                        rows.append(row)
                        held += 500 + len(row[8] or b"")
                        if held > 8 * CHUNK_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)
    return run


def read_archives(files: DataFrame, keep_data: bool = True) -> DataFrame:
    """The chunk table of the archives: a row per record and chunk, the last one marked.

    Each payload is checked against the digest in its record.
    """
    n = shuffle_partitions(files.sparkSession)
    return files.repartitionById(n, F.col("task") % n).select("file").mapInArrow(
        _read(keep_data), "record long, refers_to_record long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                          "chunk int, data binary, digest_so_far string, last boolean")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back."""
    files = write_archives(read_table(spark, data_dir, "pages"))
    return read_archives(files, keep_data=False).filter("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Token ids on shared files, packed to the fewest bits that hold the vocabulary.

A file holds blocks of packed ids, then an index: the byte offset of each
block, and the id and first position of each document.  Any range of ids can be
read without the blocks before it.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import open_folder, read_table, shuffle_partitions, store
from basketlens.session import ship_package, work_dir

BLOCK_IDS = 1 << 15
NO_ID = -(1 << 63)  # stands for a document without an id
BEFORE_WORD = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?!\S)")
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
WORD_ALONE = re.compile(LETTERS + r"+(?=[!-@[-`{-~]|\Z)")  # letters up to the end or to an ASCII character other than a letter
CACHED_BYTES = 1 << 28
ENTRY_BYTES = 180  # of memory that a kept word takes besides its letters and ids
LONG_WORD = 100  # letters; longer ones hardly return and are not kept


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids (uint32) in ``bits`` bits each, lowest bit first."""
    if bits == 16:  # whole bytes need no shifting
        return ids.astype("<u2").tobytes()
    spread = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=bits)
    return np.packbits(spread.reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits == 16:
        return np.frombuffer(data, "<u2", count).astype(np.uint32)
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").reshape(-1).view(np.uint32)


class PackedWriter:
    """Appends documents to one file; memory holds one block and the index."""

    def __init__(self, uri: str, bits: int):
        fs, path = open_folder(uri)
        self.out, self.bits = fs.open_output_stream(path, compression=None), bits
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0
        self.blocks, self.docs, self.starts = [0], [], []

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.n_ids)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ready = np.concatenate(self.waiting)
            whole = len(ready) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._block(ready[at:at + BLOCK_IDS])
            self.waiting, self.n_waiting = [ready[whole:].copy()], len(ready) - whole

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.out.write(data)
        self.blocks.append(self.blocks[-1] + len(data))

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        for part in (self.blocks, self.docs, [*self.starts, self.n_ids], [self.bits, len(self.blocks), len(self.docs)]):
            self.out.write(np.array(part, np.int64).tobytes())
        self.out.close()


class PackedReader:
    def __init__(self, uri: str):
        fs, path = open_folder(uri)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        self.bits, n_blocks, n_docs = np.frombuffer(self.file.read_at(24, size - 24), np.int64).tolist()
        lengths = [n_blocks, n_docs, n_docs + 1]
        index = np.frombuffer(self.file.read_at(8 * sum(lengths), size - 24 - 8 * sum(lengths)), np.int64)
        self.blocks, self.docs, self.starts = np.split(index, np.cumsum(lengths)[:-1])

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to before ``stop``, block by block."""
        for block in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            first = block * BLOCK_IDS
            yield self.block(block)[max(0, start - first):stop - first]

    def block(self, number: int) -> np.ndarray:
        begin, end = self.blocks[number:number + 2].tolist()
        count = min(BLOCK_IDS, int(self.starts[-1]) - number * BLOCK_IDS)
        return unpack(self.file.read_at(end - begin, begin), self.bits, count)

    def checksums(self) -> Iterator[int]:
        """CRC-32 of each document's ids as little-endian 32-bit integers; every block is unpacked once."""
        held, block = -1, None
        for start, stop in pairwise(self.starts.tolist()):
            crc, at = 0, start
            while at < stop:
                if at // BLOCK_IDS != held:
                    held = at // BLOCK_IDS
                    block = self.block(held).astype("<u4", copy=False)
                end = min(stop, (held + 1) * BLOCK_IDS)
                crc, at = zlib.crc32(block[at - held * BLOCK_IDS:end - held * BLOCK_IDS], crc), end
            yield crc


class KnownCodes(dict):
    """Codes of texts; ``learn`` finds that of a text which is asked for and not held."""

    def __init__(self, learn: Callable[[str], bytes]):
        self.learn = learn

    def __missing__(self, text: str) -> bytes:
        return self.learn(text)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins a word with the space before it to what
    precedes that space, nor letters to a sign or digit after them, so a text
    can be cut there.  A special token that a text spells gets its own id, as
    the library gives it, unless ``special_ids`` is False.
    """

    def __init__(self, tokenizer_json: str, special_ids: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # they are cut out before, which is faster
        added = self.tokenizer.get_added_tokens_decoder().items() if special_ids else []
        self.special = {token.content: np.array([number], "<u4").tobytes() for number, token in added}
        self.around = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known = KnownCodes(lambda word: self._learn(self.known, " ", word))  # the space before a word is not in its key
        self.bare = KnownCodes(lambda text: self._learn(self.bare, "", text))  # what no space precedes
        self.held = 0
        # Letters are one word to the tokenizer, so its model can be asked directly, by the signs it has for their bytes.
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.signs = {n: split(chr(n))[0][0] for n in range(256) if n == 32 or re.match(LETTERS, chr(n))}
        self.as_written = self.tokenizer.normalizer is None

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if any(token in text for token in self.special):
            return b"".join(self.special[part] if n % 2 else self._words(part) for n, part in enumerate(self.around.split(text)))
        return self._words(text)

    def _words(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            first, *words = BEFORE_WORD.split(text)
        else:  # every space begins a word
            first, *words = text.split(" ")
        return self.bare[first] + b"".join(map(self.known.__getitem__, words))

    def _learn(self, known: KnownCodes, before: str, text: str) -> bytes:
        word = WORD_ALONE.match(text)
        if word and word.end() < len(text):
            code = known[text[:word.end()]] + self.bare[text[word.end():]]
        else:
            if word and self.as_written:
                ids = [token.id for token in self.model.tokenize((before + text).translate(self.signs))]
            else:
                ids = self.tokenizer.encode(before + text, add_special_tokens=False).ids
            code = struct.pack(f"<{len(ids)}I", *ids)
        if len(text) <= LONG_WORD:
            if self.held > CACHED_BYTES:
                self.known.clear()
                self.bare.clear()
                self.held = 0
            known[text] = code
            self.held += ENTRY_BYTES + len(text) + len(code)
        return code


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """Kept from task to task, with the words it has met."""
    return PieceEncoder(tokenizer_json)


def _write(folder: str, tokenizer_json: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        bits = max(end_id, encode.tokenizer.get_vocab_size() - 1).bit_length()
        task, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        # A task that runs again writes another file; the table of files names the one that counts.
        uri = f"{folder}/{task:06d}-{uuid.uuid4().hex}.ids"
        writer = PackedWriter(uri, bits)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.append(doc_id, np.frombuffer(encode(text.as_py() or "") + end, np.uint32))
        writer.close()
        yield pa.RecordBatch.from_pydict({"file": [uri], "task": pa.array([task], pa.int32()), "n_ids": [writer.n_ids]})
    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids, ``end_id`` after each document, in ascending order of document id.

    Returns one row per file: file, start (ids in the files before it), n_ids.
    A null text counts as empty.  Documents without an id come first; rows that
    repeat an id follow one another.  A very long text is encoded as a whole.
    Other columns are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = work_dir(spark, "token-files")
    files, path = open_folder(folder)
    files.create_dir(path)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sorted_rows = rows.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    files = store(sorted_rows.mapInArrow(_write(folder, tokenizer_json, end_id), "file string, task int, n_ids long"), "token-file-list")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.select("file", "task", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            reader = PackedReader(uri)
            yield pa.RecordBatch.from_arrays([
                pa.array(reader.docs, mask=reader.docs == NO_ID), pa.array(reader.starts[:-1] + first),
                pa.array(np.diff(reader.starts)), pa.array(list(reader.checksums()), pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens and the checksum of its ids."""
    spread = files.repartitionById(shuffle_partitions(files.sparkSession), F.col("task") % shuffle_partitions(files.sparkSession))
    return spread.select("file", "start").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as byte-level BPE ids and read the files back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), tokenizer))

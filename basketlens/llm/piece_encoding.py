"""SentencePiece encoding and decoding by a Viterbi search that words with a common beginning share.

The words of a text, each with the spaces before it as marks, are sorted, which
puts them in the order of a depth-first walk through their trie.  The best
scores up to each character of a word hold for the next word too, as far as both
begin alike, so only the rest of it is searched.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table
from basketlens.session import ship_package

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
CACHED_BYTES = 1 << 28
ENTRY_BYTES = 180  # of memory that a kept word takes besides its letters and ids
LONG_WORD = 100  # characters; longer ones hardly return and are not kept


class Vocabulary:
    """Pieces with their ids and scores.

    Scores are log probabilities.  A model built by merges stores ranks
    instead; ``read`` derives probabilities from them by Zipf's law.  A character without a piece is spelled in bytes.
    """

    def __init__(self, pieces: list[str], scores: list[float]):
        self.bytes_of = [piece.replace(MARK, " ").encode() for piece in pieces]
        self.byte_ids = {}
        for number, piece in enumerate(pieces):
            if match := BYTE_PIECE.fullmatch(piece):
                self.byte_ids[int(match[1], 16)] = number
                self.bytes_of[number] = bytes([int(match[1], 16)])
        # A tree of the pieces read from their ends; "" holds the score and id of a piece that begins here.
        self.endings: dict = {}
        for number, (piece, score) in enumerate(zip(pieces, scores)):
            if piece and not re.fullmatch(r"<.+>", piece):
                node = self.endings
                for character in reversed(piece):
                    node = node.setdefault(character, {})
                node[""] = (score, number)
        self.unknown = min(scores, default=0.0) - 10

    @staticmethod
    def read(model_path: str) -> tuple[tuple[str, ...], tuple[float, ...]]:
        """The pieces and scores of a model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        pieces = [model.id_to_piece(n) for n in range(model.get_piece_size())]
        scores = [model.get_score(n) for n in range(model.get_piece_size())]
        if min(scores) < -1000:  # ranks
            scores = [-math.log(len(pieces)) - math.log(max(2.0, min(-score, len(pieces)))) for score in scores]
        return tuple(pieces), tuple(scores)


def segment(words: list[str], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """The ids of the best-scoring pieces of each word; ``words`` are sorted.

    Of equal scores the one with the longest last piece wins.
    """
    best, cut, last = [0.0], [(0, -1)], ""
    endings, unknown = vocabulary.endings, vocabulary.unknown
    for word in words:
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], cut[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, where, start, node = best[end - 1] + unknown, (end - 1, -1), end - 1, endings
            while start >= 0 and (node := node.get(word[start])):
                if "" in node:
                    score, number = node[""]
                    if best[start] + score >= top:
                        top, where = best[start] + score, (start, number)
                start -= 1
            best.append(top)
            cut.append(where)
        ids, end = [], len(word)
        while end:
            start, number = cut[end]
            ids += [number] if number >= 0 else [vocabulary.byte_ids.get(b, 0) for b in reversed(word[start:end].encode())]
            end = start
        yield ids[::-1]
        last = word


def marked(text: str) -> str:
    """The text as pieces spell it: a mark for each space, and one before the text."""
    return MARK + text.replace(" ", MARK) if text else ""


class PieceCodec:
    """Encodes and decodes texts; keeps the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known, self.held = vocabulary, {}, 0

    def encode(self, text: str) -> np.ndarray:
        words = MARKED_WORD.findall(marked(text))
        if self.held > CACHED_BYTES:
            self.known, self.held = {}, 0
        new = sorted({word for word in words if word not in self.known})
        codes = {word: np.array(ids, "<i4").tobytes() for word, ids in zip(new, segment(new, self.vocabulary))}
        if codes:
            kept = codes if max(map(len, codes)) <= LONG_WORD else {word: code for word, code in codes.items() if len(word) <= LONG_WORD}
            self.known.update(kept)
            self.held += ENTRY_BYTES * len(kept) + sum(map(len, kept)) + sum(map(len, kept.values()))
        return np.frombuffer(b"".join(codes[word] if word in codes else self.known[word] for word in words), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def _codec(pieces: tuple[str, ...], scores: tuple[float, ...]) -> PieceCodec:
    """Kept from task to task, with the words it has met."""
    return PieceCodec(Vocabulary(pieces, scores))


def _encode(pieces: tuple[str, ...], scores: tuple[float, ...]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(pieces, scores)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                ids, texts = batch.column(0)[part:part + 500], batch.column(1)[part:part + 500].to_pylist()
                coded = [codec.encode(text or "") for text in texts]
                offsets = np.cumsum([0, *map(len, coded)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(coded))),
                    pa.array([zlib.crc32(c) for c in coded], pa.int64()),
                    pa.array([codec.decode(c) == (text or "") for c, text in zip(coded, texts)])],
                    names=["doc_id", "piece_ids", "ids_crc32", "decodes"])
    return run


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its piece ids, their number and checksum, and whether they decode to the text.

    A null or empty text has no pieces.  Every row is encoded by itself, so
    repeated rows give equal results.  Other columns are ignored; an empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    coded = rows.mapInArrow(_encode(*Vocabulary.read(model_path)), "doc_id long, piece_ids array<int>, ids_crc32 long, decodes boolean")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "ids_crc32", "decodes", "piece_ids")


def _decode(pieces: tuple[str, ...], scores: tuple[float, ...]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(pieces, scores)
        for batch in batches:
            texts = [codec.decode(np.array(ids.as_py() or [], np.int32)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])
    return run


def decode_pieces(coded: DataFrame, model_path: str, id_col: str = "doc_id", pieces_col: str = "piece_ids") -> DataFrame:
    """One row per row of ``coded``: its id and the text that its piece ids spell.

    Without pieces the text is empty.  Other columns are ignored; an empty
    table gives an empty result.
    """
    ship_package(coded.sparkSession)
    rows = coded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(pieces_col).cast("array<int>").alias("piece_ids"))
    return rows.mapInArrow(_decode(*Vocabulary.read(model_path)), "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode_pieces(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

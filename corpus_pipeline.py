"""Turn the documents of a data folder into a deduplicated, mixed and encoded training corpus.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data folder) and
returns a table; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import exact_dedup, mixing, near_dedup, piece_encoding, quality_rules
from basketlens.llm.tables import read_table, store


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return quality_rules.passing_documents(docs, policy="v2")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of texts whose fingerprints differ in two bits or fewer."""
    return near_dedup.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.mixed_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids."""
    return piece_encoding.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's table is stored and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

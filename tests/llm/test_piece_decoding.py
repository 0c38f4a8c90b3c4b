"""Texts restored from a table of piece ids."""

from __future__ import annotations

from basketlens.llm import piece_encoding


def test_decoded_table_gives_the_texts_back(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = ["", None, "  two  spaces ", "emoji 😀 und größe 漢字", "line one\nline two\ttab", " ", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, path), path)
    assert {r.doc_id: r.text for r in decoded.collect()} == {n: text or "" for n, text in enumerate(texts)}

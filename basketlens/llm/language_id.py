"""Language of a text by sparse multinomial logistic regression on its character n-grams.

Features are TF-IDF weights of hashed one- to three-character n-grams.  The
follow-the-regularised-leader method with an elastic-net penalty learns the
weights, most of which stay zero, and one temperature calibrates the
probabilities afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table, store
from basketlens.session import ship_package

FEATURES = 1 << 14
MIXER = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
PART = 1 << 16  # characters of a text hashed at once
UNKNOWN = "und"


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams of the lower-cased text, part by part."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), PART):
        part = codes[at:at + PART + 2]  # n-grams that start in this part may end in the next
        value = np.zeros(len(part), np.uint32)
        for n, factor in enumerate(MIXER):
            value = (value[:len(part) - n] + part[n:]) * np.uint32(factor)
            yield ((value ^ value >> np.uint32(15)) & np.uint32(FEATURES - 1))[:PART]


def frequencies(text: str) -> np.ndarray:
    counts = np.zeros(FEATURES)
    for grams in ngrams(text):
        counts += np.bincount(grams, minlength=FEATURES)
    return counts / max(1.0, counts.sum())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row for each feature, IDF included
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        found = frequencies(text)
        used = np.flatnonzero(found)
        chances = softmax((found[used] @ self.weights[used] + self.bias) / self.temperature)
        return self.languages[chances.argmax()], float(chances.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


SparseRow = tuple[np.ndarray, np.ndarray]  # the features that occur, and their values


def fit_ftrl(rows: list[SparseRow], labels: np.ndarray, n_labels: int, rounds: int = 8, step: float = 0.5,
             l1: float = 0.02, l2: float = 0.5, batch: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features by labels) and bias of the penalised regression; labels count alike, however many rows they have."""
    share = len(rows) / n_labels / np.maximum(1, np.bincount(labels, minlength=n_labels))
    sums, squares = np.zeros((FEATURES + 1, n_labels)), np.zeros((FEATURES + 1, n_labels))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // batch)):
            used, at = np.unique(np.concatenate([rows[n][0] for n in part]), return_inverse=True)
            x = np.zeros((len(part), len(used) + 1))
            x[np.repeat(np.arange(len(part)), [len(rows[n][0]) for n in part]), at] = np.concatenate([rows[n][1] for n in part])
            x[:, -1] = 1
            used = np.append(used.astype(np.int64), FEATURES)
            weights = _leader(sums[used], squares[used], step, l1, l2)
            error = softmax(x @ weights)
            error[np.arange(len(part)), labels[part]] -= 1
            error *= share[labels[part], None]
            slope = x.T @ error / len(part)
            grown = squares[used] + slope ** 2
            sums[used] += slope - (np.sqrt(grown) - np.sqrt(squares[used])) / step * weights
            squares[used] = grown
    weights = _leader(sums, squares, step, l1, l2)
    return weights[:-1], weights[-1]


def _leader(sums: np.ndarray, squares: np.ndarray, step: float, l1: float, l2: float) -> np.ndarray:
    shrunk = np.sign(sums) * np.maximum(np.abs(sums) - l1, 0)
    return -shrunk / ((1 + np.sqrt(squares)) / step + l2)


def calibrate(rows: list[SparseRow], labels: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> float:
    """The temperature under which the true labels are likeliest."""
    choices = np.geomspace(0.02, 20, 121)
    losses = np.zeros(len(choices))
    for at in range(0, len(rows), 1000):  # bounds the memory for many languages
        scores = np.array([values @ weights[features] for features, values in rows[at:at + 1000]]) + bias
        true = np.arange(len(scores)), labels[at:at + 1000]
        losses -= [np.log(softmax(scores / t)[true] + 1e-12).sum() for t in choices]
    return float(choices[int(np.argmin(losses))])


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's texts each feature occurs."""
    found, n_docs = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen = np.zeros(FEATURES, bool)
            for grams in ngrams(text.as_py()):
                seen[grams] = True
            found += seen
            n_docs += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(found, n_docs))], names=["feature", "n"])


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [frequencies(text.as_py()) for text in batch.column(1)]
        used = [np.flatnonzero(row) for row in rows]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary()),
            pa.array([row[u].astype(np.float32).tobytes() for row, u in zip(rows, used)], pa.binary())], names=["lang", "features", "tf"])


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang; no nulls in text and lang).

    Document frequencies count every row.  The regression is fitted to about
    ``per_language`` rows of every language, picked by the hash of their id
    and text; every fifth of these sets the temperature instead.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    found = dict(labelled.select("text").mapInArrow(_document_frequency, "feature long, n long")
                 .groupBy("feature").agg(F.sum("n")).collect())
    languages = store(labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_rows")), "languages")
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = store(labelled.join(languages, F.col("lang") == F.col("_lang"))
                   .filter(chance < F.lit(per_language) / F.col("_rows")).select("lang", "text")
                   .mapInArrow(_sparse_rows, "lang string, features binary, tf binary"), "language-sample")
    picked = sorted((row.lang, bytes(row.features), bytes(row.tf)) for row in sample.toLocalIterator())
    if not picked:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    names = sorted({lang for lang, _, _ in picked})
    number = {lang: n for n, lang in enumerate(names)}
    labels = np.array([number[lang] for lang, _, _ in picked])
    idf = np.log((1 + found[FEATURES]) / (1 + np.array([found[n] for n in range(FEATURES)]))) + 1
    rows = []
    for _, features, tf in picked:
        used = np.frombuffer(features, np.uint16)
        rows.append((used, (np.frombuffer(tf, np.float32) * idf[used]).astype(np.float32)))
    scale = 1 / max(1e-12, float(np.mean([np.sqrt((values ** 2).sum()) for _, values in rows])))
    rows = [(used, values * np.float32(scale)) for used, values in rows]
    aside = (np.arange(len(rows)) - np.searchsorted(labels, labels)) % 5 == 4  # within each language, so that none is left out
    learned, held = ([rows[n] for n in np.flatnonzero(which)] for which in (~aside, aside))
    weights, bias = fit_ftrl(learned, labels[~aside], len(names))
    temperature = calibrate(held, labels[aside], weights, bias) if held else 1.0
    return LanguageModel(names, (weights * scale * idf[:, None]).astype(np.float32), bias, temperature)


def _predict(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])
    return run


def in_held_out_fold(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify_languages(docs: DataFrame, per_language: int = 400, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its predicted language, from a model trained on four fifths of the documents.

    The fold of a document follows from its id.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no document has a
    language.  Rows that repeat an id get the prediction of their own text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang"))
    model = train(rows.filter(~in_held_out_fold(F.col("doc_id"))).dropna(subset=["text", "lang"]), per_language)
    predicted = rows.select("doc_id", "text").mapInArrow(_predict(model), f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")
    return predicted.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))

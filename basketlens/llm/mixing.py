"""Mix sources to target weights by systematic sampling.

Every document of a source is due the same expected number of copies.  Running
sums of these, shifted by one random offset per source, give a document one
copy for each whole number they pass.  Of a few offsets drawn, each source
uses the one that brings the words taken closest to its target.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import ROW_KEY, keyed_documents, ranked, read_table, store, with_row_key

MOST_COPIES = 3
OFFSETS = 32
WEIGHTS = (1.0, 2.0, 3.0)  # of the sources in order of name, repeating; no name comes last


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(parts, "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source its size, number of documents and target size.

    Targets share the total size by weight.  None exceeds ``most_copies``
    times its source's size; what is over is shared among the other sources by
    weight again.  Filling all sources at one rate until each is full gives the
    same targets.  With sources in order of the rate that fills them, ``rate``
    is what a row and those after it could have if all before it were full; the
    first row that this rate does not overfill has the final one, the highest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*map(F.lit, weights))
    weighed = (sources.withColumn("weight", F.get(shares, (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("most", (most_copies * F.col("source_size")).cast("double"))
               .withColumn("fills_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    fuller = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    after = fuller.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rates = weighed.withColumn("rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                               / F.sum("weight").over(after))
    final = rates.withColumn("final", F.max(F.when(F.col("rate") <= F.col("fills_at"), F.col("rate"))).over(everything))
    return final.select("source", "source_size", "n_docs",
                        F.least("most", F.coalesce(F.col("weight") * F.col("final"), "most")).alias("target"))


def _copies(offset: Column, most_copies: int) -> Column:
    """Whole numbers that a row's share of the running sum passes."""
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    passed = F.floor((F.col("rank") + 1) * due + offset) - F.floor(F.col("rank") * due + offset)
    return F.least(passed, F.lit(most_copies))


def _closest_offsets(rows: DataFrame, targets: DataFrame, most_copies: int, seed: int) -> DataFrame:
    """``targets`` with the random offset that brings each source closest to its target, of OFFSETS drawn."""
    draw = Random(seed)
    drawn = [draw.random() for _ in range(OFFSETS)]
    totals = (rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("of_source", "source_size", "target")
              .agg(*[F.sum(_copies(F.lit(u), most_copies) * F.col("size")).alias(f"_{n}") for n, u in enumerate(drawn)]))
    misses = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{n}") - F.col("target")).alias("miss"), F.lit(u).alias("offset"))
                                   for n, u in enumerate(drawn)]))
    return totals.select("of_source", "source_size", "target", misses["offset"].alias("offset"))


def _mix(keyed: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The result of ``mix`` with the key of each row.

    Rows are drawn by id, and those without one by their text.
    """
    doc_id, text_hash = F.col(id_col).cast("long"), F.xxhash64(F.col(text_col))
    sizes = store(keyed.select(ROW_KEY, doc_id.alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size"), text_hash.alias("text_hash"),
                               F.coalesce(doc_id, text_hash).alias("drawn_by")), "sizes")
    targets = source_targets(sizes, weights, most_copies).withColumnRenamed("source", "of_source")
    order = [F.xxhash64(F.lit(seed), "drawn_by"), "drawn_by", "doc_id", "size", "text_hash"]
    rows = store(ranked(sizes, ["source"], order, "drawn_by", "rank"), "ranked-sizes")
    offsets = _closest_offsets(rows, targets, most_copies, seed)
    return (rows.join(offsets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", _copies(F.col("offset"), most_copies).cast("int"))
            .select(ROW_KEY, "doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: how many copies the mix takes, with its source's size and target.

    Documents without a source form one source.  Documents without words,
    null texts too, take part with size 0.  Rows that repeat an id are sampled
    one by one.  Very long texts count whole, and other columns
    are ignored.  The result depends on the rows and the seed only.  An empty
    table gives an empty result.
    """
    return _mix(with_row_key(docs), weights, most_copies, seed, id_col, text_col, source_col).drop(ROW_KEY)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, with all its columns."""
    keyed = store(keyed_documents(docs), "keyed-documents")
    copies = _mix(keyed, id_col=f"doc.{id_col}", text_col=f"doc.{text_col}", source_col=f"doc.{source_col}", **options).filter("copies > 0").select(ROW_KEY, "copies")
    return keyed.join(copies, ROW_KEY).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 1, 2, 3 in turn, and none is repeated more than three times."""
    return mix(read_table(spark, data_dir, "documents"))

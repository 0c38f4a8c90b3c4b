"""Small helpers the corpus operators share: stored intermediate tables and row ranks."""

from __future__ import annotations

import math

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = "_row_key"


def store(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Later steps read the files, so a lost executor never repeats the work
    behind them and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for each row, since ids may repeat or be missing.

    Another read may number the rows differently, so store the result before
    reading it twice.
    """
    return df.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``doc`` beside its key, so that no column of ``docs`` can clash with those added later."""
    return with_row_key(docs.select(F.struct("*").alias("doc")))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def arrow_uri(uri: str) -> str:
    """The name PyArrow has for a path that Spark reads; they call S3 by different schemes."""
    scheme, colon, rest = uri.partition("://")
    return f"s3{colon}{rest}" if scheme in ("s3a", "s3n") else uri


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of ``uri`` and the path on it."""
    return FileSystem.from_uri(arrow_uri(uri))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def ranked(df: DataFrame, group: list[str], order: list[str], spread: str, rank: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Groups are cut into as many pieces, by the hash of ``spread``, as the square
    root of all rows.  Rows are numbered within their piece by ``order``, and
    pieces follow one another, so neither step sorts more than about that many
    rows together.  ``df`` should be a stored table, since it is read three
    times.
    """
    pieces = max(1, math.isqrt(df.count()))
    cut = df.withColumn("_piece", F.pmod(F.xxhash64(F.lit("piece"), F.col(spread)), F.lit(pieces)))
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_{g}") for g in group]
    nulls = [F.col(g).isNull().alias(f"_{g}_null") for g in group]
    names = [f"_{g}" for g in group] + [f"_{g}_null" for g in group]
    cut = cut.select("*", *keys, *nulls)
    sizes = cut.groupBy(*names, "_piece").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*names).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*names, "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*names, "_piece").orderBy(*order)
    numbered = cut.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(starts, [*names, "_piece"])
            .withColumn(rank, F.col("_start") + F.col("_row"))
            .select(*df.columns, rank))

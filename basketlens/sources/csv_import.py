"""Import of the retail feeds from CSV files, with records that don't fit set aside."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import work_dir
from basketlens.sources.feeds import feed_struct
from basketlens.sources.results import publish

RECORD = "_record"
# An empty field is null and a quoted empty field is empty text; the reader
# tells them apart only if null has a spelling that no text has.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\x00null\x00", "emptyValue": "",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, "enforceSchema": False}


def read_csv_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of one feed, typed; ``_record`` holds the text of a record that doesn't fit and is null otherwise.

    Columns are found by the names in the header.  A record doesn't fit if it
    has too few or too many fields, or a field that doesn't read as its type.
    """
    declared = {field.name.lower(): field for field in feed_struct(name)}
    header = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(path).columns
    missing = set(declared) - {column.lower() for column in header}
    if missing:
        raise ValueError(f"feed {name} lacks declared columns {sorted(missing)}")
    fields = [T.StructField(column, declared[column.lower()].dataType if column.lower() in declared else T.StringType())
              for column in header]
    return spark.read.schema(T.StructType([*fields, T.StructField(RECORD, T.StringType())])).options(**CSV_OPTIONS).csv(path)


def import_csv_feeds(spark: SparkSession, paths: Mapping[str, str], root: str) -> DataFrame:
    """Load each feed of ``paths`` (name to CSV file or folder) into a table below ``root``, and count its records.

    Records that don't fit go as they stand to the table ``rejected_records``,
    with the name of their feed.  A rerun replaces all tables.
    """
    rejected, counts = [], []
    for name, path in paths.items():
        parsed_path = work_dir(spark, f"parsed-{name}")
        records = read_csv_records(spark, path, name)
        records.write.parquet(parsed_path)  # so that each file is parsed once
        parsed = spark.read.schema(records.schema).parquet(parsed_path)
        columns = [field.name for field in feed_struct(name)]
        publish(parsed.where(F.col(RECORD).isNull()).select(*columns), root, name)
        rejected.append(parsed.where(F.col(RECORD).isNotNull()).select(F.lit(name).alias("feed"), F.col(RECORD).alias("record")))
        fits = F.col(RECORD).isNull()
        nulls = sum((F.col(column).isNull().cast("bigint") for column in columns), F.lit(0))
        counts.append(parsed.agg(
            F.lit(name).alias("feed"), F.count(F.lit(1)).alias("n_records"), F.count_if(fits).alias("n_loaded"),
            F.count_if(~fits).alias("n_rejected"), F.coalesce(F.sum(F.when(fits, nulls)), F.lit(0)).cast("bigint").alias("n_nulls")))
    publish(reduce(DataFrame.unionByName, rejected), root, "rejected_records")
    return reduce(DataFrame.unionByName, counts)

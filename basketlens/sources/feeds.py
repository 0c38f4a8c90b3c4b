"""Raw retail feeds: declared schemas, readers and the ingest audit.

Each feed is read by column name and cast to its declared type, so a feed whose
files carry the columns in another order, or with extra columns, still binds
correctly.  A declared column that is missing is an error.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.results import publish

# Declared column types of the eight raw feeds, in stored column order.
FEED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "transaction_data": [
        ("household_key", "bigint"), ("BASKET_ID", "bigint"), ("DAY", "int"),
        ("PRODUCT_ID", "bigint"), ("QUANTITY", "bigint"), ("SALES_VALUE", "double"),
        ("STORE_ID", "bigint"), ("RETAIL_DISC", "double"), ("TRANS_TIME", "int"),
        ("WEEK_NO", "int"), ("COUPON_DISC", "double"), ("COUPON_MATCH_DISC", "double"),
    ],
    "product": [
        ("PRODUCT_ID", "bigint"), ("MANUFACTURER", "bigint"), ("DEPARTMENT", "string"),
        ("BRAND", "string"), ("COMMODITY_DESC", "string"), ("SUB_COMMODITY_DESC", "string"),
        ("CURR_SIZE_OF_PRODUCT", "string"),
    ],
    "hh_demographic": [
        ("household_key", "bigint"), ("AGE_DESC", "string"), ("MARITAL_STATUS_CODE", "string"),
        ("INCOME_DESC", "string"), ("HOMEOWNER_DESC", "string"), ("HH_COMP_DESC", "string"),
        ("HOUSEHOLD_SIZE_DESC", "string"), ("KID_CATEGORY_DESC", "string"),
    ],
    "causal_data": [
        ("PRODUCT_ID", "bigint"), ("STORE_ID", "bigint"), ("WEEK_NO", "int"),
        ("display", "string"), ("mailer", "string"),
    ],
    "coupon": [("COUPON_UPC", "bigint"), ("PRODUCT_ID", "bigint"), ("CAMPAIGN", "int")],
    "coupon_redempt": [
        ("household_key", "bigint"), ("DAY", "int"), ("COUPON_UPC", "bigint"), ("CAMPAIGN", "int"),
    ],
    "campaign_table": [("DESCRIPTION", "string"), ("household_key", "bigint"), ("CAMPAIGN", "int")],
    "campaign_desc": [
        ("DESCRIPTION", "string"), ("CAMPAIGN", "int"), ("START_DAY", "int"), ("END_DAY", "int"),
    ],
}

FEEDS = list(FEED_SCHEMAS)

# Name of the column that records a row's stored position (file's part number, file, row index).
ROW_ORDER = "_row_order"


def feed_struct(name: str) -> T.StructType:
    """The declared schema of a feed as a StructType."""
    return T.StructType([
        T.StructField(col, T._parse_datatype_string(typ), True) for col, typ in FEED_SCHEMAS[name]
    ])


def feed_path(root: str, name: str) -> str:
    """Location of a feed below a data folder: ``name.parquet`` or a folder ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in root:
        return candidate
    return os.path.join(root, name)


def bind_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast the declared columns by name (unreadable values become null); keep extra columns after them."""
    present = {c.lower(): c for c in df.columns}
    declared = FEED_SCHEMAS[name]
    missing = [col for col, _ in declared if col.lower() not in present]
    if missing:
        raise ValueError(f"feed {name} lacks declared columns {missing}")
    bound = [F.col(f"`{present[col.lower()]}`").try_cast(typ).alias(col) for col, typ in declared]
    declared_lower = {col.lower() for col, _ in declared}
    extra = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared_lower]
    return df.select(*bound, *extra)


def unreadable(df: DataFrame, name: str) -> Column:
    """Whether a row of feed ``name``, as stored, has a value that its declared type cannot hold unchanged.

    Texts need only read as the declared type.  Columns stored with their
    declared type are not looked at.
    """
    stored = {field.name.lower(): field for field in df.schema}
    bad = F.lit(False)
    for column, declared in FEED_SCHEMAS[name]:
        field = stored.get(column.lower())
        if field is None or field.dataType == T._parse_datatype_string(declared):
            continue
        value = F.col(f"`{field.name}`")
        read = value.try_cast(declared)
        changed = F.lit(False) if isinstance(field.dataType, T.StringType) else ~read.try_cast(field.dataType).eqNullSafe(value)
        bad = bad | (value.isNotNull() & (read.isNull() | changed))
    return bad


def part_number(file_name: Column) -> Column:
    """Number of a ``part-<number>`` file (as text, part-100000 would precede part-99999), else null."""
    after = F.substring_index(file_name, "part-", -1)
    return F.substring_index(F.substring_index(after, "-", 1), ".", 1).try_cast("long")


def read_feed(spark: SparkSession, root: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one Parquet feed with its declared schema.

    With ``with_order`` the result carries ``_row_order``, a struct of the
    source file's part number, its path and the row's index inside it, so that
    "first row in stored order" can be decided without a global sort.
    """
    raw = spark.read.parquet(feed_path(root, name))
    bound = bind_schema(raw, name)
    if with_order:
        bound = bound.withColumn(
            ROW_ORDER,
            F.struct(part_number(F.col("_metadata.file_name")).alias("part"),
                     F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row")),
        )
    return bound


def _csv_texts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one CSV feed that has a header line, binding columns by name."""
    return bind_schema(_csv_texts(spark, path), name)


def _stored_feed(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame:
    """A feed with the column types of its files (all text in CSV files)."""
    return _csv_texts(spark, os.path.join(root, f"{name}.csv")) if fmt == "csv" else spark.read.parquet(feed_path(root, name))


def read_all_feeds(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the eight feeds below ``root`` (Parquet, or CSV files ``name.csv`` with a header line)."""
    return {name: bind_schema(_stored_feed(spark, root, name, fmt), name) for name in FEEDS}


def feed_audit(name: str, df: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """One row: rows as read, columns, and whole-row repeats (nulls equal); ``rejected`` rows count too."""
    n_columns = len(df.columns)
    rows, distinct_rows = F.col("n"), df.distinct().agg(F.count(F.lit(1))).scalar()
    if rejected is not None:
        rows = rows + rejected.agg(F.count(F.lit(1))).scalar()
        distinct_rows = distinct_rows + rejected.distinct().agg(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("feed"),
        rows.cast("bigint").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        (rows - distinct_rows).cast("bigint").alias("duplicate_rows"),
    )


def ingest_raw_feeds(spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store every feed as a table below ``out_dir`` and report its audit row.

    Rows with a value that doesn't read as its declared type go whole, as
    JSON, to the table ``rejected_records``, so that no value is emptied; the
    audit counts them.  A rerun replaces all tables.  The audit reads the
    stored tables, which keeps the raw files from being scanned twice.
    """
    raw = {name: _stored_feed(spark, root, name, fmt) for name in FEEDS}
    records = [df.where(unreadable(df, name)).select(F.lit(name).alias("feed"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
               for name, df in raw.items()]
    rejected = publish(reduce(DataFrame.unionByName, records), out_dir, "rejected_records")
    return reduce(DataFrame.unionByName, [
        feed_audit(name, publish(bind_schema(df.where(~unreadable(df, name)), name), out_dir, name), rejected.where(F.col("feed") == name))
        for name, df in raw.items()])


def _ingest_audit_sql() -> str:
    parts = [f"SELECT '{name}' AS feed, count(*) AS n_rows, CAST({len(cols)} AS INT) AS n_columns, "
             f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows FROM {name}"
             for name, cols in FEED_SCHEMAS.items()]
    return "\nUNION ALL\n".join(parts)


# Equivalent DuckDB SQL for the ingest audit over the eight raw feeds.
INGEST_AUDIT_SQL = _ingest_audit_sql()

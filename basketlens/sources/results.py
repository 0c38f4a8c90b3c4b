"""Published result tables: writing them and loading them back by name."""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Schema of the budget plan, used to give a typed empty table before any plan
# has been written.
ALLOCATION_PLAN_SCHEMA = (
    "COMMODITY_DESC string, SEGMENT_NAME string, elasticity double, base_qty double, "
    "base_price double, optimal_discount double, optimal_discount_pct double, new_qty double, "
    "volume_lift_pct double, base_profit double, optimized_profit double, profit_change double, "
    "profit_change_pct double, promo_cost double"
)

RESULT_SCHEMAS: dict[str, str] = {"optimization_results": ALLOCATION_PLAN_SCHEMA}

# Tables each stage publishes, by stage.
PUBLISHED_TABLES = {
    "prepare": ["master_transactions", "rfm_table", "demographics", "coupon_redemptions"],
    "segment": ["rfm_segmented"],
    "fit": ["weekly_demand", "elasticity_results"],
    "score": ["simulation_results", "optimal_promos"],
    "allocate": ["optimization_results"],
    "explain": ["demand_drivers"],
}

# Tables a report reader loads: segmented households, elasticities, weekly
# panel, scenarios, best offers and the budget plan.
REPORT_TABLES = ["rfm_segmented", "elasticity_results", "weekly_demand", "simulation_results",
                 "optimal_promos", "optimization_results"]


# Copies that this process has published, each with the time it was replaced.
_WRITTEN: dict[str, float | None] = {}


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Bytes, number of files and time of change of a file or folder; None if there is none."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hadoop_path).getModificationTime()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file; None if there is none."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers see the old content or the new, never a part."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    _, target = _file_system(spark, path)
    _, fresh = _file_system(spark, f"{path}-{uuid.uuid4().hex[:12]}")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    fs = target.getFileSystem(conf)
    stream = fs.create(fresh, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files.rename(fs.makeQualified(fresh), fs.makeQualified(target), options)


def _pointer(spark: SparkSession, root: str, name: str) -> dict | None:
    """Where the current copy of a table lies, and its schema."""
    text = read_text(spark, os.path.join(root, name, "_current"))
    return json.loads(text) if text else None


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` below ``root``, replacing any earlier copy.

    Each copy has its own folder, and a pointer file names the current one, so
    a table in use stays readable and an interrupted write stays unseen.
    Returns the table read back, so later steps start from the written data
    instead of recomputing the lineage (and survive lost executors).
    """
    spark = df.sparkSession
    path = os.path.join(root, name, f"copy-{uuid.uuid4().hex[:12]}")
    replaced = table_location(spark, root, name)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    replace_text(spark, os.path.join(root, name, "_current"), json.dumps({"path": path, "schema": df.schema.jsonValue()}))
    _WRITTEN[path] = None
    if replaced in _WRITTEN:
        _WRITTEN[replaced] = time.time()
    return spark.read.schema(df.schema).parquet(path)


def table_location(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the current copy of a table."""
    pointer = _pointer(spark, root, name)
    return pointer["path"] if pointer else None


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    path = table_location(spark, root, name)
    return path is not None and path_exists(spark, path)


def load_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one published table; a known table that is absent comes back empty and typed."""
    pointer = _pointer(spark, root, name)
    if pointer and path_exists(spark, pointer["path"]):
        return spark.read.schema(T.StructType.fromJson(pointer["schema"])).parquet(pointer["path"])
    if name in RESULT_SCHEMAS:
        schema = T._parse_datatype_string(RESULT_SCHEMAS[name])
        return spark.createDataFrame([], schema)
    raise FileNotFoundError(f"result table {name} has not been published under {root}")


def load_results(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Load the report tables by name (the budget plan is empty when not yet written)."""
    return {name: load_result(spark, root, name) for name in (names or REPORT_TABLES)}


def expire_copies(spark: SparkSession, root: str, keep_hours: float) -> DataFrame:
    """Delete replaced copies of the tables below ``root`` and report every copy found.

    A copy goes once it has been replaced for ``keep_hours``, which readers that
    started on it have to finish.  Current copies stay, and so do those of other
    applications: nothing tells when their readers finish.  ``state`` is
    current, replaced (kept for now), deleted or foreign.
    """
    fs, folder = _file_system(spark, root)
    rows = []
    for table in fs.listStatus(folder) if fs.exists(folder) else []:
        name = table.getPath().getName()
        current = table_location(spark, root, name)
        for copy in fs.listStatus(table.getPath()) if current else []:
            path = os.path.join(root, name, copy.getPath().getName())
            if not copy.getPath().getName().startswith("copy-"):
                continue
            size, replaced = fs.getContentSummary(copy.getPath()).getLength(), _WRITTEN.get(path)
            state = "current" if path == current else "replaced" if path in _WRITTEN else "foreign"
            if state == "replaced" and replaced is not None and time.time() - replaced >= 3600 * keep_hours:
                fs.delete(copy.getPath(), True)
                state = "deleted"
            rows.append((name, path, size, state))
    return spark.createDataFrame(rows, "table_name string, path string, bytes long, state string")

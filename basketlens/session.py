"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit the jobs: adaptive execution re-plans joins and shuffle
# sizes at run time and splits skewed join partitions (one product holds
# about a tenth of all purchase lines).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.maxPlanStringLength": "200000",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "basketlens", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` None leaves the master to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as given, and leaving it out is an error.  Only a local
    session without the setting (a test or a laptop run) gets a fresh folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="basketlens-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "basketlens", f"{name}-{uuid.uuid4().hex[:12]}")


def data_folder(path: str) -> str:
    """One name for a data folder, however it is written."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def results_dir(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder where published result tables live.

    ``spark.basketlens.results.dir`` wins when set; otherwise it lies below the
    shared checkpoint folder, so every executor can write and read it.  Each
    input data folder has a subfolder, so that runs over different data do not
    replace each other's tables.
    """
    root = spark.conf.get("spark.basketlens.results.dir", None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        root = os.path.join(base.rstrip("/"), "basketlens", "results")
    if data_dir is None:
        return root
    return os.path.join(root, hashlib.sha1(data_folder(data_dir).encode("utf-8")).hexdigest()[:12])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and start a fresh plan from it.

    Used between stages so that long plans do not grow further and a lost
    executor does not force recomputation from the raw feeds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and return the written table.

    Unlike after a checkpoint, the planner knows the size of the table, so it
    broadcasts a small one in a join and shuffles a large one.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Most files that a task of a partitioned write keeps open; two years have 104 weeks.
_OPEN_FILES = 256


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within the block, a partitioned write keeps one file open per partition value instead of sorting the rows.

    A sort holds all rows of a task in memory, or spills them.  Only the rows
    of a task with more than ``_OPEN_FILES`` values are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


# Most rows of a lookup that is broadcast (some 500 MB with a few texts per row).
_BROADCAST_ROWS = 4_000_000


def lookup_table(df: DataFrame) -> DataFrame:
    """Store a lookup for a join; it is broadcast if it is small beside purchase lines, whose shuffle that saves."""
    table = stored(df, "lookup")
    return F.broadcast(table) if table.count() <= _BROADCAST_ROWS else table


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Tasks that run pandas code refer to functions of this package, so the
    workers need it too.  The package is zipped and placed in the shared
    checkpoint folder (copied there through the cluster file system when that
    folder is not local), then handed to ``addPyFile``, which lets every
    executor fetch it.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = ensure_checkpoint_dir(spark).rstrip("/")
    name = f"pyfiles-{uuid.uuid4().hex[:12]}"
    if base.startswith("file:") or "://" not in base:
        local_base = base[len("file:"):] if base.startswith("file:") else base
        target_dir = os.path.join(local_base, name)
        os.makedirs(target_dir, exist_ok=True)
        archive = shutil.make_archive(os.path.join(target_dir, "basketlens"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="basketlens")
        spark.sparkContext.addPyFile(archive)
    else:
        staging = tempfile.mkdtemp(prefix="basketlens-zip-")
        try:
            archive = shutil.make_archive(os.path.join(staging, "basketlens"), "zip",
                                          root_dir=os.path.dirname(package_dir), base_dir="basketlens")
            jvm = spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/basketlens.zip")
            fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(archive), target)
            spark.sparkContext.addPyFile(target.toString())
        finally:
            shutil.rmtree(staging, ignore_errors=True)
    _SHIPPED.add(app_id)

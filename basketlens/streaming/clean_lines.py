"""Continuous cleaning of arriving purchase lines with Structured Streaming.

New files of purchase lines are read as they land.  Each micro-batch keeps
lines with positive sales and quantity and drops every whole row already seen,
in this batch or any earlier one; the set of rows seen is streaming state
kept per key in the state store and saved with each checkpoint.  Since rows
can arrive weeks after their purchase day, the state has no watermark: a
repeat is recognized however late it comes.  The file sink commits each
batch exactly once, so a restart from the checkpoint neither loses nor
repeats a line, and the result over the whole stream equals the batch
cleaning of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.sources.feeds import FEED_SCHEMAS, feed_struct

LINE_COLUMNS = [c for c, _ in FEED_SCHEMAS["transaction_data"]]

# State store that keeps its keys in RocksDB on local disk, so the set of seen
# rows may grow far beyond executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     file_pattern: str | None = None) -> DataFrame:
    """Purchase-line files in the folder ``source`` as a stream, bound to the declared schema.

    ``file_pattern`` limits the stream to file names matching a glob, for a
    folder that also holds other tables.
    """
    reader = spark.readStream.schema(feed_struct("transaction_data"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def clean_line_stream(lines: DataFrame) -> DataFrame:
    """Positive lines, each distinct whole row once over the whole stream (nulls equal)."""
    kept = lines.select(*LINE_COLUMNS).where((F.col("SALES_VALUE") > 0) & (F.col("QUANTITY") > 0))
    return kept.dropDuplicates(LINE_COLUMNS)


def start_clean_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      processing_time: str | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Start the cleaning stream from ``source`` into the Parquet table ``sink``.

    ``checkpoint`` holds the progress and the seen-row state; starting again
    with the same folder resumes where the last run stopped.  With
    ``available_now`` the query processes everything present and stops.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    cleaned = clean_line_stream(read_line_stream(spark, source, max_files_per_trigger, file_pattern))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_clean_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Process all lines present under ``source``, then return the cleaned table."""
    query = start_clean_lines(spark, source, sink, checkpoint, available_now=True,
                              max_files_per_trigger=max_files_per_trigger, file_pattern=file_pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(feed_struct("transaction_data")).parquet(sink)

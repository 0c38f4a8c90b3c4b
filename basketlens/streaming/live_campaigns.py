"""Campaign results kept up to date while purchase lines arrive.

Each micro-batch adds its new lines to a table stored by day, and counts the days
it touched again; lines of other days are not read.  Both writes go to a folder
named for the batch, so a batch that runs again after a stop replaces its own
output and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.results import path_exists
from basketlens.streaming.clean_lines import ROCKSDB_PROVIDER, clean_line_stream, read_line_stream

COUNTED_SCHEMA = "CAMPAIGN int, household_key bigint, BASKET_ID bigint, SALES_VALUE double, batch bigint, DAY int"
DAYS_SCHEMA = "CAMPAIGN int, DAY int, buyers bigint, baskets bigint, revenue double, batch bigint"


def campaign_lines(lines: DataFrame, targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Cleaned lines of targeted households while a campaign runs, one row per line and campaign."""
    spans = campaigns.select("CAMPAIGN", "START_DAY", "END_DAY").dropDuplicates(["CAMPAIGN"])
    members = targets.select("CAMPAIGN", "household_key").distinct().join(spans, "CAMPAIGN")
    return (lines.join(members, "household_key").where("DAY between START_DAY and END_DAY")
            .select("CAMPAIGN", "DAY", "household_key", "BASKET_ID", "SALES_VALUE"))


def campaign_days(counted: DataFrame) -> DataFrame:
    """Buyers, baskets and revenue per campaign and day."""
    return counted.groupBy("CAMPAIGN", "DAY").agg(
        F.count_distinct("household_key").alias("buyers"), F.count_distinct("BASKET_ID").alias("baskets"),
        F.sum("SALES_VALUE").alias("revenue"))


def read_campaign_days(spark: SparkSession, folder: str) -> DataFrame:
    """The latest count of each campaign and day; empty before the first batch."""
    if not path_exists(spark, f"{folder}/days"):
        return spark.createDataFrame([], DAYS_SCHEMA).drop("batch")
    counts = spark.read.schema(DAYS_SCHEMA).parquet(f"{folder}/days")
    latest = F.max_by(F.struct("buyers", "baskets", "revenue"), "batch").alias("latest")
    return counts.groupBy("CAMPAIGN", "DAY").agg(latest).select("CAMPAIGN", "DAY", "latest.*")


def stored_days(spark: SparkSession, folder: str, days: list[int]) -> DataFrame:
    """The lines counted so far of the given days; the files of other days are not opened."""
    return spark.read.schema(COUNTED_SCHEMA).parquet(f"{folder}/lines").where(F.col("DAY").isin(days))


def follow_campaigns(spark: SparkSession, source: str, folder: str, checkpoint: str, targets: DataFrame, campaigns: DataFrame,
                     max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Process all lines present under ``source``, then return the campaign results so far.

    Calling it again with the same folders goes on where the last run stopped.
    """
    def count_batch(lines: DataFrame, batch: int) -> None:
        new = f"{folder}/lines/batch={batch}"
        # One task per day: otherwise every task writes a small file for every day.
        campaign_lines(lines, targets, campaigns).repartition("DAY").write.mode("overwrite").partitionBy("DAY").parquet(new)
        touched = spark.read.schema("CAMPAIGN int, DAY int").parquet(new).distinct()
        days = [r.DAY for r in touched.select("DAY").distinct().collect()]  # the calendar bounds them
        counted = stored_days(spark, folder, days).where(F.col("batch") <= batch).join(touched, ["CAMPAIGN", "DAY"], "left_semi")
        campaign_days(counted).write.mode("overwrite").parquet(f"{folder}/days/batch={batch}")

    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    lines = clean_line_stream(read_line_stream(spark, source, max_files_per_trigger, file_pattern))
    query = lines.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_campaign_days(spark, folder)

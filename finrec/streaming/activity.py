"""How many customers use the app, from stored summaries of each day.

The log is read as a stream, so each run takes in only the files that arrived
since the last one. It adds one small summary per day found in them, late days
included. Summaries of any days and runs can be merged, so every window is
counted without the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.sources.storage import path_exists
from finrec.streaming.aggregates import stream_paths, stream_source

#: Size of a summary: 2**14 cells keep the standard error at 0.8 %.
PRECISION = 14
SUMMARY = "day date, customers binary"


def day_summaries(log: DataFrame) -> DataFrame:
    """A mergeable summary of the distinct customers of each UTC day in ``log``."""
    rows = log.where((F.col("customer_id") != "-") & F.col("logged_at").isNotNull())
    return rows.groupBy(F.to_date("logged_at").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers"))


def active_customers_from(summaries: DataFrame, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each day with a summary, the distinct customers of the ``windows`` days that end with it."""
    days = summaries.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    counts = days.select("day")
    for size in windows:
        reached = days.select(F.explode(F.expr(f"sequence(day, date_add(day, {size - 1}))")).alias("day"), "customers")
        counted = reached.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias(f"active_{size}"))
        counts = counts.join(counted, "day")
    return counts


def update_summaries(
    spark: SparkSession, base_dir: str, summarise: Callable[[DataFrame], DataFrame], checkpoint: str, result: str
) -> None:
    """Add what ``summarise`` makes of new app log files to ``result``; a batch that is repeated after a stop replaces its own rows."""

    def write_batch(batch: DataFrame, number: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{result}/batch={number}")

    stream = stream_source(spark, base_dir, "app_log").select("customer_id", "session_id", "logged_at")
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def app_active_customers(spark: SparkSession, base_dir: str, checkpoint: str | None = None, result: str | None = None) -> DataFrame:
    """Customers using the app per day, and in the 7 and 30 days that end with it."""
    default_checkpoint, default_result = stream_paths(spark, base_dir, "app_active_customers")
    result = result or default_result
    update_summaries(spark, base_dir, day_summaries, checkpoint or default_checkpoint, result)
    if not path_exists(spark, result):
        return active_customers_from(spark.createDataFrame([], SUMMARY))
    return active_customers_from(spark.read.schema(SUMMARY).parquet(result))

"""App sessions per customer over any period, from stored sketches of each day.

A sketch keeps hashes of the sessions it has seen: all of them up to
``2 ** PRECISION``, so small counts are exact, and an even sample beyond that, so a
customer with any number of sessions needs no more than 128 KB. Sketches of
several days can be merged, and a session that goes on past midnight counts once.
The log is read as a stream, so each run takes in only the files that arrived
since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.functions.codes import session_bucket
from finrec.sources.storage import extract_root, path_exists
from finrec.streaming.activity import update_summaries

#: 2**14 hashes keep the standard error of large counts at 0.8 %.
PRECISION = 14
SKETCHES = "day date, customer_id string, sessions binary"


def session_sketches(log: DataFrame) -> DataFrame:
    """A sketch of each customer's sessions by UTC day; sessions without an id are one session."""
    # Sketches pass over nulls and empty texts, so every session gets a name.
    session = F.coalesce(F.concat(F.lit("="), F.col("session_id")), F.lit("none"))
    return (
        log.where(F.col("customer_id") != "-")
        .groupBy(F.to_date("logged_at").alias("day"), "customer_id")
        .agg(F.theta_sketch_agg(session, F.lit(PRECISION)).alias("sessions"))
    )


def session_counts_from(sketches: DataFrame) -> DataFrame:
    """Estimated distinct sessions per customer over all days in ``sketches``, and the activity bucket."""
    merged = sketches.groupBy("customer_id").agg(F.theta_union_agg("sessions", F.lit(PRECISION)).alias("sessions"))
    counts = merged.select("customer_id", F.theta_sketch_estimate("sessions").cast("double").alias("approx_sessions"))
    return counts.withColumn("app_sess_cnt", session_bucket(F.round("approx_sessions")))


def approx_session_counts(
    spark: SparkSession, base_dir: str, first_day: str | None = None, checkpoint: str | None = None, result: str | None = None
) -> DataFrame:
    """Distinct sessions per customer, from ``first_day`` (yyyy-MM-dd) on or over the whole log."""
    root = f"{extract_root(spark, base_dir)}/streams/session-sketches"
    result = result or f"{root}/result"
    update_summaries(spark, base_dir, session_sketches, checkpoint or f"{root}/checkpoint", result)
    exists = path_exists(spark, result)
    sketches = spark.read.schema(SKETCHES).parquet(result) if exists else spark.createDataFrame([], SKETCHES)
    return session_counts_from(sketches if first_day is None else sketches.where(F.col("day") >= F.lit(first_day).cast("date")))

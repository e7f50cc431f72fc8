"""When each customer belonged to each product group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finrec.functions.codes import label_group_code, valid_customer
from finrec.functions.dates import real_date
from finrec.sources.tables import Sources, table_path


def periods_from(membership: DataFrame, exits: DataFrame) -> DataFrame:
    """Periods from a registration to the first later exit, without overlaps.

    In the order of days, exits before registrations, a period starts where
    a registration follows an exit (or nothing) and ends where an exit follows a
    registration. All other rows change nothing. Equal rows are dropped first, so a
    customer's events are never more than the days of the calendar.
    """
    events = membership.select("customer_id", "label_code", real_date("registered_on").alias("day"), F.lit(True).alias("joins")).unionByName(
        exits.select("customer_id", "label_code", real_date("ended_on").alias("day"), F.lit(False).alias("joins"))
    )
    real = events.where(valid_customer("customer_id") & label_group_code("label_code").isNotNull() & F.col("day").isNotNull()).distinct()
    order = Window.partitionBy("customer_id", "label_code").orderBy("day", "joins")
    turns = real.withColumn("before", F.lag("joins", 1, False).over(order)).where("joins <> before")
    return turns.withColumn("ended_on", F.lead("day").over(order)).where("joins").select(
        "customer_id", "label_code", label_group_code("label_code").alias("group_code"), F.col("day").alias("started_on"), "ended_on"
    )


def membership_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period of membership of the registered customers."""
    exits = spark.read.parquet(table_path(base_dir, "membership_exits"))
    return periods_from(Sources(spark, base_dir).group_membership, exits)

"""Checks on what earlier daily runs left behind: reach, stable segments, moving features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finrec.config import ALL_GROUP_CODES, FEATURE_COLUMNS, METHOD_CF, METHOD_PROPENSITY
from finrec.plans.holdings import active_customers
from finrec.sources.tables import table_path

TAG_COLUMNS = ["asset_tag", "debt_tag", "sex_tag"]
DEFAULT_FROM, DEFAULT_TO = "20261130", "20261231"


def coverage_from(history: DataFrame, active: DataFrame) -> DataFrame:
    """Reach of each run date and method in ``history`` among the ``active`` customers.

    Rows are first counted per customer, so the few dates and methods never
    gather their rows in a few tasks.
    """
    runs = history.select("base_date").distinct().select(
        "base_date", F.explode(F.array(F.lit(METHOD_PROPENSITY), F.lit(METHOD_CF))).alias("method_code")
    )
    groups = [F.count_if(F.col("group_code") == g).alias(f"g{g}") for g in ALL_GROUP_CODES]
    per_customer = history.groupBy("base_date", "method_code", "customer_id").agg(F.count("*").alias("n_rows"), *groups)
    marked = per_customer.join(active.select("customer_id", F.lit(1).alias("is_active")).distinct(), "customer_id", "left")
    sums = ["n_rows", *[f"g{g}" for g in ALL_GROUP_CODES]]
    counted = marked.groupBy("base_date", "method_code").agg(
        F.count("*").alias("n_customers"), *[F.sum(c).alias(c) for c in sums], F.count("is_active").alias("n_active")
    )
    n_active = active.select("customer_id").distinct().count()
    counts = ["n_customers", *sums, "n_active"]
    return (
        runs.join(counted, ["base_date", "method_code"], "left")
        .select("base_date", "method_code", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
        .withColumn("active_share", F.try_divide("n_active", F.lit(n_active)))
    )


def recommendation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers reached, rows per group and share of active customers, per run date and method."""
    history = spark.read.parquet(table_path(base_dir, "recommendation_history"))
    return coverage_from(history, active_customers(spark, base_dir))


def _both_dates(table: DataFrame, columns: list[str], from_date: str, to_date: str) -> DataFrame:
    """Per customer, the columns on either date as one struct each; null where absent."""
    row = F.struct(*columns)
    return table.where(F.col("base_date").isin(from_date, to_date)).groupBy("customer_id").agg(
        F.max(F.when(F.col("base_date") == from_date, row)).alias("before"),
        F.max(F.when(F.col("base_date") == to_date, row)).alias("after"),
    )


def segment_stability(
    spark: SparkSession, base_dir: str, from_date: str = DEFAULT_FROM, to_date: str = DEFAULT_TO
) -> DataFrame:
    """Customers whose segment tags changed between two run dates, and whether their own data did."""
    tags = _both_dates(spark.read.parquet(table_path(base_dir, "segment_tag_history")), TAG_COLUMNS, from_date, to_date)
    features = _both_dates(spark.read.parquet(table_path(base_dir, "feature_history")), FEATURE_COLUMNS, from_date, to_date)
    changed = features.select("customer_id", (F.col("before") != F.col("after")).alias("data_changed"))
    sides = [F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in TAG_COLUMNS for side, name in (("before", "from"), ("after", "to"))]
    return tags.where("before <> after").join(changed, "customer_id", "left").select("customer_id", *sides, "data_changed")


def feature_drift_report(
    spark: SparkSession, base_dir: str, from_date: str = DEFAULT_FROM, to_date: str = DEFAULT_TO
) -> DataFrame:
    """How far each customer feature's distribution moved between two run dates."""
    both = _both_dates(spark.read.parquet(table_path(base_dir, "feature_history")), FEATURE_COLUMNS, from_date, to_date)
    values = [
        F.struct(F.lit(c).alias("feature"), F.col(f"before.{c}").cast("double").alias("x"), F.col(f"after.{c}").cast("double").alias("y"))
        for c in FEATURE_COLUMNS
    ]
    tall = both.select(F.inline(F.array(*values)))
    totals = tall.groupBy("feature").agg(
        F.count("x").alias("n_from"),
        F.count("y").alias("n_to"),
        F.avg("x").alias("mean_from"),
        F.avg("y").alias("mean_to"),
        F.count_if(F.col("x") != F.col("y")).alias("n_changed"),
    )
    sides = F.array(
        F.struct(F.col("x").alias("v"), F.lit(1).alias("a"), F.lit(0).alias("b")),
        F.struct(F.col("y").alias("v"), F.lit(0).alias("a"), F.lit(1).alias("b")),
    )
    histogram = tall.select("feature", F.inline(sides)).where("v is not null").groupBy("feature", "v").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    up_to = Window.partitionBy("feature").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = histogram.select("feature", F.sum("a").over(up_to).alias("a"), F.sum("b").over(up_to).alias("b")).join(totals, "feature")
    gap = F.abs(F.try_divide("a", "n_from") - F.try_divide("b", "n_to"))
    distance = steps.groupBy("feature").agg(F.max(gap).alias("ks"))
    names = spark.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature string")
    return names.join(totals, "feature", "left").join(distance, "feature", "left").fillna(0, ["n_from", "n_to", "n_changed"])

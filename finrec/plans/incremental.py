"""Product similarities kept up from day to day.

The sums behind the cosine similarities are stored with the ratings that they
were made from. The next day only the baskets that changed are taken out with
their old ratings and put in with their new ones; pairs of products in all
other baskets are never formed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.config import DEFAULT_RUN_TS
from finrec.functions.dates import audit_values
from finrec.plans.cf import CFChain
from finrec.sources.standing import StandingTable
from finrec.sources.storage import ensure_checkpoint_dir, table_root

RATINGS = "customer_id string, product_name string, rating double, base_date string"
SUMS = "product string, neighbor string, dot double, n_both long, base_date string"


def pair_sums(ratings: DataFrame) -> DataFrame:
    """For each two products of one basket (``product <= neighbor``): sum of rating products and number of baskets."""
    left = ratings.select("customer_id", F.col("product_name").alias("product"), F.col("rating").alias("r1"))
    right = ratings.select("customer_id", F.col("product_name").alias("neighbor"), F.col("rating").alias("r2"))
    pairs = left.join(right, "customer_id").where("product <= neighbor")
    return pairs.groupBy("product", "neighbor").agg(F.sum(F.col("r1") * F.col("r2")).alias("dot"), F.count("*").alias("n_both"))


def changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose products or ratings differ, found by a digest of each basket."""
    row = F.xxhash64("product_name", "rating").cast("decimal(20,0)")

    def digest(ratings: DataFrame, name: str) -> DataFrame:
        return ratings.groupBy("customer_id").agg(F.struct(F.count("*"), F.sum(row), F.bit_xor(F.xxhash64("rating", "product_name"))).alias(name))

    both = digest(before, "old").join(digest(after, "new"), "customer_id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("customer_id")


def updated_sums(sums: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``sums`` of the ratings ``before``, corrected to those ``after``."""
    ensure_checkpoint_dir(sums.sparkSession)
    changed = changed_customers(before, after).checkpoint()
    gone = pair_sums(before.join(changed, "customer_id", "left_semi")).withColumns({"dot": -F.col("dot"), "n_both": -F.col("n_both")})
    new = pair_sums(after.join(changed, "customer_id", "left_semi"))
    columns = ["product", "neighbor", "dot", "n_both"]
    merged = sums.select(columns).unionByName(gone).unionByName(new).groupBy("product", "neighbor")
    return merged.agg(F.sum("dot").alias("dot"), F.sum("n_both").alias("n_both")).where("n_both > 0")


def similarity_from_sums(sums: DataFrame) -> DataFrame:
    """Cosine similarities in both directions; a product's norm is its sum with itself."""
    norms = sums.where("product = neighbor").select("product", F.sqrt("dot").alias("norm"))
    scored = (
        sums.join(norms, "product")
        .join(norms.select(F.col("product").alias("neighbor"), F.col("norm").alias("norm2")), "neighbor")
        .select("product", "neighbor", F.least(F.col("dot") / (F.col("norm") * F.col("norm2")), F.lit(1.0)).alias("score"))
        .where("score > 0")
    )
    return scored.unionByName(scored.where("product <> neighbor").select(F.col("neighbor").alias("product"), F.col("product").alias("neighbor"), "score"))


def update_similarity(ratings: DataFrame, root: str, base_date: str) -> DataFrame:
    """Bring the sums stored under ``root`` up to the ``ratings`` of ``base_date`` and return the similarities.

    Sums and ratings of each date are kept, so a repeated date starts from the
    same earlier one and gives the same result.
    """
    spark = ratings.sparkSession
    schemas = [spark.createDataFrame([], s).schema for s in (RATINGS, SUMS)]
    kept, sums = (StandingTable(spark, f"{root}/{name}", schema, ["base_date"]) for name, schema in zip(("ratings", "sums"), schemas, strict=True))
    earlier = sums.read().where(F.col("base_date") < base_date).agg(F.max("base_date")).first()[0]
    ratings = ratings.select("customer_id", "product_name", "rating")
    if earlier:
        of_earlier = F.col("base_date") == earlier
        new = updated_sums(sums.read().where(of_earlier), kept.read().where(of_earlier), ratings)
    else:
        new = pair_sums(ratings)
    kept.replace(ratings.withColumn("base_date", F.lit(base_date)), base_date=base_date)
    sums.replace(new.withColumn("base_date", F.lit(base_date)), base_date=base_date)
    return similarity_from_sums(sums.read().where(F.col("base_date") == base_date))


def item_similarity_update(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Product similarities of the run date, corrected from the last earlier one."""
    root = table_root(spark, base_dir, "item_similarity_sums")
    return update_similarity(CFChain(spark, base_dir).ratings, root, audit_values(run_ts)["base_date"])

"""What the recommendation methods say together: the standing history and one offer list for everybody."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.config import METHOD_CF, METHOD_PROPENSITY
from finrec.functions.codes import valid_customer
from finrec.functions.dates import audit_values
from finrec.plans.cf import RECOMMENDATION_SCHEMA, CFChain, recommendations_from
from finrec.plans.popularity import REPRESENTATIVE_PRODUCTS_SUMMED_SQL, representative_products_summed
from finrec.sources.standing import StandingTable
from finrec.sources.storage import table_root
from finrec.sources.tables import Sources, table_path


def standing_recommendations(spark: SparkSession, base_dir: str) -> StandingTable:
    """The recommendations of all run dates and methods, replaceable by date and method.

    With ``finrec.output.dir`` set, all extracts share it.
    """
    return StandingTable(spark, table_root(spark, base_dir, "recommendation_history"), RECOMMENDATION_SCHEMA, ["base_date", "method_code"])


def recommendation_history_update(spark: SparkSession, base_dir: str, run_ts: str = "2026-12-31 09:30") -> DataFrame:
    """Replace the run date's item-based rows in the standing table and return the whole table.

    The table starts as the extract's recommendation history. A run without
    recommendations leaves its date without item-based rows.
    """
    table = standing_recommendations(spark, base_dir)
    if not table.version():
        table.replace(spark.read.schema(RECOMMENDATION_SCHEMA).parquet(table_path(base_dir, "recommendation_history")))
    chain = CFChain(spark, base_dir)
    rows = recommendations_from(chain.candidates, chain.catalog, run_ts)
    table.replace(rows, base_date=audit_values(run_ts)["base_date"], method_code=METHOD_CF)
    return table.read()


def offers_from(recommended: DataFrame, customers: DataFrame, fallback: str | None) -> DataFrame:
    """One row per customer and recommended product group, and a ``fallback`` product for all others.

    ``recommended`` holds the rows of one run date. The best item-based product
    of a group speaks for it.
    """
    known = customers.where(valid_customer("customer_id")).select("customer_id").distinct()
    by_product = F.col("method_code") == METHOD_CF
    named = by_product & F.col("product_name").isNotNull() & F.col("score").isNotNull()
    best = F.min(F.when(named, F.struct((-F.col("score")).alias("order"), "product_name", "score")))
    groups = (
        recommended.where(F.col("method_code").isin(METHOD_PROPENSITY, METHOD_CF))
        .groupBy("customer_id", "group_code")
        .agg(F.max(~by_product).alias("by_group"), F.max(by_product).alias("by_product"), best.alias("best"))
        .select("customer_id", "group_code", "by_group", "by_product", "best.product_name", "best.score")
    )
    rows = known.join(groups, "customer_id", "left")
    offered = F.col("by_group").isNotNull()
    return rows.select(
        "customer_id",
        F.when(offered, F.col("group_code")).otherwise(F.lit("01")).alias("group_code"),
        F.coalesce("by_group", F.lit(False)).alias("by_group"),
        F.coalesce("by_product", F.lit(False)).alias("by_product"),
        F.when(offered, F.col("product_name")).otherwise(F.lit(fallback)).alias("product_name"),
        "score",
    )


def customer_offers(spark: SparkSession, base_dir: str, base_date: str = "20261231") -> DataFrame:
    """Offers for the whole customer base from one run date's recommendations."""
    history = spark.read.parquet(table_path(base_dir, "recommendation_history")).where(F.col("base_date") == base_date)
    heaviest = representative_products_summed(spark, base_dir, top_n=1).first()
    return offers_from(history, Sources(spark, base_dir).customers, heaviest["product_name"] if heaviest else None)


CUSTOMER_OFFERS_SQL = f"""
WITH r AS (SELECT * FROM recommendation_history WHERE base_date = '20261231' AND method_code IN ('01', '02')),
b AS (
    SELECT customer_id, group_code, product_name, score FROM r
    WHERE method_code = '02' AND product_name IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, group_code ORDER BY score DESC, product_name) = 1
),
g AS (SELECT customer_id, group_code, bool_or(method_code = '01') AS by_group, bool_or(method_code = '02') AS by_product FROM r GROUP BY ALL),
c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id <> '-')
SELECT c.customer_id, g.group_code, by_group, by_product, product_name, score
FROM c JOIN g USING (customer_id) LEFT JOIN b ON b.customer_id = g.customer_id AND b.group_code = g.group_code
UNION ALL
SELECT customer_id, '01', false, false, (SELECT product_name FROM ({REPRESENTATIVE_PRODUCTS_SUMMED_SQL}) s ORDER BY weight DESC, product_name LIMIT 1), NULL
FROM c WHERE customer_id NOT IN (SELECT customer_id FROM g)
"""

"""Why a product is recommended, and what to recommend to customers with few holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.config import CF_SCORE_CUTOFF
from finrec.functions.codes import valid_customer
from finrec.operators.relational import bounded_broadcast, top_k_per_key
from finrec.plans.cf import CF_CANDIDATE_SCORES_SQL, IMPLICIT_RATINGS_SQL, ITEM_NEIGHBORS_SQL, CFChain
from finrec.plans.holdings import ACTIVE_HOLDINGS_SQL, UNIFIED_HOLDINGS_SQL, active_holdings, unified_holdings
from finrec.sources.storage import ensure_checkpoint_dir
from finrec.sources.tables import Sources, table_path

ACTIVE_ROWS = 3
MAX_TAG_ROWS = 100_000


def reasons_from(ratings: DataFrame, neighbors: DataFrame, cutoff: float = CF_SCORE_CUTOFF) -> DataFrame:
    """The held product with the best score for each candidate of each customer.

    Every held product leads to its few neighbours. A neighbour that the customer
    holds as well counts for ``n_both``; any other one is a candidate.
    """
    held = ratings.select("customer_id", "product_name")
    reached = held.select("customer_id", F.col("product_name").alias("because_of")).join(
        neighbors.select(F.col("product").alias("because_of"), F.col("neighbor").alias("product_name"), "score"), "because_of"
    )
    marked = reached.join(held.withColumn("held", F.lit(True)), ["customer_id", "product_name"], "left")
    n_both = marked.where("held").groupBy("because_of", "product_name").agg(F.count("*").alias("n_both"))
    n_holders = held.groupBy(F.col("product_name").alias("because_of")).agg(F.count("*").alias("n_holders"))
    best = F.min(F.struct((-F.col("score")).alias("order"), "because_of", "score"))
    found = marked.where("held is null").groupBy("customer_id", "product_name").agg(best.alias("best"), F.count("*").alias("n_reasons"))
    return (
        found.select("customer_id", "product_name", "best.because_of", "best.score", "n_reasons")
        .where(F.col("score") < cutoff)
        .join(n_holders, "because_of")
        .join(n_both, ["because_of", "product_name"])
        .select("customer_id", "product_name", "because_of", "score", "n_reasons", "n_holders", "n_both")
    )


def cf_recommendation_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The held product that best explains each item-based recommendation."""
    chain = CFChain(spark, base_dir)
    return reasons_from(chain.ratings, chain.neighbors)


def cold_start_from(holdings: DataFrame, customers: DataFrame, tags: DataFrame, k: int = 3) -> DataFrame:
    """The products that most customers with the same tags hold, for customers with few holdings.

    Customers with fewer than ``ACTIVE_ROWS`` holding rows are served. They hold at
    most one product less than that, so as many products beyond the first ``k`` of
    each set of tags are enough to fill every list.
    """
    tag = F.struct("asset_tag", "debt_tag", "sex_tag")
    tagged = tags.where(valid_customer("customer_id")).select("customer_id", tag.alias("tag")).distinct()
    held = holdings.select("customer_id", "product_name").distinct()
    # Each customer counts for the set of tags and, without one, for everybody.
    peers = tagged.groupBy("tag").agg(F.count("*").alias("n_peers"))
    holders = held.join(tagged, "customer_id").groupBy("tag", "product_name").agg(F.count("*").alias("n_holders"))
    everybody = F.lit(None).cast(tagged.schema["tag"].dataType).alias("tag")
    peers = peers.unionByName(peers.agg(F.sum("n_peers").alias("n_peers")).select(everybody, "n_peers"))
    holders = holders.unionByName(holders.groupBy("product_name").agg(F.sum("n_holders").alias("n_holders")).select(everybody, "product_name", "n_holders"))
    order = [F.desc("n_holders"), F.col("product_name")]
    top = top_k_per_key(holders, ["tag"], order, k + ACTIVE_ROWS - 1, "place").drop("place")
    top = top.join(peers.withColumnRenamed("tag", "of"), F.col("tag").eqNullSafe(F.col("of"))).select(
        F.col("tag").alias("peer_tag"), "product_name", "n_holders", (F.col("n_holders") / F.col("n_peers")).alias("share")
    )
    active = active_holdings(holdings, ACTIVE_ROWS).select("customer_id")
    targets = customers.where(valid_customer("customer_id")).select("customer_id").distinct().join(active, "customer_id", "left_anti")
    listed = targets.join(tagged, "customer_id", "left").join(bounded_broadcast(top, MAX_TAG_ROWS), F.col("tag").eqNullSafe(F.col("peer_tag")))
    new = listed.join(held, ["customer_id", "product_name"], "left_anti")
    ranked = top_k_per_key(new, ["customer_id"], order, k)
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_name", "n_holders", "share")


def cold_start_recommendations(spark: SparkSession, base_dir: str, base_date: str = "20261231", k: int = 3) -> DataFrame:
    """Recommendations for customers whom item-based filtering does not reach."""
    ensure_checkpoint_dir(spark)
    tags = spark.read.parquet(table_path(base_dir, "segment_tag_history")).where(F.col("base_date") == base_date)
    holdings = unified_holdings(spark, base_dir).checkpoint()
    return cold_start_from(holdings, Sources(spark, base_dir).customers, tags, k)


CF_RECOMMENDATION_REASONS_SQL = f"""
WITH r AS MATERIALIZED ({IMPLICIT_RATINGS_SQL}), nb AS MATERIALIZED ({ITEM_NEIGHBORS_SQL}), c AS MATERIALIZED ({CF_CANDIDATE_SCORES_SQL}),
p AS (
    SELECT c.customer_id, c.product_name, nb.product AS because_of, nb.score,
        count(*) OVER (PARTITION BY c.customer_id, c.product_name) AS n_reasons,
        row_number() OVER (PARTITION BY c.customer_id, c.product_name ORDER BY nb.score DESC, nb.product) AS place
    FROM c JOIN nb ON nb.neighbor = c.product_name JOIN r ON r.customer_id = c.customer_id AND r.product_name = nb.product
),
h AS (SELECT product_name, count(*) AS n_holders FROM r GROUP BY ALL),
b AS (SELECT x.product_name AS a, y.product_name AS b, count(*) AS n_both FROM r x JOIN r y USING (customer_id) GROUP BY ALL)
SELECT customer_id, p.product_name, because_of, score, n_reasons, n_holders, n_both
FROM p JOIN h ON h.product_name = because_of JOIN b ON a = because_of AND b.b = p.product_name WHERE place = 1
"""

COLD_START_RECOMMENDATIONS_SQL = f"""
WITH u AS MATERIALIZED ({UNIFIED_HOLDINGS_SQL}), held AS (SELECT DISTINCT customer_id, product_name FROM u),
t AS (SELECT DISTINCT customer_id, asset_tag, debt_tag, sex_tag FROM segment_tag_history WHERE base_date = '20261231'),
g AS (
    SELECT customer_id, concat_ws('/', asset_tag, debt_tag, sex_tag) AS tag FROM t
    UNION ALL SELECT customer_id, 'all' FROM t
),
n AS (SELECT tag, count(*) AS n_peers FROM g GROUP BY ALL),
f AS (SELECT tag, product_name, count(*) AS n_holders FROM g JOIN held USING (customer_id) GROUP BY ALL),
w AS (
    SELECT c.customer_id, coalesce(concat_ws('/', asset_tag, debt_tag, sex_tag), 'all') AS tag, t.customer_id IS NULL AS untagged
    FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id <> '-') c LEFT JOIN t USING (customer_id)
    WHERE c.customer_id NOT IN (SELECT customer_id FROM ({ACTIVE_HOLDINGS_SQL}) a)
)
SELECT w.customer_id, CAST(row_number() OVER (PARTITION BY w.customer_id ORDER BY n_holders DESC, f.product_name) AS INTEGER) AS rank,
    f.product_name, n_holders, n_holders / n_peers AS share
FROM w JOIN f ON f.tag = CASE WHEN untagged THEN 'all' ELSE w.tag END JOIN n ON n.tag = f.tag
WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.customer_id = w.customer_id AND held.product_name = f.product_name)
QUALIFY rank <= 3
"""

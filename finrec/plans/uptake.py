"""Whether recommended customers went on to join the recommended product group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finrec.config import ALL_GROUP_CODES, DEFAULT_AS_OF, LABEL_TO_GROUP_CODE
from finrec.functions.codes import label_group_code, valid_customer
from finrec.functions.dates import real_date
from finrec.sources.tables import Sources, table_path

#: Group codes that earlier runs wrote for a group.
EARLIER_GROUP_CODES = {"BIND": "02"}


def first_joins(membership: DataFrame) -> DataFrame:
    """The day on which each customer first joined each product group (``joined_on``)."""
    rows = membership.where(valid_customer("customer_id")).select(
        "customer_id", label_group_code("label_code").alias("group_code"), real_date("registered_on").alias("day")
    )
    return rows.where("group_code is not null and day is not null").groupBy("customer_id", "group_code").agg(F.min("day").alias("joined_on"))


def _joined_by(joins: DataFrame, days: DataFrame) -> DataFrame:
    """For each (``group_code``, ``day``) of ``days``, how many had joined by then.

    Runs on counts per day, of which there are few however many customers join.
    """
    per_day = joins.groupBy("group_code", F.col("joined_on").alias("day")).agg(F.count("*").alias("n"))
    both = per_day.withColumn("asked", F.lit(False)).unionByName(days.select("group_code", "day", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")))
    up_to = Window.partitionBy("group_code").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("n_joined_by", F.sum("n").over(up_to)).where("asked").select("group_code", "day", "n_joined_by").distinct()


def uptake_from(history: DataFrame, membership: DataFrame, customers: DataFrame, months: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Uptake of each run date, method and group within ``months``, and the same ratio over all ``customers``.

    The window runs from the day after the run date to the same day of the
    month ``months`` later (or its last day). Whoever joined earlier could not be won.
    """
    joins = first_joins(membership)
    group = F.coalesce(*[F.when(F.col("group_code") == old, F.lit(new)) for old, new in EARLIER_GROUP_CODES.items()], F.col("group_code"))
    recommended = (
        history.where(valid_customer("customer_id"))
        .select("customer_id", "base_date", "method_code", group.alias("group_code"), real_date("base_date").alias("run_day"))
        .where(F.col("group_code").isin(*ALL_GROUP_CODES) & F.col("run_day").isNotNull())
        .distinct()
        .withColumn("last_day", F.add_months("run_day", months))
    )
    is_open = F.col("joined_on").isNull() | (F.col("joined_on") > F.col("run_day"))
    counted = (
        recommended.join(joins, ["customer_id", "group_code"], "left")
        .groupBy("base_date", "method_code", "group_code", "run_day", "last_day")
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(is_open).alias("n_open"),
            F.count_if(is_open & (F.col("joined_on") <= F.col("last_day"))).alias("n_joined"),
        )
    )
    everyone = customers.where(valid_customer("customer_id")).select("customer_id").distinct()
    days = counted.select("group_code", F.explode(F.array("run_day", "last_day")).alias("day")).distinct()
    joined_by = _joined_by(joins.join(everyone, "customer_id", "left_semi"), days)
    before, after = (joined_by.select("group_code", F.col("day").alias(day), F.col("n_joined_by").alias(n)) for day, n in (("run_day", "n_before"), ("last_day", "n_after")))
    n_everyone = everyone.count()
    return counted.join(before, ["group_code", "run_day"]).join(after, ["group_code", "last_day"]).select(
        "base_date",
        "method_code",
        "group_code",
        "n_customers",
        "n_open",
        "n_joined",
        F.try_divide("n_joined", "n_open").alias("uptake"),
        F.try_divide(F.col("n_after") - F.col("n_before"), F.lit(n_everyone) - F.col("n_before")).alias("base_rate"),
        (F.col("last_day") < F.lit(as_of).cast("date")).alias("complete"),
    )


def recommendation_uptake(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many recommended customers joined the recommended group within three months."""
    src = Sources(spark, base_dir)
    history = spark.read.parquet(table_path(base_dir, "recommendation_history"))
    return uptake_from(history, src.group_membership, src.customers, as_of=as_of)


_REAL_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"

RECOMMENDATION_UPTAKE_SQL = f"""
WITH codes(label_code, group_code) AS (VALUES {", ".join(f"({a}, '{b}')" for a, b in LABEL_TO_GROUP_CODE.items())}),
j AS (
    SELECT customer_id, group_code, min({_REAL_SQL.format(x="registered_on")}) AS joined_on
    FROM group_membership JOIN codes USING (label_code) WHERE customer_id <> '-' GROUP BY ALL HAVING joined_on IS NOT NULL
),
r AS (
    SELECT DISTINCT customer_id, base_date, method_code, CASE group_code WHEN 'BIND' THEN '02' ELSE group_code END AS group_code,
        {_REAL_SQL.format(x="base_date")} AS run_day
    FROM recommendation_history WHERE customer_id <> '-'
),
k AS (SELECT *, CAST(run_day + INTERVAL 3 MONTH AS DATE) AS last_day FROM r WHERE run_day IS NOT NULL AND group_code IN (SELECT group_code FROM codes)),
n AS (
    SELECT base_date, method_code, k.group_code, run_day, last_day, count(*) AS n_customers,
        count(*) FILTER (WHERE joined_on IS NULL OR joined_on > run_day) AS n_open,
        count(*) FILTER (WHERE joined_on > run_day AND joined_on <= last_day) AS n_joined
    FROM k LEFT JOIN j ON j.customer_id = k.customer_id AND j.group_code = k.group_code GROUP BY ALL
),
c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id <> '-'),
e AS (SELECT group_code, joined_on FROM j WHERE customer_id IN (SELECT customer_id FROM c))
SELECT base_date, method_code, group_code, n_customers, n_open, n_joined, n_joined / nullif(n_open, 0) AS uptake,
    (SELECT count(*) FROM e WHERE e.group_code = n.group_code AND joined_on > run_day AND joined_on <= last_day)
    / nullif((SELECT count(*) FROM c) - (SELECT count(*) FROM e WHERE e.group_code = n.group_code AND joined_on <= run_day), 0) AS base_rate,
    last_day < DATE '2027-01-01' AS complete
FROM n
"""
